"""URL rules against regular expressions, and archives against what was written."""

import base64
import hashlib
import random
import re
import zipfile
from collections import Counter

import pytest

from pingcast.llm.url_globs import GlobAutomaton, Rule, host_and_path, judge_urls, site_rule
from pingcast.llm.web_archive import archive_and_read, data_start, open_package, read_at, read_directory


def as_regex(glob: str) -> re.Pattern:
    parts = [".*" if p == "**" else "[^/]*" if p == "*" else re.escape(p) for p in re.findall(r"\*\*|\*|[^*]", glob)]
    return re.compile("".join(parts), re.S)


def test_automaton_equals_regular_expressions():
    draw = random.Random(6)
    globs = ["".join(draw.choice(["a", "b", "/", "*", "**", "é"]) for _ in range(draw.randint(1, 9))).replace("***", "**") for _ in range(60)]
    texts = ["".join(draw.choice("ab/é") for _ in range(draw.randint(0, 12))) for _ in range(500)]
    found = GlobAutomaton(globs).match([t.encode() for t in texts])
    for g, glob in enumerate(globs):
        pattern = as_regex(glob)
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, g].tolist(), glob


def test_longest_site_rule_decides(spark):
    sites = [site_rule("com/", "allow"), site_rule("example.com/en/", "block"), site_rule("www.example.com/en/", "allow"), site_rule("net/es/", "block")]
    cases = {
        "http://WWW.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://x.net/es/1#a/b": ("x.net", "/es/1", "net/es/", "block"),
        "https://x.net/ES/1": ("x.net", "/ES/1", None, "allow"),
        "https://x.org/a.com/": ("x.org", "/a.com/", None, "allow"),
        "https://x.org/bad/1": ("x.org", "/bad/1", None, "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a.com/en": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "://?": ("", "", None, "allow"),
        "http://x.net/es/" + "y" * 20_000: ("x.net", "/es/" + "y" * 20_000, "net/es/", "block"),
    }
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(cases)], "page_id long, url string, host string")
    rows = judge_urls(pages, sites, (Rule("*/bad/**", "block"),)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(cases.values())
    assert judge_urls(pages.limit(0), sites).count() == 0
    assert host_and_path("x://") == ("", "")


def test_default_rules(spark):
    blocked = ["shop.example.org/login", "shop.example.org/en/login.php?x", "shop.example.org/cart/", "shop.example.org/cart", "shop.example.org/en/cart/1"]
    blocked += ["shop.example.org/checkout/", "shop.example.org/a/b/checkout", "example.org/wp-admin/x", "ad.doubleclick.net/x"]
    blocked += ["blog.adult-x.example.net/en/1", "free-bets.example.org", "my.casino/", "www.bigcasino.example.org/a", "example.poker"]
    allowed = ["example.org/", "example.org/cartoons/1", "example.org/news/casino-fire", "example.org/x/adult-x.example.net/", "alphabets.example.org/1", "uploads.example.org/a"]
    pages = spark.createDataFrame([(k, f"https://{url}") for k, url in enumerate(blocked + allowed)], "page_id long, url string")
    verdicts = [r.verdict for r in judge_urls(pages, []).orderBy("page_id").collect()]
    assert verdicts == ["block"] * len(blocked) + ["allow"] * len(allowed)


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_archives_give_back_every_page(spark, least_bytes):
    html = {1: "<p>ä</p>", 2: None, 3: "", 4: "<p>ä</p>", 5: "abc", 6: "abc", 7: "z\r\n\r\n" * 40_000, 8: "<p>ä</p>"}
    rows = [(k, f"http://x/{k}\r\n y" if k % 2 else None, h, 0) for k, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    got = {r.page_id: r for r in archive_and_read(spark, pages, least_bytes).collect()}
    assert set(got) == set(html)
    for page_id, text in html.items():
        data, row = (text or "").encode(), got[page_id]
        holder = max(k for k, t in html.items() if (t or "") == (text or ""))
        revisit = holder != page_id and len(data) >= least_bytes
        want = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", holder if revisit else None)
        assert (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) == want
        assert row.payload == (None if revisit else data)


def test_odd_pages(spark):
    pages = spark.createDataFrame([(None, None, None), (None, "u", "a"), (1, "u", "a"), (1, "u", "a")], "page_id long, url string, html string")
    got = Counter((r.page_id, r.record_type) for r in archive_and_read(spark, pages).collect())
    assert got == {(None, "response"): 2, (1, "response"): 2}
    assert archive_and_read(spark, pages.limit(0)).count() == 0


@pytest.mark.parametrize("count", [3, 70_000])
def test_directories_of_small_and_zip64_packages(tmp_path, count):
    path = tmp_path / "package.zip"
    with zipfile.ZipFile(path, "w") as out:
        for k in range(count):
            with out.open(f"m{k}", "w", force_zip64=k % 2 == 0) as member:
                member.write(b"data %d" % k)
        out.comment = b"a comment"
    with open_package(str(path)) as file:
        members = read_directory(file)
        assert [m.name for m in members] == [f"m{k}" for k in range(count)]
        last = members[-1]
        assert read_at(file, data_start(file, last), last.size) == b"data %d" % (count - 1)
