"""Formats against their plain definitions, and what the trees add. All personal data here is made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pingcast.llm.private_data import (
    KINDS, Covered, Span, _examined, _fit, _training_rows, calibrated_limit, copies, find_private_data, formatted_spans, luhn_valid, outermost, redacted_text, span_features,
)
from tests.llm.conftest import prose

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARDS = ["4539578763621486", "6011000990139424"]


def plain_spans(text: str) -> list[tuple]:
    out = []
    for kind, pattern in enumerate(FORMATS.values()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            fits = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else None, 16 <= len(digits) <= 19 and luhn_valid(digits), 8 <= len(digits) <= 15]
            out += [(kind, *m.span())] if fits[kind] else []
    return out


@pytest.mark.parametrize("seed", range(5))
def test_formats_equal_their_definitions(seed):
    draw = random.Random(seed)
    parts = ["a.b@c.de", "@", "x@y", "@b.c", "1.2.3.4", ".5", "+1 (555) 010-0000", "+", "(", CARDS[0], CARDS[1][:8], " ", " ", "-", ".", "7", "300", "é", "\n", "%"]
    for _ in range(1500):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert [tuple(s) for s in formatted_spans(text)] == plain_spans(text), text


def test_overlaps_equal_comparing_all_spans():
    draw = random.Random(3)
    some = lambda: Span(draw.randrange(4), at := draw.randrange(30), at + draw.randint(1, 9))
    for _ in range(3000):
        spans, asked = [some() for _ in range(draw.randrange(8))], some()
        inner = [s for s in spans if any(o.start <= s.start and s.end <= o.end and o[1:] != s[1:] for o in spans)]
        assert sorted(outermost(spans)) == sorted(s for s in spans if s not in inner)
        covered = Covered(spans)
        assert covered.meets(asked) == any(asked.start < s.end and s.start < asked.end for s in spans)
        if not covered.meets(asked):
            covered.add(asked)
            assert covered.meets(asked) and covered.starts == sorted(covered.starts)


def test_trees_add_what_formats_miss(spark):
    rows = [(k, f"{prose(k, 20)} {CARDS[k % 2]} {prose(k + 900, 5)} +1 (555) 010-00{k % 90 + 10} {prose(k, 3)} 10.0.0.{k % 250} or 1234 567 {k}") for k in range(300)]
    rows += [(k, f"{prose(k, 9)} {CARDS[0]} {CARDS[1]} {prose(k, 9)}") for k in range(400, 420)]
    rows += [(1000, f"Cards {CARDS[0]} {CARDS[1]} here."), (1001, "Version 2.0 of 2024, 15 000 pages.")]
    found = {r.doc_id: r for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000].base == [] and [tuple(s) for s in found[1000].spans] == [(2, 6, 22), (2, 23, 39)]
    assert found[1001].spans == []
    assert all(set(map(tuple, r.base)) <= set(map(tuple, r.spans)) for r in found.values())


def test_a_common_shape_does_not_crowd_out_the_others(spark):
    rows = [(k, f"{prose(k, 20)} {CARDS[k % 2]} {prose(k + 900, 5)}") for k in range(300)]
    rows += [(k, "Mail a.b@example.com now. " * 500) for k in range(1000, 1100)] + [(1, f"Cards {CARDS[0]} {CARDS[1]} here.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert redacted_text(docs).where("text like 'Cards%'").first().text == "Cards <CARD> <CARD> here."


def test_cards_among_neighbouring_numbers(spark):
    grouped = [" ".join(c[k : k + 4] for k in range(0, 16, 4)) for c in CARDS]
    cases = {
        " ".join(grouped): "<CARD> <CARD>",
        " ".join(grouped).replace(" ", "-"): "<CARD>-<CARD>",
        f"{grouped[0]} 737": "<CARD> 737",
        " ".join(CARDS * 3): " ".join(["<CARD>"] * 6),
        " ".join(grouped * 40): " ".join(["<CARD>"] * 80),
        " ".join(map(str, range(10, 400))): " ".join(map(str, range(10, 400))),
    }
    rows = [(k, f"{prose(k, 20)} {CARDS[k % 2]} {prose(k + 900, 5)}") for k in range(100, 400)]
    docs = spark.createDataFrame([*enumerate(cases), *rows], "doc_id long, text string")
    assert [r.text for r in redacted_text(docs).where("doc_id < 100").orderBy("doc_id").collect()] == list(cases.values())


def test_phones_without_country_code(spark):
    cases = {
        "Call (555) 010-0000 or 555-010-0001, now.": "Call <PHONE> or <PHONE>, now.",
        "Tel. 030 12345678 and 01 42 68 53 00": "Tel. <PHONE> and <PHONE>",
        "+1 (555) 010-0000 10.0.0.1": "<PHONE> <IP>",
        "Write to info@müller.example, not to me@home": "Write to <EMAIL>, not to me@home",
        "On 2024-01-15 and 15.01.2024, 2019-2024, 15 000 000 pages": "On 2024-01-15 and 15.01.2024, 2019-2024, 15 000 000 pages",
    }
    rows = [(k, f"{prose(k, 20)} {CARDS[k % 2]} {prose(k, 5)} +1 (555) 010-00{k % 90 + 10}, 2023-11-{k % 18 + 10}") for k in range(100, 400)]
    docs = spark.createDataFrame([*enumerate(cases), *rows], "doc_id long, text string")
    assert [r.text for r in redacted_text(docs).where("doc_id < 100").orderBy("doc_id").collect()] == list(cases.values())
    assert redacted_text(docs.where("doc_id = 0")).first().text == cases["Call (555) 010-0000 or 555-010-0001, now."]


def test_every_formatted_span_teaches_both_labels():
    found = ["a.b@example.com", "10.0.0.1", CARDS[0], "+1 (555) 010-0000"]
    text = ", ".join(found * 50)
    rows = _training_rows(text, formatted_spans(text), [])
    want = Counter((label, kind) for n, span in enumerate(found) for label, _, kind, _ in copies(n, span))
    got = Counter()
    for (label, row), times in rows.items():
        got[label, row[0]] += times
    assert got == {key: 50 * n for key, n in want.items()} and len(want) == 8


def planted(draw: random.Random, kind: int) -> str:
    """Made-up data of a kind, written in a way that the fixed formats miss or would miss beside other numbers."""
    number = lambda size: "".join(draw.choice("23456789") for _ in range(size))
    if kind == 0:
        return f"{draw.choice('abcxyz')}{number(2)}@{draw.choice(['müller', 'žena', 'señal'])}.{draw.choice(['de', 'example', 'org'])}"
    if kind == 2:
        card = next(n + c for n in [number(15)] for c in "0123456789" if luhn_valid(n + c))
        by = draw.choice(["", " ", "-"])
        return by.join(card[k : k + 4] for k in range(0, 16, 4)) + draw.choice([" 737", " 12 2027", " 0425"])
    a, b, c = number(3), number(3), number(4)
    return draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}", f"phone {a}{b}{c}", f"0{a} {b}{c}"])


def test_recall_of_unformatted_data_and_plain_numbers(spark):
    draw = random.Random(5)
    rows = [(k, f"{prose(k, 12)} {planted(draw, k % 4)} {prose(k + 1, 4)}") for k in range(1200) if k % 4 != 1]
    plain = ["order {n}", "in 20{y}-0{d}-1{d}", "{d}{d} {y}0 {y}1 people", "version {d}.{y}.{d}", "token a{n}f{n}b", "pages {y}-{y}5", "{d}.{n}"]
    rows += [(k, f"{prose(k, 12)} {draw.choice(plain).format(n=draw.randrange(10**8, 10**10), y=draw.randint(10, 29), d=draw.randint(1, 9))} {prose(k, 4)}") for k in range(2000, 3000)]
    found = {r.doc_id: {s.kind for s in r.spans} for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    recall = {kind: sum(kind in found[k] for k in range(kind, 1200, 4)) / 300 for kind in (0, 2, 3)}
    assert min(recall.values()) >= 0.9, recall
    assert sum(bool(found[k]) for k in range(2000, 3000)) <= 10


def test_format_and_context_decide(spark):
    detector = _fit(spark.createDataFrame([], "known array<struct<label: int, features: array<int>, times: long>>"), 0.995, 100)
    used = {int(f) for trees in detector.trees for feature, split, _ in trees.trees for f in feature[split < 64]}
    assert len(used) >= 10 and used & {14, 15, 16}
    score = lambda text, found: detector.score(np.array([span_features(text, Span(3, at := text.index(found), at + len(found)))]))[0]
    assert score("Please call 2025550143 now", "2025550143") > 0.5 > score("Your order 2025550143 is here", "2025550143")


def test_all_rows_teach_the_trees_wherever_they_lie(spark):
    rows = [(k, f"{prose(k, 5)} {CARDS[k % 2]} {prose(k + 900, 2)} +1 (555) 010-00{k % 90 + 10}, a.{k}@example.com") for k in range(40)]
    known = _examined(spark.createDataFrame(rows, "doc_id long, text string")).select("known")
    here, spread = _fit(known, 0.995, 1_000_000), _fit(known, 0.995, 400)
    assert here.limits == spread.limits
    for one, other in zip(here.trees, spread.trees):
        assert one.base == other.base and np.array_equal(one.trees, other.trees)


def test_redaction_is_the_same_when_rows_stay_on_the_executors(spark):
    rows = [(k, f"{prose(k, 5)} {CARDS[k % 2]} {CARDS[0]} {prose(k, 2)} call 555-010-00{k % 90 + 10}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(redacted_text(docs, most_rows=200).collect()) == set(redacted_text(docs).collect())


def test_limit_keeps_precision():
    assert calibrated_limit({(900, 1): 99, (500, 0): 1, (400, 1): 50, (100, 0): 80}, 0.99) == 0.4
    assert calibrated_limit({}, 0.99) == 1.0


def test_odd_rows_and_redaction(spark, odd_docs, odd_rows, no_docs):
    found = find_private_data(odd_docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in odd_rows)
    assert find_private_data(no_docs).count() == redacted_text(no_docs).count() == 0
    kept = redacted_text(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(odd_rows)
    docs = spark.createDataFrame([(1, f"Mail a.b@example.com or call +1 (555) 010-0000, card {CARDS[0]}.", "en")], "doc_id long, text string, lang string")
    assert redacted_text(docs).first().text == "Mail <EMAIL> or call <PHONE>, card <CARD>."
    assert len(KINDS) == 4
