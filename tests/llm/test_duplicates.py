"""Near-duplicate groups, repeated passages and fingerprints against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from pingcast.llm import covering, fingerprints, repeats
from pingcast.llm.components import _large_star, _small_star, components
from pingcast.llm.repeats import remove_repeats
from pingcast.llm.signatures import signed, weighted_majority
from pingcast.llm.storage import Scratch


def plain_simhash(text: str, width: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(values: list[int], radius: int) -> dict[int, int]:
    """The smallest value reachable from each, by comparing all pairs."""
    root = {}
    for start in sorted(values):
        if start in root:
            continue
        waiting = [start]
        while waiting:
            value = waiting.pop()
            if value not in root:
                root[value] = start
                waiting += [v for v in values if v not in root and ((v ^ value) & (2**64 - 1)).bit_count() <= radius]
    return root


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_some_mask_hides_every_small_difference(radius):
    draw, masks = random.Random(radius), covering.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for _ in range(3000):
        difference = sum(1 << b for b in draw.sample(range(64), radius))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("radius,bucket_limit", [(4, 20_000), (4, 3), (3, 3), (2, 3)])
def test_links_connect_what_all_pairs_would(spark, radius, bucket_limit):
    draw, values = random.Random(9), set()
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(25):
            values.add(signed(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5)))))
    links = covering.fingerprint_links(spark.createDataFrame([(v,) for v in values], "value long"), radius, bucket_limit)
    found = {r.node: r.root for r in components(links, Scratch(spark, "test")).collect()}
    want = reachable(list(values), radius)
    assert {v: found.get(v, v) for v in values} == want


def test_tables_of_masked_fingerprints_are_shuffled(spark, capsys):
    values = Scratch(spark, "test").keep(spark.range(50).toDF("value"), "values")
    covering.fingerprint_links(values, radius=4, bucket_limit=20_000).explain()
    plan = capsys.readouterr().out
    # Only the list of bits to flip, whose length is fixed, goes to every task; it is read twice.
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 4


def test_tables_that_grow_with_the_documents_are_never_broadcast(spark, odd_docs, capsys):
    links = Scratch(spark, "test").keep(spark.range(1, 50).selectExpr("id AS node", "id - 1 AS root"), "links")
    for table in (covering.near_duplicates(odd_docs, words=4, radius=4), _large_star(links), _small_star(links)):
        table.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in components(links, Scratch(spark, "test")).collect()}
    assert roots == {n: 0 for n in range(1, 300)} | {901: 900}


def test_near_duplicate_groups(odd_docs, odd_rows, no_docs):
    rows = covering.near_duplicates(odd_docs, words=4, radius=4).collect()
    prints = [(i, plain_simhash(t, 4)) for i, t in odd_rows]
    root = reachable([p for _, p in prints], 4)
    named = defaultdict(list)
    for doc_id, value in prints:
        named[root[value]] += [doc_id] if doc_id is not None else []
    want = Counter((i, f"{p:016x}", min(named[root[p]], default=None)) for i, p in prints)
    assert Counter(map(tuple, rows)) == want
    assert covering.near_duplicates(no_docs).count() == 0


def plain_removal(rows: list[tuple], width: int) -> Counter:
    seen, out = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - width + 1 if doc_id is not None else 0):
            window = tuple(words[k : k + width])
            if window in seen:
                gone.update(range(k, k + width))
            seen.add(window)
        out[doc_id, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)] += 1
    return out


def test_repeated_passages_go(spark, odd_docs, odd_rows, no_docs):
    once = list(dict.fromkeys(odd_rows))
    got = Counter(map(tuple, remove_repeats(odd_docs, 20, keep_spacing=False).collect()))
    want = plain_removal(once, 20)
    assert set(got) == set(want)
    assert {r[0]: n for r, n in got.items() if n > 1} == {9: 2}
    assert remove_repeats(no_docs).count() == 0
    spaced = {r.doc_id: r.text for r in remove_repeats(odd_docs, 20).collect()}
    assert spaced[2].count("\n") == 1 and " ".join(spaced[2].split()) == next(r[1] for r in want if r[0] == 2)


def test_groups_follow_the_number_of_windows(spark, odd_docs, monkeypatch):
    rows = lambda: Counter(map(tuple, remove_repeats(odd_docs, 20).collect()))
    want, groups, nodes = rows(), [], repeats._nodes
    monkeypatch.setattr(repeats, "_nodes", lambda width, count: groups.append(count) or nodes(width, count))
    monkeypatch.setattr(repeats, "_GROUP_WINDOWS", 100, raising=False)
    assert rows() == want and groups[0] > 80


def test_repeats_in_text_of_few_words(spark):
    draw = random.Random(4)
    rows = [(k, " ".join(draw.choice("ab") for _ in range(draw.randint(0, 60)))) for k in range(60)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 8, keep_spacing=False)
    assert Counter(map(tuple, got.collect())) == plain_removal(rows, 8)


def test_edited_texts_borrow_from_the_next(spark, odd_docs, odd_rows, no_docs):
    rows = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    texts = [t or "" for _, t in rows]
    want = Counter()
    for (doc_id, _), text, following in zip(rows, texts, texts[1:] + texts[:1]):
        quarter = len(text) // 4
        want[doc_id, len(text), text[: len(text) - quarter] + following[:quarter]] += 1
    got = fingerprints.edited_fingerprints(odd_docs).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited) for r in got) == want
    prints = fingerprints.TermPrints()
    assert all(r.edited_fingerprint == prints.of(r.edited) for r in got)
    assert fingerprints.edited_fingerprints(no_docs).count() == 0


def test_the_order_of_texts_is_planned_alike_at_every_width(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "string(id) as text")
    width, sizes = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (4, 80):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            ordered = fingerprints.with_next(docs)
            sizes.append(len(ordered._jdf.queryExecution().optimizedPlan().toString()))
            assert ordered.where("not borrowed").count() == 3000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert sizes[1] < 1.1 * sizes[0]


@pytest.mark.parametrize("count", [1, 2, 3, 7])
def test_weighted_votes(count):
    draw = np.random.default_rng(count)
    hashes = draw.integers(0, 2**63, 20_001, dtype=np.uint64)
    tied = np.concatenate([hashes, ~hashes])
    assert weighted_majority(tied, np.full(len(tied), 1 + np.log(count))) == 0
    weights = draw.integers(1, 9, len(hashes))
    votes = [int(weights[(hashes >> np.uint64(bit)) & np.uint64(1) == 1].sum()) for bit in range(64)]
    assert weighted_majority(hashes, weights) == sum(1 << bit for bit, n in enumerate(votes) if 2 * n > weights.sum())
    assert weighted_majority(hashes[:0], weights[:0]) == 0


def test_near_counts_equal_brute_force(spark):
    draw = random.Random(8)
    values = {signed(c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4)))) for c in [draw.getrandbits(64) for _ in range(15)] for _ in range(20)}
    rows = {v: draw.randint(1, 3) for v in values}
    asked = [v for v in values if v % 3 == 0]
    got = fingerprints.near_counts(
        spark.createDataFrame([(v,) for v in asked], "fingerprint long"), spark.createDataFrame(list(rows.items()), "fingerprint long, rows long")
    )
    near = lambda a: sum(n for v, n in rows.items() if ((a ^ v) & (2**64 - 1)).bit_count() <= 3)
    assert {r.fingerprint: r.near for r in got.collect()} == {a: near(a) for a in asked}
