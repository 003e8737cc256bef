"""Near-duplicates by min-max hashing against a comparison of all pairs."""

import random

import pytest

from pingcast.llm.min_max import band_count, near_duplicates
from tests.llm.conftest import prose


def plain_set(text: str, width: int) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def plain_components(rows: list[tuple], width: int, percent: int) -> dict:
    """``doc_id`` to the number of shingles and smallest reachable id, over all pairs."""
    sets = {i: plain_set(t, width) for i, t in rows if i is not None}
    root = {}
    for start in sorted(sets):
        waiting = [start]
        while waiting:
            at = waiting.pop()
            if at in root:
                continue
            root[at] = start
            waiting += [
                i for i, s in sets.items() if i not in root and s & sets[at] and 100 * len(s & sets[at]) >= percent * len(s | sets[at])
            ]
    return {i: (len(s), root[i]) for i, s in sets.items()}


def edited(text: str, draw: random.Random, share: float) -> str:
    return " ".join(w if draw.random() > share else "new" + str(draw.random()) for w in text.split(" "))


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Made-up texts with copies around each threshold, chains of small edits and words in common."""
    draw, rows = random.Random(5), []
    for family in range(25):
        text = prose(100 + family, draw.choice([4, 9, 40, 150]))
        for _ in range(draw.randint(1, 12)):
            if draw.random() < 0.4:
                text = edited(text, draw, 0.02)
            rows.append(edited(text, draw, draw.choice([0, 0.01, 0.03, 0.05])))
    draw.shuffle(rows)
    return [(3 * k - 50, t.upper() if k % 5 == 0 else t) for k, t in enumerate(rows)]


@pytest.mark.parametrize("group_shingles", [2_000_000, 300])
def test_components_equal_those_of_all_pairs(spark, families, group_shingles):
    docs = spark.createDataFrame(families, "doc_id long, text string").repartition(3)
    found = near_duplicates(docs, words=3, similarity=0.85, group_shingles=group_shingles).collect()
    want = plain_components(families, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want and len(found) == len(families)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert 1 < len({root for _, root in want.values()}) < len(want)


def test_odd_rows(odd_docs, odd_rows, no_docs):
    rows = near_duplicates(odd_docs, words=3, similarity=0.85).collect()
    want = plain_components(odd_rows, 3, 85)
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted(i for i, _ in odd_rows if i is not None)
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == want[row.doc_id]
    assert near_duplicates(no_docs).count() == 0


def test_pairs_at_the_threshold_are_hardly_ever_missed():
    for similarity in (0.5, 0.8, 0.85, 0.95):
        assert (1 - similarity**4) ** band_count(similarity) <= 1e-9
