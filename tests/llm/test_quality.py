"""Quality rules and the classifier: exact counts, and accuracy on documents they have not seen."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingcast.llm.passage_attention import Network, encode_passages, score_quality
from pingcast.llm.rule_forest import IsolationForest, features, judge_quality, repeated_words, rule_counts, score_limit
from pingcast.llm.storage import hashed_share
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def junk(seed: int) -> str:
    """Made-up bad text: each word followed by symbols, or one word over and over."""
    words = prose(seed, 120).split()
    return " ".join(w + "###" for w in words) if seed % 2 else " ".join(words[:2] * 60)


@pytest.fixture(scope="module")
def graded(spark):
    rows = [(k, junk(k) if k % 5 == 0 else prose(k, 60 + k % 90), 0 if k % 5 == 0 else 1) for k in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(3, None), (9999, 1)], "doc_id long, quality int")
    return docs, labels, {r[0]: r[2] for r in rows}


def test_counts_equal_the_definitions():
    draw = random.Random(2)
    for _ in range(400):
        text = "".join(draw.choice(["a", "b", "é", "#", "$|", " ", " ", "\n", "\t", "\x0b", "\xa0"]) for _ in range(draw.randint(0, 60)))
        words = WORD.findall(text)
        lines = text.split("\n")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + d for k, run in enumerate(runs) if runs.count(run) > 1 for d in range(3)}
        again = sum(bool(WORD.search(line)) and line in lines[:k] for k, line in enumerate(lines))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert rule_counts(text)[:5] == want
    assert repeated_words([]) == 0


def test_forest_isolates_what_is_unusual():
    draw = np.random.default_rng(1)
    forest = IsolationForest(draw.normal(size=(2000, 3)))
    usual, odd = forest.score(draw.normal(size=(200, 3))), forest.score(draw.normal(size=(50, 3)) + 6)
    assert np.quantile(usual, 0.9) < odd.min()
    assert score_limit({500: 90, 600: 9, 900: 1}, 0.05) == 0.6
    assert score_limit({}, 0.05) == 1.0


def test_rules_drop_junk_and_keep_prose(graded):
    docs, labels, good = graded
    rows = judge_quality(docs, labels).collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert sum(not kept[k] for k, q in good.items() if q == 0) >= 0.95 * 120
    assert sum(kept[k] for k, q in good.items() if q == 1) >= 0.97 * 480


def test_classifier_ranks_unseen_documents(graded):
    docs, labels, good = graded
    scores = {r.doc_id: r.score for r in score_quality(docs, labels.where("doc_id % 3 != 0")).collect()}
    unseen = [k for k in good if k % 3 == 0]
    assert sum((scores[k] >= 0.7) == (good[k] == 1) for k in unseen) >= 0.97 * len(unseen)


def test_classifier_learns_from_all_labels(spark, graded):
    docs, labels, good = graded
    # Made-up texts that look bad and are marked good; their ids come last by hash, so the first fit has none of them.
    late = [r.id for r in spark.range(10_000, 14_000).orderBy(F.xxhash64("id").desc()).limit(700).collect()]
    more = docs.union(spark.createDataFrame([(k, re.sub("[aeiou]", "7", prose(k, 90))) for k in late], docs.schema))
    marked = labels.union(spark.createDataFrame([(k, 1) for k in late[:600]], labels.schema))
    unseen = F.col("doc_id").isin(late[600:])
    taught, untaught = (score_quality(more, given, 300).where(unseen).agg(F.avg("score")).first()[0] for given in (marked, labels))
    assert taught > untaught + 0.2


def test_gradients_follow_the_loss():
    network, draw = Network(), np.random.default_rng(3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    documents = [encode_passages(prose(k, 300)).astype(np.float64) for k in range(4)]
    rows, starts = np.concatenate(documents), np.cumsum([0, *map(len, documents[:-1])])
    labels, weight = np.array([1.0, 0, 1, 0]), np.array([1.0, 2, 1, 1])

    def loss() -> float:
        p = network.forward(rows, starts)[0]
        return float(-(weight * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).mean())

    slopes = network.gradients(rows, starts, labels, weight)
    for name, values in network.weights.items():
        at = tuple(draw.integers(0, n) for n in values.shape)
        kept = values[at]
        values[at] = kept + 1e-5
        above = loss()
        values[at] = kept - 1e-5
        below = loss()
        values[at] = kept
        assert slopes[name][at] == pytest.approx((above - below) / 2e-5, rel=1e-3, abs=1e-7)


def test_odd_rows(odd_docs, odd_rows, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (7, 0), (8, 1), (None, 1), (2, None)], "doc_id long, quality int")
    rules, scores = judge_quality(odd_docs, labels).collect(), score_quality(odd_docs, labels).collect()
    ids = sorted(str(i) for i, _ in odd_rows)
    assert sorted(str(r.doc_id) for r in rules) == ids == sorted(str(r.doc_id) for r in scores)
    assert all(r.base_failed and not r.kept for r in rules if r.doc_id in (3, 4, 5, 6, 7))
    assert all(0 <= r.score <= 1 for r in scores)
    none = labels.limit(0)
    assert judge_quality(no_docs, none).count() == score_quality(no_docs, none).count() == 0
    assert {r.score for r in score_quality(odd_docs, none).collect()} == {1.0}


def test_share_has_the_smallest_hashes_however_rows_are_spread(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    first = [r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).limit(900).collect()]
    for parts in (2, 20):
        share = hashed_share(rows.repartition(parts), 1000, "doc_id")
        assert 900 <= share.count() <= 1100
        assert [r.doc_id for r in share.orderBy(F.xxhash64("doc_id")).limit(900).collect()] == first
    assert hashed_share(rows, 20_000, "doc_id").count() == 20_000
