"""Quality rules whose limits an isolation forest finds.

Each text is reduced to the statistics that quality rules look at. Two of
them have fixed limits; an isolation forest judges all of them together.
Its trees split a sample of good documents, with some evenly spread values
between them, at random values of random statistics. A document that is soon alone differs from all good ones. How soon
is too soon follows from all labelled documents.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.llm.batches import map_values
from pingcast.llm.storage import Scratch, hashed_share

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!\"'(),-./:;?@[\\]^_`{}~+=0123456789"
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_STEPS = 1000


class Limits(NamedTuple):
    """Fixed limits: fewest words, and the most percent of words that may lie in repeated three-word runs."""

    least_words: int = 50
    most_repeated: int = 50


def rule_counts(text: str | None) -> tuple[int, ...]:
    """The counts of ``_COUNTS`` for one text, then those of capitals, of other marks and of different words."""
    text = text or ""
    data = text.encode("utf-8")
    words = data.split()
    amount = lambda kinds: len(data) - len(data.translate(None, kinds))
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    return (
        len(words), len(text) - amount(_SPACE), amount(_SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        amount(_CAPITALS), amount(_MARKS), len(set(words)),
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word runs that the text has twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    often, covered, end = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if often[run] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def features(counts: np.ndarray) -> np.ndarray:
    """Statistics between 0 and 1 that hardly depend on a text's length, one row for each document."""
    words, chars, symbols, lines, repeats, capitals, marks, different = counts.T
    share = lambda part, whole: np.minimum(part / np.maximum(whole, 1), 1)
    return np.stack(
        [
            share(chars, 20 * words), share(symbols, words), share(lines * 10, words), share(repeats, words),
            share(capitals, chars), share(marks, 2 * words), np.log1p(different) / np.maximum(np.log1p(words), 1),
        ],
        axis=1,
    )


def with_background(good: np.ndarray, share: float = 0.2, seed: int = 1) -> np.ndarray:
    """``good`` and, for each 1 / ``share`` rows, one spread evenly over all possible values.

    A statistic that is the same in all good documents could not be split
    otherwise, and bad values in it would go unseen.
    """
    spread = np.random.default_rng(seed).uniform(size=(int(len(good) * share), good.shape[1]))
    return np.concatenate([good, spread])


class IsolationForest:
    """Random trees over a sample; unusual rows end on short paths."""

    def __init__(self, sample: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 42):
        draw = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(max(min(rows, len(sample)), 2))))
        self.usual = _path(np.array([min(rows, len(sample))]))[0]
        grown = [self._grow(sample[draw.permutation(len(sample))[:rows]], draw) for _ in range(trees)]
        self.feature, self.split, self.length = (np.stack(part) for part in zip(*grown))

    def _grow(self, sample: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
        """One tree in heap order: the feature (-1: leaf) and value of each split, and the path length at each leaf."""
        size = 2 << self.depth
        feature, split, length = np.full(size, -1), np.zeros(size), np.zeros(size)
        waiting = [(1, 0, sample)]
        while waiting:
            node, depth, rows = waiting.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            open_ = (low < high).nonzero()[0]
            if depth == self.depth or len(rows) < 2 or not len(open_):
                length[node] = depth + _path(np.array([len(rows)]))[0]
                continue
            chosen = draw.choice(open_)
            value = draw.uniform(low[chosen], high[chosen])
            left = rows[:, chosen] <= value
            feature[node], split[node] = chosen, value
            waiting += [(2 * node, depth + 1, rows[left]), (2 * node + 1, depth + 1, rows[~left])]
        return feature, split, length

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 (usual) and 1 (isolated at once)."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                chosen = feature[node]
                node = np.where(chosen < 0, node, 2 * node + (rows[each, chosen] > split[node]))
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / max(self.usual, 1e-9))


def _path(count: np.ndarray) -> np.ndarray:
    """The mean path length of a search tree over ``count`` rows."""
    inner = np.maximum(count - 1, 1)
    return np.where(count > 1, 2 * (np.log(inner) + 0.5772156649) - 2 * inner / np.maximum(count, 1), 0.0)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: Limits = Limits(),
    sample_rows: int = 20_000,
    lost_share: float = 0.002,
) -> DataFrame:
    """Rule counts and verdict for every document.

    Returns ``doc_id``, the counts ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed`` (a fixed limit is broken), ``kept`` and
    ``isolation`` (the forest's score).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1: good).
    The forest grows from at most ``sample_rows`` good documents, chosen by
    the hash of their ids. A document is dropped above the score that at most
    ``lost_share`` of all good labelled documents exceed. Without good labels
    only the fixed limits count.

    Every row gives one row. A null text counts as empty and fails. Null
    labels and labels of unknown documents are left out.
    """
    scratch = Scratch(docs.sparkSession, "rule-forest")
    more = "capitals long, marks long, n_different long"

    def setup():
        return lambda texts: list(zip(*map(rule_counts, texts)))

    stats = scratch.keep(map_values(docs, "text", f"{_COUNTS}, {more}", setup), "counts")
    names = stats.columns[1:]
    failed = (F.col("n_words") < limits.least_words) | (100 * F.col("n_repeat_words") > limits.most_repeated * F.col("n_words"))
    good = stats.where(~failed).join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    # Only a few more than needed are sorted, so that each partition sends its share and not a full sample.
    few = hashed_share(good, sample_rows + sample_rows // 10, "doc_id")
    sample = few.orderBy(F.xxhash64("doc_id"), *names).limit(sample_rows).select(*names).toPandas()
    forest = IsolationForest(with_background(features(sample.to_numpy(np.float64)))) if len(sample) > 1 else None

    def scored(df: DataFrame) -> DataFrame:
        def setup():
            def work(rows: list[dict]) -> list:
                counts = np.array([[row[name] for name in names] for row in rows], np.float64)
                return [forest.score(features(counts)) if forest else np.zeros(len(rows))]

            return work

        both = df.select("doc_id", F.struct(*names).alias("counts"))
        return map_values(both, "counts", "isolation double", setup, keep=("doc_id", "counts")).select("doc_id", "counts.*", "isolation")

    bins = scored(good).groupBy(F.ceil(F.col("isolation") * _STEPS).alias("step")).count().collect()
    limit = score_limit({row["step"]: row["count"] for row in bins}, lost_share)
    return scored(stats).select(
        "doc_id", *names[:5], failed.alias("base_failed"), (~failed & (F.col("isolation") <= limit)).alias("kept"), "isolation"
    )


def score_limit(good: dict[int, int], lost_share: float) -> float:
    """The lowest score that at most ``lost_share`` of the good documents exceed.

    ``good`` counts them by score, rounded up to thousandths.
    """
    allowed, above = lost_share * sum(good.values()), 0
    for step in sorted(good, reverse=True):
        above += good[step]
        if above > allowed:
            return step / _STEPS
    return 1.0
