"""A quality classifier that learns which passages of a document matter.

Labels belong to documents, but quality shows in passages. Each passage is
encoded by itself; a gated attention network weighs the passages, and the
weighted sum of their codes gives the document's score. All weights are
learnt together from document labels (attention-based multiple-instance
learning).

A network is first fitted on a few thousand documents. If there are more, each
task goes on from there with its own share of them, and the mean of the
networks that come out is the one that scores. So every label counts, and no
task has to hold all documents.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.llm.batches import bounded, carrying, map_values, unpacked

_PASSAGE = 600
_PAIRS = 512
_WIDTH = 256 + _PAIRS + 2
_CODE, _GATE = 32, 16
_MOST_PASSAGES = 20_000


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of about 600 bytes; an empty text is one empty passage.

    Features are the shares of all byte values and of hashed byte pairs, and
    how many of the words are different and how long they are.
    """
    data = (text or "").encode("utf-8")
    count = max(1, round(len(data) / _PASSAGE))
    edges = np.linspace(0, len(data), count + 1).astype(np.int64)
    raw = np.frombuffer(data, np.uint8).astype(np.int64)
    row = np.repeat(np.arange(count), np.diff(edges))
    rows = np.zeros((count, _WIDTH), np.float32)
    sizes = np.maximum(np.diff(edges), 1)[:, None]
    rows[:, :256] = np.bincount(row * 256 + raw, minlength=256 * count).reshape(count, 256) / sizes
    pairs = (raw[:-1] * 31 + raw[1:] * 7) % _PAIRS
    rows[:, 256:-2] = np.bincount(row[1:] * _PAIRS + pairs, minlength=_PAIRS * count).reshape(count, _PAIRS) / sizes
    np.sqrt(rows, out=rows)
    for n, (start, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        words = data[start:end].split()
        rows[n, -2:] = len(set(words)) / max(len(words), 1), min(len(words) / 100, 2)
    return rows


class Network:
    """Encoder, gated attention and classifier, with their gradients."""

    def __init__(self, seed: int = 42):
        draw = np.random.default_rng(seed)
        normal = lambda rows, columns: (draw.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)
        self.weights = {
            "encode": normal(_WIDTH, _CODE) * 3, "lift": np.zeros(_CODE, np.float32), "look": normal(_CODE, _GATE), "gate": normal(_CODE, _GATE),
            "weigh": normal(_GATE, 1)[:, 0], "judge": normal(_CODE, 1)[:, 0], "bias": np.zeros(1, np.float32),
        }

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of documents whose passages begin at ``starts`` in ``rows``, and what the gradients need."""
        w = self.weights
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(rows)]))
        code = np.tanh(rows @ w["encode"] + w["lift"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-code @ w["gate"]))
        raw = (look * gate) @ w["weigh"]
        share = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        share /= np.add.reduceat(share, starts)[owner]
        pooled = np.add.reduceat(code * share[:, None], starts, axis=0)
        return 1 / (1 + np.exp(-np.clip(pooled @ w["judge"] + w["bias"], -30, 30))), (owner, code, look, gate, share, pooled)

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        scores, (owner, code, look, gate, share, pooled) = self.forward(rows, starts)
        error = (scores - labels) * importance / len(labels)
        d_pooled = error[:, None] * w["judge"]
        d_share = (code * d_pooled[owner]).sum(axis=1)
        d_raw = share * (d_share - np.add.reduceat(share * d_share, starts)[owner])
        d_look = d_raw[:, None] * w["weigh"] * gate * (1 - look**2)
        d_gate = d_raw[:, None] * w["weigh"] * look * gate * (1 - gate)
        d_code = share[:, None] * d_pooled[owner] + d_look @ w["look"].T + d_gate @ w["gate"].T
        d_code *= 1 - code**2
        return {
            "encode": rows.T @ d_code, "lift": d_code.sum(axis=0), "look": code.T @ d_look, "gate": code.T @ d_gate,
            "weigh": (look * gate).T @ d_raw, "judge": pooled.T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(
        self, documents: list[np.ndarray], labels: np.ndarray, rounds: int = 12, batch: int = 64, rate: float = 0.004, good: float | None = None
    ) -> None:
        """Learn from documents' passages with Adam; both classes weigh the same.

        ``good`` is the share of good documents, if not that of ``labels``.
        """
        draw = np.random.default_rng(7)
        good = labels.mean() if good is None else good
        importance = np.where(labels == 1, 0.5 / max(good, 1e-6), 0.5 / max(1 - good, 1e-6))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for _ in range(rounds):
            order = draw.permutation(len(documents))
            for at in range(0, len(order), batch):
                chosen, step = order[at : at + batch], step + 1
                rows = np.concatenate([documents[k] for k in chosen]).astype(np.float32)
                starts = np.cumsum([0, *(len(documents[k]) for k in chosen[:-1])])
                for name, slope in self.gradients(rows, starts, labels[chosen], importance[chosen]).items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.999 * second[name] + 0.001 * slope**2
                    change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] = (self.weights[name] - rate * change).astype(np.float32)

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, documents[:-1])])
        return self.forward(np.concatenate(documents), starts)[0]


def train(docs: DataFrame, labels: DataFrame, start_rows: int = 6_000) -> Network | None:
    """Fit a network on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); other values
    are left out. One task fits the network on the first ``start_rows``
    documents, by the hash of their ids; if there are more, all tasks refine
    it on all of them. None if no labelled document is there.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    network = _started(docs, known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(start_rows))
    count, good = known.agg(F.count("*"), F.avg("quality")).first()
    return network if network is None or count <= start_rows else _refined(network, docs, known, good)


def _started(docs: DataFrame, chosen: DataFrame) -> Network | None:
    """A network fitted in one task, on the documents of a short list of labels."""
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    coded = map_values(sample, "text", "passages binary", lambda: lambda texts: [[encode_passages(t).astype(np.float16).tobytes() for t in texts]], keep=("doc_id", "quality"))

    def fit(group: pa.Table) -> pa.Table:
        rows = group.sort_by("doc_id")
        documents = [np.frombuffer(p, np.float16).reshape(-1, _WIDTH) for p in rows["passages"].to_pylist()]
        network = Network()
        network.fit(documents, rows["quality"].to_numpy().astype(np.float64))
        return pa.table({"name": list(network.weights), "value": pa.array([v.astype(np.float32).tobytes() for v in network.weights.values()], pa.binary())})

    learnt = coded.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "name string, value binary").collect()
    if not learnt:
        return None
    network = Network()
    for row in learnt:
        network.weights[row["name"]] = np.frombuffer(row["value"], np.float32).reshape(network.weights[row["name"]].shape)
    return network


def _refined(network: Network, docs: DataFrame, known: DataFrame, good: float) -> Network:
    """The mean of the networks that tasks make of ``network``, each with its share of the labelled documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, passages, documents, labels = Network(), 0, 0, [], []
        own.weights = dict(network.weights)

        def learn() -> None:
            own.fit(documents, np.array(labels, np.float64), rounds=3, rate=0.001, good=good)
            documents.clear()
            labels.clear()

        for batch in batches:
            for part in bounded(batch, "text"):
                for text, label in zip(part.column("text").to_pylist(), part.column("quality").to_pylist()):
                    documents.append(encode_passages(text).astype(np.float16))
                    labels.append(label)
                    seen, passages = seen + 1, passages + len(documents[-1])
                    if passages >= _MOST_PASSAGES:
                        learn()
                        passages = 0
        if documents:
            learn()
        if seen:
            values = [v.ravel() for v in own.weights.values()]
            yield pa.RecordBatch.from_pydict({"name": list(own.weights), "seen": [seen] * len(values), "value": pa.array(values, pa.list_(pa.float32()))})
        pa.default_memory_pool().release_unused()

    # Labels grow with the documents, so they are not broadcast.
    texts = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id").select("text", "quality")
    tuned = texts.mapInArrow(run, "name string, seen long, value array<float>").select("name", "seen", F.posexplode("value").alias("at", "weight"))
    mean = tuned.groupBy("name", "at").agg((F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum("seen")).alias("weight")).toPandas()
    refined = Network()
    for name, rows in mean.groupby("name"):
        refined.weights[name] = rows.sort_values("at")["weight"].to_numpy(np.float32).reshape(refined.weights[name].shape)
    return refined


def scorer(network: Network | None) -> Callable[[], Callable[[list], list]]:
    """Set-up for ``map_values``: from texts to scores, 0 to 1. Without a network every text scores 1."""

    def setup():
        def work(texts: list[str | None]) -> list:
            if network is None:
                return [np.ones(len(texts))]
            return [np.concatenate([network.score([encode_passages(t) for t in texts[n : n + 32]]) for n in range(0, len(texts), 32)]).astype(np.float64)]

        return work

    return setup


def score_quality(docs: DataFrame, labels: DataFrame, start_rows: int = 6_000) -> DataFrame:
    """The quality of every document: ``doc_id, score``, higher for better texts.

    ``docs`` needs ``doc_id`` and ``text``; nothing else goes into a score.
    Every row gives one row. A null text counts as empty. Without labelled
    documents every score is 1.
    """
    return map_values(docs, "text", "score double", scorer(train(docs, labels, start_rows)))


def keep_good(docs: DataFrame, labels: DataFrame, least: float, start_rows: int = 6_000) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    scored = map_values(carrying(docs), "text", "score double", scorer(train(docs, labels, start_rows)), keep=("row", "text"))
    return unpacked(scored.where(F.col("score") >= least), docs.columns)
