"""From raw documents to packed training sequences.

Every stage reads the table that the one before wrote. The first four return
the columns of ``documents``: bad texts go, one of each group of near-duplicates
stays, repeated passages and personal data are taken out of the texts. The last
packs the tokens of what is left.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingcast.llm import covering, packing, passage_attention, private_data, repeats
from pingcast.llm.queries import GOOD_SCORE, vocabulary
from pingcast.llm.storage import Scratch


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return passage_attention.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), GOOD_SCORE)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return covering.keep_one_of_each(docs, words=4, radius=4)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has."""
    return _measured(repeats.cut_repeats(docs, width=20))


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(private_data.redacted_text(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 1024."""
    return packing.pack(docs, vocabulary(), window=1024)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("personal data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to the table that the last one wrote."""
    scratch, docs = Scratch(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
