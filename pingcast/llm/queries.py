"""The operators applied to whole tables, with their results as compact digests.

Each function takes a session and a folder of tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingcast.llm import (
    byte_pair,
    covering,
    fingerprints,
    min_max,
    packing,
    passage_attention,
    periodic,
    prefix_trie,
    private_data,
    repeats,
    rule_forest,
    url_globs,
    web_archive,
)
from pingcast.llm.signatures import hex_text
from pingcast.llm.storage import Scratch

#: Sites to keep or drop, with their subdomains.
SITES = [
    url_globs.site_rule("com/", "allow"),
    url_globs.site_rule("example.com/en/", "block"),
    url_globs.site_rule("www.example.com/en/", "allow"),
    url_globs.site_rule("net/es/", "block"),
    url_globs.site_rule("net/fr/", "block"),
]
GOOD_SCORE = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC records in ZIP packages and list what the packages hold."""
    return web_archive.archive_and_read(spark, _table(spark, tables_dir, "pages"), with_payload=False).drop("url")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of all documents and whether the rules keep them."""
    return rule_forest.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a classifier that has not seen the held-out quarter of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scores = passage_attention.score_quality(_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHashes of four-word runs are linked by steps of at most four bits."""
    return covering.near_duplicates(_table(spark, tables_dir, "documents"), words=4, radius=4)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each document's fingerprint with an edited copy's and the next document's.

    For ids divisible by 20, ``near_docs`` also counts the documents within
    three bits, the document itself included.
    """
    scratch = Scratch(spark, "fingerprints")
    rows = fingerprints.edited_fingerprints(_table(spark, tables_dir, "documents"))
    prints = scratch.keep(rows.withColumn("edited", F.sha2("edited", 256)), "prints")
    asked = F.col("doc_id") % 20 == 0
    near = fingerprints.near_counts(
        prints.where(asked).select("fingerprint").distinct(), prints.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    )
    return prints.join(near, "fingerprint", "left").select(
        "doc_id",
        "n_chars",
        F.col("edited").alias("edited_sha256"),
        hex_text(F.col("fingerprint")).alias("fingerprint"),
        hex_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.when(asked, F.col("near")).alias("near_docs"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the urls of all pages by site rules, and by the kind of page elsewhere."""
    return url_globs.judge_urls(_table(spark, tables_dir, "pages"), SITES)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into tokens and decode them again; digests of both."""
    encoded = byte_pair.encode_documents(_table(spark, tables_dir, "documents"), vocabulary())
    return byte_pair.decode_documents(encoded, vocabulary()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate personal data in all documents."""
    found = private_data.find_private_data(_table(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, private_data.KINDS))
    of_kind = F.transform("base", lambda span: span["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(of_kind, k))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(private_data.KINDS)
    ]
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(as_text("base"), 256).alias("base_sha256"), as_text("spans").alias("spans"))


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 20 or more words that occur earlier out of all documents; a digest of what is kept."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"), width=20, keep_spacing=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 1024."""
    return packing.pack(_table(spark, tables_dir, "documents"), vocabulary(), window=1024, with_ids=False)


def collapsed_repetition(docs: DataFrame) -> DataFrame:
    """The periodic runs of all texts: their number, the longest one, and digests of all and of the texts without them."""
    found = periodic.collapse_repetition(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the conversations' prefix trie, with the text bytes that sharing them saves."""
    return prefix_trie.prefix_trie(turns, conversations).withColumnRenamed("saved_bytes", "saved_tokens")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share at least 85 % of their three-word runs."""
    return min_max.near_duplicates(_table(spark, tables_dir, "documents"), words=3, similarity=0.85)
