"""Message topics: Kafka through Spark's connector, or envelope-shaped files.

Envelope rows carry ``key, value, topic, partition, offset, timestamp,
timestampType``. A dump of a topic in that shape (Parquet) can stand in for
the topic itself, batch or stream.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingcast.schemas import ENVELOPE_SCHEMA
from pingcast.sources.tables import read_if_there


@dataclass(frozen=True)
class TopicConnection:
    """Broker address and SASL login. The password never appears in ``repr``."""

    bootstrap_servers: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "SCRAM-SHA-512"

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            login = "org.apache.kafka.common.security.scram.ScramLoginModule"
            opts.update(
                {
                    "kafka.security.protocol": self.security_protocol,
                    "kafka.sasl.mechanism": self.sasl_mechanism,
                    "kafka.sasl.jaas.config": (
                        f'{login} required username="{self.username}" password="{self.password}";'
                    ),
                }
            )
        return opts


def read_topic(
    spark: SparkSession,
    conn: TopicConnection,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """A bounded snapshot of a topic, as envelope rows (one task per topic partition)."""
    return (
        spark.read.format("kafka")
        .options(**conn.options())
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
    )


def stream_topic(
    spark: SparkSession,
    conn: TopicConnection,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """A topic as an unbounded stream of envelope rows.

    ``starting_offsets`` applies to the first run only; later runs resume
    from the offsets in the query's checkpoint. ``min_partitions`` splits
    the offset ranges of busy topic partitions over more tasks, without a
    shuffle, so JSON decoding uses the whole cluster. If the broker has
    dropped messages that were not read yet, the query fails, unless
    ``fail_on_data_loss`` is off: then it goes on after the gap.
    """
    reader = (
        spark.readStream.format("kafka")
        .options(**conn.options())
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def write_topic(df: DataFrame, conn: TopicConnection, topic: str) -> None:
    """Publish rows with ``key`` and ``value`` columns to a topic."""
    df.select("key", "value").write.format("kafka").options(**conn.options()).option("topic", topic).save()


def publish_files(df: DataFrame, path: str, topic: str) -> None:
    """Append rows with ``key`` and ``value`` columns to a topic kept as envelope-shaped Parquet.

    Each task fills a partition of its own, with offsets from 0. Later calls
    add further partitions, so that no two messages share a place. Only one
    writer may append at a time.
    """
    held = read_if_there(lambda: read_envelope_files(df.sparkSession, path))
    taken = -1 if held is None else held.agg(F.max("partition")).first()[0]
    first = 0 if taken is None else taken + 1
    row = F.monotonically_increasing_id()
    df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.shiftright(row, 33).cast("int") + first).alias("partition"),
        row.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(path)


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Envelope rows stored as Parquet, read as a batch."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_envelope_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows stored as Parquet, read as a stream.

    Files are taken in modification-time order; ``max_files_per_trigger``
    bounds each micro-batch. The checkpoint remembers which files were
    processed, so a restart resumes after them.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_glob(path))


def stream_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of any Parquet table, read as a stream of the files that are added to it."""
    return spark.readStream.schema(schema).parquet(_as_glob(path))


def _as_glob(path: str) -> str:
    # A one-element glob matches a single Parquet file as well as a folder
    # of files; the file stream source accepts a bare path only for folders.
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"
