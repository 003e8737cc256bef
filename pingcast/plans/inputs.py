"""Reading the input tables of a job from a folder."""

from pyspark.sql import DataFrame, SparkSession

from pingcast.sources.topics import read_envelope_files, stream_envelope_files

# 2024-01-15T00:00:00Z: the delivery moment the shipped jobs judge campaigns at.
DEFAULT_AS_OF = 1705276800

MESSAGE_TABLES = ("ping_messages", "campaign_messages", "plan_messages")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, read as a batch."""
    if name in MESSAGE_TABLES:
        return read_envelope_files(spark, table_path(tables_dir, name))
    return spark.read.parquet(table_path(tables_dir, name))


def topic_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message table of the folder, read as a stream of envelope rows."""
    return stream_envelope_files(spark, table_path(tables_dir, name), max_files_per_trigger)
