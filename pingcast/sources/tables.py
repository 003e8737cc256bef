"""File tables: idempotent batch appends, partitioned landing and snapshots.

These give the guarantees the jobs need on plain Parquet: a retried
micro-batch replaces its own output instead of adding to it, and a table
replaced as a whole is swapped in by one commit record, so readers see the
old version or the new one, never a mix.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pingcast.operators.dedup import last_per_key

QUERY_COLUMN, BATCH_COLUMN = "query_id", "batch_id"


def running_query(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch is being handled.

    It belongs to the query's checkpoint: restarts keep it, and a new
    checkpoint, which counts its batches from 0 again, has another one.
    Outside a stream it is ``none``.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist. Other errors rise."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition folder of a table.

    Re-running the same batch of the same query overwrites that folder only,
    so retries and restarts never duplicate rows, and a new checkpoint adds to
    what is there.
    """
    folder = f"{QUERY_COLUMN}={running_query(df.sparkSession)}/{BATCH_COLUMN}={int(batch_id)}"
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def batch_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """All rows written by ``write_batch`` with the query and batch that wrote them; None before the first."""
    full = T.StructType(schema.fields + [T.StructField(QUERY_COLUMN, T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())])
    return read_if_there(lambda: spark.read.schema(full).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch``, without the query and batch columns.

    A table that no batch has written yet reads as empty.
    """
    rows = batch_rows(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.drop(QUERY_COLUMN, BATCH_COLUMN)


def write_by_date(df: DataFrame, path: str, date_col: str, cluster_by=()) -> None:
    """Land rows partitioned by a date column, replacing only the dates present.

    Rows are range-partitioned on the date (and ``cluster_by``) first, so
    each task writes a few contiguous dates and a busy date is split over
    several tasks instead of landing in one.
    """
    (
        df.repartitionByRange(date_col, *cluster_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


class SnapshotTable:
    """A table replaced as a whole, version by version.

    Each version is written to its own folder; a row in the commit log
    then makes it current. A crash before the commit leaves the previous
    version current. A commit can carry the name of the change that it holds,
    so that a retry can tell whether the change is in the table already.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        return read_if_there(lambda: spark.read.schema("version long, change string").parquet(f"{self.path}/_commits"))

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{int(version):020d}"

    def current_version(self, spark: SparkSession) -> int | None:
        commits = self._commits(spark)
        return None if commits is None else commits.agg(F.max("version")).first()[0]

    def holds(self, spark: SparkSession, change: str) -> bool:
        """Whether a commit named ``change`` was made."""
        commits = self._commits(spark)
        return commits is not None and not commits.where(F.col("change") == change).isEmpty()

    def read(self, spark: SparkSession) -> DataFrame | None:
        version = self.current_version(spark)
        return None if version is None else spark.read.parquet(self._version_path(version))

    def commit(self, df: DataFrame, change: str | None = None) -> None:
        """Make ``df``, which may read the current version, the next one."""
        spark = df.sparkSession
        version = (self.current_version(spark) or 0) + 1
        df.write.mode("overwrite").parquet(self._version_path(version))
        log = spark.createDataFrame([(version, change)], "version long, change string")
        log.write.mode("append").parquet(f"{self.path}/_commits")

    def upsert(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], change: str | None = None) -> None:
        """Merge rows into the table: per key, the greatest in ``order_by`` of old and new stays.

        The ordering columns have to be columns of the table, so that an
        older version that comes later changes nothing.
        """
        current = self.read(rows.sparkSession)
        merged = rows if current is None else current.unionByName(rows)
        self.commit(last_per_key(merged, keys, order_by), change)
