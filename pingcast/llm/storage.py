"""Intermediate tables of multi-pass jobs, in the cluster's shared folder.

A table that several passes read is written once and read back. That cuts
the lineage, and the files outlive any executor.
"""

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingcast.session import new_run_dir


class Scratch:
    """A fresh shared folder for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.path = new_run_dir(spark, job)

    def inside(self, name: str) -> "Scratch":
        """A folder in this one, for a step that names its own tables."""
        inner = copy(self)
        inner.path = f"{self.path}/{name}"
        return inner

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read from there."""
        target = f"{self.path}/{name}"
        df.write.parquet(target)
        return df.sparkSession.read.schema(df.schema).parquet(target)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which follows the cluster and input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hashed_share(df: DataFrame, most: int, *columns: str) -> DataFrame:
    """All rows if there are at most ``most``, else about as many, chosen by the hash of ``columns``.

    The number of partitions makes no difference to what is chosen or to its size.
    """
    share = most / max(df.count(), 1)
    return df if share >= 1 else df.where(F.xxhash64(*columns) < int((2 * share - 1) * 2.0**63))
