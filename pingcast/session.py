"""Where jobs keep checkpoints and intermediate tables.

Everything a job writes besides its declared outputs goes under one work
root: the cluster's shared checkpoint folder (``spark.checkpoint.dir``, or
the directory set with ``SparkContext.setCheckpointDir``). Without either,
the session's warehouse directory is used, which is where Spark itself puts
managed tables.
"""

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pingcast"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a directory already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/lineage")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
