"""Watching a running ping stream: counts per micro-batch, and the keys that dedup still remembers."""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingcast.functions.time import utc_date
from pingcast.operators.pings import POSITION_COLUMNS, is_valid_ping, parse_pings
from pingcast.sources.tables import BATCH_COLUMN, QUERY_COLUMN, batch_rows, running_query, write_batch
from pingcast.streaming.runner import BatchSink

COUNTS_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in ("messages", "accepted", "late", "rejected")]
    + [T.StructField("latest", T.TimestampType())]
)


def counted_intake(accepted_path: str, counts_path: str, delay: dt.timedelta = dt.timedelta(minutes=10)) -> BatchSink:
    """Micro-batch handler that stores usable pings and counts all messages in the same pass.

    A message is ``rejected`` when it is no valid ping, ``late`` when its event
    time lies more than ``delay`` before the latest one of earlier micro-batches, and
    ``accepted`` otherwise. Each micro-batch adds one row to the counts: those three,
    ``messages`` (their sum), ``day`` (the first producer date) and ``latest`` (event time).
    A repeated micro-batch replaces what it wrote before.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch_rows(spark, counts_path, COUNTS_SCHEMA)
        own = (F.col(QUERY_COLUMN) == running_query(spark)) & (F.col(BATCH_COLUMN) == batch_id)
        latest = None if counts is None else counts.where(~own).agg(F.max("latest")).first()[0]
        late = F.lit(False) if latest is None else F.col("timestamp") < F.lit(latest - delay)
        pings = parse_pings(batch.withColumnRenamed("timestamp", "arrival"), keep=("arrival",))
        judged = pings.withColumn("valid", F.coalesce(is_valid_ping(), F.lit(False))).withColumn("late", F.col("valid") & late)
        seen = Observation()
        counted = judged.observe(
            seen,
            F.min(utc_date(F.col("arrival"))).alias("day"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("valid") & ~F.col("late")).alias("accepted"),
            F.count_if("late").alias("late"),
            F.count_if(~F.col("valid")).alias("rejected"),
            F.max(F.when(F.col("valid"), F.col("timestamp"))).alias("latest"),
        )
        write_batch(counted.where("valid and not late").select(*POSITION_COLUMNS), accepted_path, batch_id)
        found = seen.get
        if found["messages"]:
            write_batch(spark.createDataFrame([tuple(found[c] for c in COUNTS_SCHEMA.names)], COUNTS_SCHEMA), counts_path, batch_id)

    return handle


def remembered_keys(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """The keys that a stopped stream's dedup holds in its stored state, as columns; None without such state."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'dedupe'").select("operatorId").take(1)
    if not operators:
        return None
    state = spark.read.format("statestore").option("operatorId", operators[0].operatorId).load(checkpoint)
    return state.select("key.*")
