"""Tables that jobs write: retries, new checkpoints, upserts and appends that add nothing twice."""

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pingcast.functions.time import utc_date, utc_hour
from pingcast.operators.campaigns import NEWEST_CAMPAIGN, campaign_latest
from pingcast.plans import batch
from pingcast.plans.inputs import table
from pingcast.sources.tables import SnapshotTable, read_if_there


def test_only_a_missing_path_reads_as_empty(spark, tmp_path):
    assert read_if_there(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    with pytest.raises(AnalysisException):
        read_if_there(lambda: spark.range(1).select("missing"))


def test_upserts_keep_one_row_per_key(spark, data_dir, tmp_path):
    latest = campaign_latest(table(spark, f"{data_dir}/sf0.001", "campaign_messages"))
    campaigns = SnapshotTable(str(tmp_path))
    for rows in (latest, latest, latest.withColumns({"datetime_created": F.lit(1).cast("long"), "adv_campaign_content": F.lit("old")})):
        campaigns.upsert(rows, ["adv_campaign_id"], NEWEST_CAMPAIGN)
    assert campaigns.read(spark).exceptAll(latest).isEmpty() and campaigns.read(spark).count() == latest.count()


def test_appending_feedback_again_adds_nothing(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    first = batch.append_new_feedback(spark, tables, str(tmp_path)).count()
    assert first == batch.append_new_feedback(spark, tables, str(tmp_path)).count()
    assert first == batch.append_new_feedback(spark, tables, str(tmp_path), run_id=1).count() > 0


def test_hours_and_dates_are_utc_in_any_session(spark):
    moments = spark.range(1).select(F.timestamp_seconds(F.lit(1705271400)).alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = moments.select(F.unix_seconds(utc_hour(F.col("t"))), utc_date(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (1705269600, datetime.date(2024, 1, 14))


def test_joins_are_planned_without_running_a_job(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        batch.geo_offers(spark, tables), batch.subscriber_join(spark, tables)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    read_footers = 3
    assert len(jobs) <= read_footers
