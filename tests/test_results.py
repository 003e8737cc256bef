"""Results without reference SQL: approximations within their error bounds,
serialised messages that parse back to their rows, and write guarantees."""

import json
import math
import os

import pytest

from pyspark.sql import functions as F

from pingcast.plans import batch
from pingcast.plans.inputs import table
from pingcast.sources.tables import write_by_date


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_campaign_reach_within_bounds(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    exact = {r[0]: r[1] for r in batch.proximity_join(spark, d).groupBy("adv_campaign_id").agg(F.countDistinct("client_id")).collect()}
    approx = {r[0]: r[1] for r in batch.approx_campaign_reach(spark, d).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_hourly_active_clients_within_bounds(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    from pingcast.operators.pings import valid_pings

    pings = valid_pings(table(spark, d, "ping_messages"))
    exact = {r[0]: r[1] for r in pings.groupBy(F.date_trunc("hour", "timestamp")).agg(F.countDistinct("client_id")).collect()}
    approx = {r[0]: r[1] for r in batch.approx_hourly_active_clients(spark, d).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distance_quantiles_within_rank_error(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    pairs = batch.proximity_join(spark, d).groupBy("adv_campaign_id").agg(F.collect_list("distance").alias("ds")).collect()
    by_id = {r[0]: r[1] for r in pairs}
    result = batch.approx_distance_quantiles(spark, d).collect()
    assert {r.adv_campaign_id for r in result} == set(by_id)
    for r in result:
        assert r.pairs == len(by_id[r.adv_campaign_id])
        assert _rank_ok(by_id[r.adv_campaign_id], r.p50, 0.5) and _rank_ok(by_id[r.adv_campaign_id], r.p90, 0.9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_delay_quantiles_within_rank_error(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    from pingcast.functions.time import epoch_seconds
    from pingcast.operators.pings import parse_pings

    decoded = parse_pings(table(spark, d, "ping_messages").withColumnRenamed("timestamp", "arrival"), keep=("arrival",))
    delays = decoded.where(F.col("timestamp").isNotNull()).select(
        F.date_trunc("hour", "arrival").alias("h"), (epoch_seconds(F.col("arrival")) - F.col("epoch")).alias("d")
    )
    by_hour = {r[0]: r[1] for r in delays.groupBy("h").agg(F.collect_list("d")).collect()}
    result = batch.ingest_delay_quantiles(spark, d).collect()
    assert {r.hour for r in result} == set(by_hour)
    for r in result:
        assert r.messages == len(by_hour[r.hour])
        assert _rank_ok(by_hour[r.hour], r.p50_delay, 0.5) and _rank_ok(by_hour[r.hour], r.p99_delay, 0.99)


def test_notification_messages_parse_back_to_rows(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    rows = batch.campaign_notifications_batch(spark, d).drop("feedback").collect()
    messages = batch.notification_messages(spark, d).collect()
    want = sorted(tuple(sorted(r.asDict().items())) for r in rows)
    got = sorted(tuple(sorted(json.loads(m.value).items())) for m in messages)
    assert got == want
    assert all(m.key == json.loads(m.value)["restaurant_id"] for m in messages)


def test_offer_messages_parse_back_to_offers(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    offers = batch.geo_offers(spark, d).collect()
    messages = batch.offer_messages(spark, d).collect()
    assert len(messages) == len(offers)
    parsed = {(json.loads(m.value)["client_id"], json.loads(m.value)["adv_campaign_id"]): json.loads(m.value) for m in messages}
    for o in offers:
        v = parsed[(o.client_id, o.adv_campaign_id)]
        assert v["distance"] == o.distance and v["adv_campaign_point_lat"] == o.adv_campaign_point_lat
        assert v["created_at"].startswith("2024-01-15T00:00:00")


def test_feedback_new_rows_are_idempotent(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    from pingcast.operators.feedback import new_deliveries

    candidates = batch.campaign_notifications_batch(spark, d)
    existing = table(spark, d, "subscriber_feedback")
    fresh = batch.feedback_new_rows(spark, d)
    assert fresh.count() == fresh.select("adv_campaign_id", "client_id").distinct().count()
    appended = existing.select(fresh.columns).unionByName(fresh)
    assert new_deliveries(candidates, appended).count() == 0


def test_feedback_merged_keeps_old_rows_and_adds_fresh_ids(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    old = table(spark, d, "subscriber_feedback")
    merged = batch.feedback_merged(spark, d)
    top = old.agg(F.max("id")).first()[0]
    new_ids = [r.id for r in merged.where(F.col("id") > top).collect()]
    assert len(new_ids) == len(set(new_ids)) == batch.feedback_new_rows(spark, d).count()
    assert merged.count() == old.count() + len(new_ids)


def test_positions_archive_rerun_replaces_dates(spark, data_dir, tmp_path):
    d = f"{data_dir}/sf0.001"
    rows = batch.dedup_pings(spark, d).withColumn("event_date", F.to_date("timestamp"))
    path = str(tmp_path / "archive")
    write_by_date(rows, path, "event_date")
    write_by_date(rows, path, "event_date")
    back = spark.read.parquet(path)
    assert back.count() == rows.count()
    assert back.where(F.to_date("timestamp") != F.col("event_date")).count() == 0
