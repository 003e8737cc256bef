"""The grid join returns exactly the pairs of a brute-force distance test."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pingcast.functions import haversine_m, whole_metres
from pingcast.operators.proximity import proximity_join


def brute_force(points, sites, radius_m=1000):
    pairs = points.crossJoin(sites)
    d = whole_metres(haversine_m(F.col("lat"), F.col("lon"), F.col("point_lat"), F.col("point_lon")))
    return pairs.select("pid", "sid", d.alias("distance")).where(F.col("distance") <= radius_m)


def _cluster(rng, n, lat, lon, spread):
    out = []
    for _ in range(n):
        a = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        b = lon + rng.uniform(-spread, spread)
        b = (b + 180.0) % 360.0 - 180.0
        out.append((a, b))
    return out


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), centre=st.sampled_from([(55.75, 37.62), (0.0, 180.0), (89.99, 0.0), (-89.99, 45.0), (64.7, -179.99)]))
def test_grid_join_equals_brute_force(spark, seed, centre):
    rng = random.Random(seed)
    pts = _cluster(rng, 300, *centre, 0.05)
    sts = _cluster(rng, 40, *centre, 0.05)
    points = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "pid int, lat double, lon double")
    sites = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(sts)], "sid int, point_lat double, point_lon double")
    grid = {tuple(r) for r in proximity_join(points, sites).select("pid", "sid", "distance").collect()}
    brute = {tuple(r) for r in brute_force(points, sites).collect()}
    assert grid == brute


def test_grid_join_without_broadcast_matches(spark):
    rng = random.Random(7)
    pts = _cluster(rng, 200, 59.93, 30.33, 0.03)
    sts = _cluster(rng, 30, 59.93, 30.33, 0.03)
    points = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "pid int, lat double, lon double")
    sites = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(sts)], "sid int, point_lat double, point_lon double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = proximity_join(points, sites)
        got = {tuple(r) for r in shuffled.select("pid", "sid", "distance").collect()}
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {tuple(r) for r in brute_force(points, sites).collect()}


def test_default_plan_has_no_cartesian_product_or_python(spark, data_dir):
    from pingcast.plans import batch

    plan = batch.geo_offers(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_copied_sites_are_never_broadcast(spark, tmp_path, capsys):
    """Spark takes the copies of a site for one row, so its estimate would allow it."""
    spark.range(20).selectExpr("id AS sid", "id * 1.0D AS point_lat", "id * 1.0D AS point_lon").write.parquet(f"{tmp_path}/sites")
    points = spark.range(20).selectExpr("id AS pid", "id * 1.0D AS lat", "id * 1.0D AS lon")
    pairs = proximity_join(points, spark.read.parquet(f"{tmp_path}/sites"))
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted((r.pid, r.sid, r.distance) for r in pairs.collect()) == [(n, n, 0) for n in range(20)]
