"""Edge cases of the column functions and small operators, on hand-written rows."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingcast.functions import event_time, haversine_m, is_json_object, parse_json, whole_metres
from pingcast.operators.campaigns import active_at
from pingcast.operators.messages import keyed_lines, parse_messages
from pingcast.operators.offers import campaign_pairs, to_offers
from pingcast.operators.proximity import proximity_join
from pingcast.schemas import PING_SCHEMA


def test_distance_edge_cases(spark):
    rows = [
        ("same", 55.75, 37.62, 55.75, 37.62, 0),
        ("just in", 55.75, 37.62, 55.759, 37.62, 1000),
        ("just out", 55.75, 37.62, 55.75901, 37.62, None),
        ("antimeridian", 0.0, 179.999, 0.0, -179.999, 222),
        ("pole", 89.999, 0.0, 89.999, 180.0, 222),
        ("antipodes", 8.0, 0.0, -8.0, 180.0, None),
        ("nan", float("nan"), 37.62, 55.75, 37.62, None),
        ("null", None, 37.62, 55.75, 37.62, None),
    ]
    df = spark.createDataFrame(rows, "case string, lat double, lon double, point_lat double, point_lon double, want int")
    points = df.select("case", "lat", "lon")
    sites = df.select(F.col("case").alias("site"), "point_lat", "point_lon")
    got = {r.case: r.distance for r in proximity_join(points, sites).where("case = site").collect()}
    want = {r[0]: r[5] for r in rows if r[5] is not None}
    assert got == want


def test_haversine_is_finite_at_antipodes(spark):
    df = spark.createDataFrame([(8.0, 0.0, -8.0, 180.0)], "a double, b double, c double, d double")
    d = df.select(whole_metres(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")))).first()[0]
    assert d is not None and d > 20_000_000


def test_json_parsing_rules(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.DoubleType())])
    cases = [
        ('{"k":"a","n":1.5}', ("a", 1.5)),
        ('{"k":7,"n":2}', ("7", 2.0)),
        ('{"k":"a","n":"1.5"}', ("a", None)),
        ('{"k":"a","z":1}', ("a", None)),
        ('{"K":"a"}', (None, None)),
        ("{oops", (None, None)),
        ('[{"k":"a"}]', (None, None)),
        ("", (None, None)),
        (None, (None, None)),
    ]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [(r.k, r.n) for r in df.select(parse_json(F.col("v"), schema).alias("p")).select("p.k", "p.n").collect()]
    assert got == [want for _, want in cases]


def test_is_json_object(spark):
    cases = [('{"a":1}', True), (' {"a":1}\r\n', True), ("{}", True), ('{"a":1} x', False), ("[1]", False),
             ("null", False), ("", False), ('{"a":', False), (None, False)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [w for _, w in cases]


def test_event_time_drops_fraction_and_guards_range(spark):
    df = spark.createDataFrame([(1700000000.987,), (float("nan"),), (1e15,), (None,), (-1.5,)], "e double")
    got = [r[0] for r in df.select(event_time(F.col("e"))).collect()]
    assert got[0] == datetime.datetime(2023, 11, 14, 22, 13, 20)
    assert got[1:4] == [None, None, None]
    assert got[4] == datetime.datetime(1969, 12, 31, 23, 59, 59)


def test_active_at_is_strict_and_drops_null_bounds(spark):
    t = 1705276800
    rows = [("in", t - 1, t + 1), ("starts now", t, t + 10), ("ends now", t - 10, t), ("open end", t - 1, None), ("no start", None, t + 1)]
    df = spark.createDataFrame(rows, "c string, adv_campaign_datetime_start long, adv_campaign_datetime_end long")
    assert [r.c for r in active_at(df, as_of=t).collect()] == ["in"]


def test_keyed_lines_split_at_first_colon(spark):
    # Lines made up for the test, in the producer's key:payload form.
    lines = ['r1:{"a":"x:y"}', "no colon", "", ':{"a":1}', " r2 :{}\r"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [(r.key, r.value) for r in keyed_lines(df).collect()]
    assert got == [("r1", '{"a":"x:y"}'), (None, "no colon"), (None, ""), ("", '{"a":1}'), (" r2 ", "{}\r")]


def test_envelope_name_clash_raises(spark):
    df = spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    with pytest.raises(ValueError, match="timestamp"):
        parse_messages(df, PING_SCHEMA, keep_envelope=True)


def test_clients_sharing_a_prefix_share_one_offer(spark):
    pings = spark.createDataFrame(
        [("abcdef-1", datetime.datetime(2024, 1, 2, 10), 55.75, 37.62), ("abcdef-2", datetime.datetime(2024, 1, 2, 9), 55.7501, 37.62)],
        "client_id string, timestamp timestamp, lat double, lon double",
    )
    campaigns = spark.createDataFrame(
        [(1, "n", "d", None, None, 55.75, 37.62)],
        "id long, name string, description string, start_time timestamp, end_time timestamp, point_lat double, point_lon double",
    )
    offers = to_offers(campaign_pairs(pings, campaigns), campaigns, as_of=1705276800).collect()
    assert [(o.client_id, o.adv_campaign_id, o.distance) for o in offers] == [("abcdef", 1, 11)]
    assert offers[0].created_at == datetime.datetime(2024, 1, 15)
    assert not math.isnan(offers[0].adv_campaign_point_lat)


@pytest.mark.parametrize("text", ['{"k":"a"}]', '{"k":"a"}] x', '{"k":"a"}],[{"k":"b"}', '{"k":"a"},{"_end":1}', '{"k":"a"} x', '{"k":"a"}{"k":"b"}', '{"k":"a"}}', "{'k':'a'}", '{"k":"a"},{"k":"b"}', '[{"k":"a"}]', '{"k":"a"', "1", ""])
def test_broken_json_is_no_object(spark, text):
    schema = T.StructType([T.StructField("k", T.StringType())])
    row = spark.createDataFrame([(text,)], "v string").select(parse_json(F.col("v"), schema).alias("p"), is_json_object(F.col("v")).alias("o")).first()
    assert row.p is None and not row.o


def test_flat_objects_are_parsed_like_all_others(spark):
    # Payloads made up for the test; the second of each pair has white space at its end.
    texts = ['{"k":"a","n":1}', '{"k":"}","n":1}', '{"k":{"z":1},"n":1}', '{"k":"a","n":"1"}', '{"k":"a","n":NaN}', '{"k":"a","k":"b"}',
             "{}", '{"k":"a}', '{"k":"a",}', '{"k":"é}', '{"n":1e999}', '{"k":"a" "n":1}', '{"n":1.5,"k":{"z":1}', "}", "{"]
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.DoubleType())])
    df = spark.createDataFrame([(text, text + " ") for text in texts], "flat string, spaced string")
    rows = df.select("flat", *[parse_json(F.col(c), schema).alias(f"{c}_parsed") for c in df.columns]).collect()
    assert [(r.flat, r.flat_parsed) for r in rows] == [(r.flat, r.spaced_parsed) for r in rows]
    assert rows[0].flat_parsed == ("a", 1.0) and rows[6].flat_parsed == (None, None) and rows[7].flat_parsed is None
