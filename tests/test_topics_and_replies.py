"""Field profiles, opt-outs and repeated campaign news on small made-up rows."""

import datetime as dt
import os

import pytest

from pingcast.operators.profile import field_profile
from pingcast.operators.subscribers import without_opt_outs
from pingcast.plans import batch


def test_fields_and_types_of_odd_messages(spark):
    values = [
        b'{"a": 1, "b": "1", "A": null}', b' {"b" : [1], "a":1.5e3, "\\u0061b": {"a": 1}} \n', b'{"a": true}', b"{}",
        b'{"a": 1}]', b'{"a": 1}] x', b'{"a": 1},2', b'{"a": 1}],[{"a": 2}', b'{"a": 1', b"[1]", b"3", b"null", b"", None, b'{"a": "\xff"}', b"{'a': 1}",
    ]
    time = dt.datetime(2024, 1, 1)
    rows = [("t", v if v is None else bytearray(v), time + dt.timedelta(hours=k)) for k, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, value binary, timestamp timestamp")
    found = {(r.field, r.type): (r.messages, r.first_seen.hour, r.last_seen.hour) for r in field_profile(messages).collect()}
    assert found == {
        ("a", "number"): (2, 0, 1), ("a", "boolean"): (1, 2, 2), ("b", "string"): (1, 0, 0),
        ("A", "null"): (1, 0, 0), ("b", "array"): (1, 1, 1), ("ab", "object"): (1, 1, 1),
    }


def test_opt_outs(spark):
    subscribers = spark.createDataFrame(
        [(1, "a", "r"), (2, "a", "r"), (3, "a", "s"), (4, "b", "r"), (5, None, "r"), (6, "c", "r"), (7, "d", "r"), (8, "e ", "r")],
        "id long, client_id string, restaurant_id string",
    )
    replies = [
        ("a", "r", "  UnSubscribe\n"), ("b", "r", "unsubscribe me"), (None, "r", "unsubscribe"), ("c", "r", None),
        ("d", "r", "un subscribe"), ("e", "r", "unsubscribe"),
    ]
    feedback = spark.createDataFrame(replies, "client_id string, restaurant_id string, feedback string")
    assert sorted(r.id for r in without_opt_outs(subscribers, feedback).collect()) == [3, 4, 5, 6, 7, 8]


def test_campaign_news_goes_out_once(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    if not os.path.isdir(tables):
        pytest.skip("no tables")
    path = str(tmp_path / "appended")
    first = batch.append_campaign_updates(spark, tables, path, run_id=0).count()
    assert first > 0
    assert batch.append_campaign_updates(spark, tables, path, run_id=1).count() == 0
    assert batch.append_campaign_updates(spark, tables, path, run_id=0).count() == first
