"""Offers that a lateness bound would lose."""

import datetime as dt

from pingcast.plans import batch
from pingcast.schemas import ENVELOPE_SCHEMA

START = dt.datetime(2024, 1, 10, 12)
CAMPAIGNS = "id long, name string, description string, start_time timestamp, end_time timestamp, point_lat double, point_lon double"


def test_lost_offers_are_found_in_messages_decoded_once(spark, tmp_path, capsys):
    # Pings made up for the test: the second client's only one arrives two hours late.
    pings = [("aaaaaa-1", 7200), ("bbbbbb-2", 0), ("aaaaaa-1", 7260)]
    values = [f'{{"client_id":"{c}","timestamp":{1704880800 + s},"lat":55.75,"lon":37.62}}' for c, s in pings]
    rows = [(None, bytearray(v, "utf-8"), "pings", 0, n, START + dt.timedelta(seconds=n), 0) for n, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/ping_messages.parquet")
    spark.createDataFrame([(1, "lunch", "soup", START, START, 55.75, 37.62)], CAMPAIGNS).write.parquet(f"{tmp_path}/geo_campaigns.parquet")
    lost = batch.late_offers(spark, str(tmp_path))
    assert [(r.client_id, r.adv_campaign_id) for r in lost.collect()] == [("bbbbbb", 1)]
    lost.explain()
    assert "from_json" not in capsys.readouterr().out
