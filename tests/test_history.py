"""Campaign versions and visits against plain replays of made-up rows."""

import datetime as dt
import random

import pytest

from pingcast.operators.offers import campaign_pairs, to_offers
from pingcast.operators.versions import campaign_versions, offers_by_version
from pingcast.operators.visits import campaign_visits

START = dt.datetime(2024, 1, 5)
CAMPAIGNS = "id long, name string, description string, start_time timestamp, end_time timestamp, point_lat double, point_lon double"
CHANGES = "change_id long, changed_at timestamp, deleted boolean, " + CAMPAIGNS
PINGS = "client_id string, timestamp timestamp, lat double, lon double"


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


@pytest.fixture
def campaigns(spark):
    rows = [(i, f"c{i}", None, START, None, 10.0 + i, 20.0) for i in range(4)]
    return spark.createDataFrame(rows, CAMPAIGNS)


def test_versions_follow_edits_however_they_were_written(spark, campaigns):
    change = lambda number, minute, campaign, lat, deleted=False: (
        (number, at(minute), deleted, campaign, None if deleted else f"v{number}", None, None, None, lat, None if lat is None else 20.0)
    )
    changes = [
        change(9, 10, 0, 50.0),  # written late, in force first
        change(3, 20, 0, None, deleted=True),
        change(4, 30, 0, 60.0),
        change(5, 30, 0, 61.0),  # same instant: the greater number holds
        change(6, 5, 7, 70.0),  # a new campaign
        change(7, 15, 1, None),  # loses its place
    ]
    states = {
        (v.id, v.change_id): (v.valid_from, v.valid_to, v.point_lat)
        for v in campaign_versions(campaigns, spark.createDataFrame(changes, CHANGES)).collect()
    }
    assert states == {
        (0, None): (None, at(10), 10.0), (0, 9): (at(10), at(20), 50.0), (0, 5): (at(30), None, 61.0),
        (1, None): (None, at(15), 11.0), (1, 7): (at(15), None, None),
        (2, None): (None, None, 12.0), (3, None): (None, None, 13.0), (7, 6): (at(5), None, 70.0),
    }


def test_offers_equal_a_replay_in_time(spark, campaigns):
    draw = random.Random(4)
    place = lambda: float(draw.randint(10, 14))
    changes = []
    for number in range(60):
        deleted = draw.random() < 0.3
        lat = None if deleted else place()
        changes.append((number, at(draw.randint(0, 90)), deleted, draw.randint(0, 5), None if deleted else f"v{number}", None, None, None, lat, 20.0))
    pings = [(f"client{draw.randint(0, 9)}", at(draw.randint(0, 100)), place() + draw.choice([0, 0.001]), 20.0) for _ in range(300)]

    first = {}
    state = {c.id: (None, c.name, c.point_lat) for c in campaigns.collect()}
    edits = sorted(changes, key=lambda c: (c[1], c[0]))
    for client, time, lat, _ in sorted(pings, key=lambda p: p[1]):
        while edits and edits[0][1] <= time:
            number, _, deleted, campaign, name, *_, place_lat, _ = edits.pop(0)
            state[campaign] = (number, name, None if deleted else place_lat)
        for campaign, (number, name, place_lat) in state.items():
            if place_lat is not None and abs(place_lat - lat) < 0.005:
                found = (time, 0 if place_lat == lat else 111, number, name)
                key = (client[:6], campaign)
                if key not in first or found[:2] < first[key][:2]:
                    first[key] = found

    versions = campaign_versions(campaigns, spark.createDataFrame(changes, CHANGES))
    got = offers_by_version(spark.createDataFrame(pings, PINGS), versions, as_of=1705276800).collect()
    assert {(o.client_id, o.adv_campaign_id): (o.distance, o.change_id, o.adv_campaign_name) for o in got} == {
        k: (distance, number, name) for k, (_, distance, number, name) in first.items()
    }


def test_without_edits_offers_are_the_usual_ones(spark, campaigns):
    pings = spark.createDataFrame([("abcdefg", at(3), 10.0, 20.0), ("abcdefh", at(2), 10.001, 20.0), ("x", at(1), 13.0, 20.0)], PINGS)
    usual = to_offers(campaign_pairs(pings, campaigns), campaigns, as_of=1705276800)
    got = offers_by_version(pings, campaign_versions(campaigns, spark.createDataFrame([], CHANGES)), as_of=1705276800)
    assert sorted(map(tuple, got.drop("change_id").collect())) == sorted(map(tuple, usual.collect()))


def test_visits_equal_a_walk_through_the_pings(spark):
    draw = random.Random(8)
    rows = {(draw.choice("ab"), draw.randint(1, 2), at(draw.choice([1, 7, 30]) * draw.randint(0, 200))) for _ in range(400)}
    rows |= {("edge", 1, at(m)) for m in (0, 30, 60, 90.5, 120.5, 151)}
    pairs = [(client, time, campaign, draw.randint(0, 1000)) for client, campaign, time in rows]
    want, last = {}, {}
    for client, time, campaign, distance in sorted(pairs):
        key = (client, campaign)
        if key not in last or time - last[key][1] > dt.timedelta(minutes=30):
            last[key] = [time, time, 0, 1001]
            want[*key, time] = last[key]
        visit = last[key]
        visit[1:] = time, visit[2] + 1, min(visit[3], distance)
    got = campaign_visits(spark.createDataFrame(pairs, "client_id string, timestamp timestamp, adv_campaign_id long, distance int"))
    assert {(v.client_id, v.adv_campaign_id, v.visit_start): [v.visit_start, v.visit_end, v.pings, v.nearest] for v in got.collect()} == want
