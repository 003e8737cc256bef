"""Nearest sites, busy areas and merged reach against brute force on made-up points."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest

from pingcast.operators import nearest
from pingcast.operators.areas import busy_areas
from pingcast.operators.nearest import nearest_sites
from pingcast.plans import batch

R = 6371000


def metres(lat1, lon1, lat2, lon2) -> int:
    la1, lo1, la2, lo2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return int(2 * R * math.atan2(math.sqrt(min(a, 1)), math.sqrt(1 - min(a, 1))))


@pytest.mark.parametrize("sites_count,k", [(40, 5), (3, 5), (0, 2)])
def test_nearest_sites_at_any_distance(spark, sites_count, k):
    draw = random.Random(sites_count)
    places = [(89.999, 10.0), (89.9, -170.0), (0.0, 180.0), (0.01, -179.99), (48.1, 11.5), (-90.0, 0.0)]
    somewhere = lambda: draw.choice(places) if draw.random() < 0.6 else (draw.uniform(-90, 90), draw.uniform(-180, 180))
    points = [(f"p{i}", *somewhere()) for i in range(60)]
    sites = [(i, *somewhere()) for i in range(sites_count)] + [(900, None, 1.0), (901, 100.0, 1.0)]
    found = nearest_sites(
        spark.createDataFrame(points, "key string, lat double, lon double"),
        spark.createDataFrame(sites, "site long, point_lat double, point_lon double"), k,
    )
    want = {
        (key, rank + 1, site, d)
        for key, lat, lon in points
        for rank, (d, site) in enumerate(sorted((metres(lat, lon, a, b), s) for s, a, b in sites[:sites_count])[:k])
    }
    assert {tuple(r) for r in found.collect()} == want


def test_far_points_are_compared_with_few_sites_of_a_city(spark, monkeypatch):
    draw = random.Random(6)
    city = [(i, 48 + draw.gauss(0, 0.05), 11 + draw.gauss(0, 0.05)) for i in range(3000)] + [(5000 + i, 48.0, 11.0) for i in range(50)]
    points = [(f"p{i}", 48 + draw.uniform(-3, 3), 11 + draw.uniform(-3, 3)) for i in range(100)] + [("centre", 48.0, 11.0)]
    compared, searched = [], nearest._searched
    monkeypatch.setattr(nearest, "_searched", lambda asking, *more: compared.append(asking.count()) or searched(asking, *more))
    found = nearest_sites(
        spark.createDataFrame(points, "key string, lat double, lon double"),
        spark.createDataFrame(city, "site long, point_lat double, point_lon double"), 5, block_sites=50,
    )
    want = {
        (key, rank + 1, site, d)
        for key, lat, lon in points
        for rank, (d, site) in enumerate(sorted((metres(lat, lon, a, b), s) for s, a, b in city)[:5])
    }
    assert {tuple(r) for r in found.collect()} == want
    assert sum(compared) < 8 * len(points)


def test_busy_areas_equal_a_flood_fill(spark):
    draw = random.Random(3)
    cells = {(10, x if x < 23040 else x - 46080) for x in range(23000, 23090)}  # a chain across the 180th meridian
    cells |= {(draw.randint(0, 12), draw.randint(0, 12)) for _ in range(60)}
    pings = []
    for lat, lon in cells:
        for client in range(draw.randint(1, 5)):
            pings += [(f"{client}-{draw.randint(0, 3)}", dt.datetime(2024, 1, 1), (lat + 0.5) / 128, (lon + 0.5) / 128)] * draw.randint(1, 2)
    pings.append(("edge", dt.datetime(2024, 1, 1), 10.5 / 128, 180.0))

    counts = defaultdict(lambda: defaultdict(int))
    for client, _, lat, lon in pings:
        counts[math.floor(lat * 128), math.floor((-180 if lon == 180 else lon) * 128)][client] += 1
    busy, want = {c for c, clients in counts.items() if len(clients) >= 3}, set()
    left = set(busy)
    while left:
        waiting, area = [left.pop()], []
        while waiting:
            at = waiting.pop()
            area.append(at)
            near = {c for c in left if abs(c[0] - at[0]) <= 1 and (c[1] - at[1]) % 46080 in (0, 1, 46079)}
            left -= near
            waiting += near
        top = min(area, key=lambda c: (-len(counts[c]), c))
        want.add((*top, len(area), len({k for c in area for k in counts[c]}), sum(sum(counts[c].values()) for c in area)))
    found = busy_areas(spark.createDataFrame(pings, "client_id string, timestamp timestamp, lat double, lon double"), min_clients=3)
    assert {tuple(r) for r in found.collect()} == want


def test_weekly_reach_is_close_to_the_exact_count(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    if not os.path.isdir(tables):
        pytest.skip("no tables")
    days = defaultdict(set)
    for r in batch.proximity_join(spark, tables).selectExpr("adv_campaign_id", "date(timestamp) day", "client_id").distinct().collect():
        days[r.adv_campaign_id, r.day].add(r.client_id)
    found = {(r.adv_campaign_id, r.day): r.clients for r in batch.campaign_weekly_reach(spark, tables).collect()}
    assert found.keys() == days.keys()
    errors = []
    for (campaign, day), clients in found.items():
        exact = len(set().union(*(days.get((campaign, day - dt.timedelta(d)), ()) for d in range(7))))
        errors.append(abs(clients - exact) / exact)
    assert max(errors) <= 0.1 and sum(errors) / len(errors) <= 0.03
