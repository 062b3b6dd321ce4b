"""Joins and groups of close places, against all pairs compared in plain Python."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from terrafold.operators.nearby import near_groups, near_pairs
from terrafold.plans.alerts import alert_places, field_verification
from terrafold.plans.forest import alert_events

START = datetime.date(2024, 1, 1)


def km(a, b):
    x, y = (math.sin(math.radians(p - q) / 2) ** 2 for p, q in zip(a, b))
    return 2 * 6371.0088 * math.asin(math.sqrt(x + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * y))


def scattered(draw, n, lat, lon, spread, days):
    return [(i, lat + draw.uniform(-spread, spread), (lon + draw.uniform(-spread, spread) + 180) % 360 - 180, START + datetime.timedelta(draw.randrange(days))) for i in range(n)]


@pytest.mark.parametrize("lat,lon", [(0.0, 0.0), (-3.0, 180.0), (89.9, 20.0)])
def test_pairs_match_brute_force(spark, lat, lon):
    draw = random.Random(1)
    places, others = (scattered(draw, 80, lat, lon, 0.3, 250) for _ in range(2))
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} int, lat double, lon double, day date")
    want = {(a[0], b[0]) for a in places for b in others if km(a[1:3], b[1:3]) <= 10 and 0 <= (b[3] - a[3]).days <= 90}
    missing = frame([(900, None, 1.0, START), (901, 1.0, 1.0, None)], "b")
    found = near_pairs(frame(places, "a"), frame(others, "b").unionByName(missing), 10, 90).select("a", "b").collect()
    assert want and sorted(map(tuple, found)) == sorted(want)


def components(points):
    names = list(range(len(points)))
    for i, a in enumerate(points):
        for j, b in enumerate(points[:i]):
            if a[0] == b[0] and km(a[1:3], b[1:3]) <= 1 and abs((a[3] - b[3]).days) <= 30:
                names = [min(names[i], names[j]) if n in (names[i], names[j]) else n for n in names]
    return names


@pytest.mark.parametrize("lat,lon,spread", [(-3.0, 180.0, 0.05), (89.99, 20.0, 0.05), (10.0, 10.0, 0.02)])
def test_groups_match_brute_force(spark, lat, lon, spread):
    points = [(i % 2, *rest) for i, *rest in scattered(random.Random(3), 400, lat, lon, spread, 200)]
    rows = [(i, *point) for i, point in enumerate(points)]
    found = near_groups(spark.createDataFrame(rows, "i int, owner int, lat double, lon double, day date"), ["owner"], 1.0, 30)
    names = components(points)
    assert 2 < len(set(names)) < 400
    groups = {frozenset(r.members) for r in found.groupBy("group").agg(F.collect_set("i").alias("members")).collect()}
    assert groups == {frozenset(i for i, n in enumerate(names) if n == name) for name in set(names)}


def test_events_by_hand(spark):
    day = lambda n: (START + datetime.timedelta(n)).isoformat()
    rows = [
        (1, "viirs_fire", 1.0, 1.0, day(0)), (1, "viirs_fire", 1.008, 1.0, day(30)), (1, "viirs_fire", 1.016, 1.0, day(30)),
        (1, "viirs_fire", 1.0, 1.0, day(0)), (1, "viirs_fire", 1.016, 1.0, day(61)), (1, "radd", 1.0, 1.0, day(0)),
        (1, "glad_s2", 1.001, 1.0, day(1)), (2, "radd", 1.0, 1.0, day(0)), (2, "radd", 1.0, 1.0, ""),
    ]
    alerts = spark.createDataFrame(rows, "territory_id long, alert_kind string, latitude double, longitude double, alert_date string")
    found = {(r.territory_id, r.description_alerts, r.first_date.isoformat(), r.latitude, r.last_date.isoformat(), r.alerts, r.max_lat) for r in alert_events(alerts).collect()}
    assert found == {
        (1, "fires", day(0), 1.0, day(30), 3, 1.016), (1, "fires", day(61), 1.016, day(61), 1, 1.016),
        (1, "deforestation", day(0), 1.0, day(1), 2, 1.001), (2, "deforestation", day(0), 1.0, day(0), 1, 1.0),
    }
    assert alert_events(alerts.where("false")).count() == 0


def test_checks_are_counted_without_sorting_all_pairs(spark, capsys):
    alerts = spark.createDataFrame([("a", 1, "[0.1, 0.1]", "2024-03-01")], "alert_id string, territory_id long, g__coordinates string, date_end_t1 string")
    field_verification(alerts, spark.createDataFrame([(0.1, 0.1, "2024-03-01T00:00:00Z")], "lat double, lon double, created_at string")).explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_checks_by_hand(spark):
    alerts = spark.createDataFrame(
        [("a", 1, "[[[0.0, 0.0], [0.2, 0.0], [0.2, 0.2], [0.0, 0.2]]]", "2024-03-01"), ("b", 1, "[0.1, 0.1]", "soon"), ("c", 2, None, "2024-03-01"), ("d", 2, "[0.1,0.19]", "2024-03-01")],
        "alert_id string, territory_id long, g__coordinates string, date_end_t1 string",
    )
    observations = spark.createDataFrame(
        [(0.1, 0.1, "2024-03-01T00:00:00Z"), (0.1, 0.189, "2024-05-30T23:59:00Z"), (0.1, 0.1, "2024-05-31T00:00:00Z"), (0.1, 0.1, "2024-02-29T23:00:00Z"), (None, 0.1, "2024-03-02T00:00:00Z")],
        "lat double, lon double, created_at string",
    )
    found = {r.alert_id: (r.observations, r.nearest_km, r.first_checked_at) for r in field_verification(alerts, observations).collect()}
    assert found == {"a": (2, 0.0, "2024-03-01T00:00:00Z"), "b": (0, None, None), "c": (0, None, None), "d": (0, None, None)}
    assert alert_places(alerts).where("alert_id = 'a'").select("lat", "lon").first() == (0.1, 0.1)
