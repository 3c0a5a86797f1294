"""The nearest place against a search over all places."""

import math
import random

from tidewater.operators.nearest import nearest


def kilometres(a, b):
    (lat, long), (lat2, long2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((long2 - long) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_matches_search_over_all_places(spark):
    rng = random.Random(6)
    spot = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    crowd = lambda: (41.5 + rng.gauss(0, 0.02), -71.3 + rng.gauss(0, 0.02))
    places = [(f"p{i}", *p) for i, p in enumerate([spot() for _ in range(40)] + [crowd() for _ in range(300)])]
    places += [("q1", 89.99, 10.0), ("q2", -89.99, -170.0), ("q3", 0.0, 179.99), ("a0", 0.0, 179.99), ("nowhere", None, 1.0)]
    positions = [spot() for _ in range(150)] + [crowd() for _ in range(150)] + [(89.99, -170.0), (-90.0, 0.0), (0.0, -179.99), (0.0, -179.99), (None, 5.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(positions)], "stn_id int, lat double, long double")
    got = nearest(rows, spark.createDataFrame(places, "id string, lat double, long double"), "id").collect()
    assert len(got) == len(positions)
    for r in got:
        if r.lat is None:
            assert (r.id, r.distance_km) == (None, None)
            continue
        distance, place = min((kilometres((r.lat, r.long), p[1:]), p[0]) for p in places if p[1] is not None)
        assert r.id == place and abs(r.distance_km - distance) < 1e-6


def test_no_places_gives_nulls(spark):
    rows = spark.createDataFrame([(1, 2.0, 3.0)], "stn_id int, lat double, long double")
    got = nearest(rows, spark.createDataFrame([], "id string, lat double, long double"), "id")
    assert [tuple(r) for r in got.collect()] == [(1, 2.0, 3.0, None, None)]
