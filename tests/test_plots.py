"""Plot points and distances from stations to facilities, on hand-made rows."""

import datetime as dt

from tests.helpers import rows

from tidewater.plans.exposure import nearest_facility
from tidewater.plans.plots import plot_series

START = dt.datetime(1992, 1, 2)
SCHEMA = "coalition string, stn_id string, reading string, timestamp timestamp_ntz, value double"


def test_each_pixel_keeps_its_ends_and_extremes(spark):
    made = [(0, 5.0), (10, 9.0), (20, 9.0), (30, 1.0), (40, 1.0), (50, 4.0), (60, 6.0), (60, 5.0), (613_620, 2.0)]
    series = spark.createDataFrame([("WQP", "A", "DO", START + dt.timedelta(seconds=s), v) for s, v in made + made[:2]], SCHEMA)
    reduced = plot_series(series)
    kept = [(0, 0, 5.0), (0, 10, 9.0), (0, 30, 1.0), (0, 60, 5.0), (1, 613_620, 2.0)]
    assert rows(reduced, "pixel", "timestamp", "value") == [(p, START + dt.timedelta(seconds=s), v) for p, s, v in kept]
    assert sorted(map(tuple, plot_series(reduced.drop("pixel")).collect())) == sorted(map(tuple, reduced.collect()))


def test_last_instant_belongs_to_the_last_pixel(spark):
    series = spark.createDataFrame([("WQP", "A", "DO", dt.datetime(2020, 1, 2), 1.0)], SCHEMA)
    assert plot_series(series).first().pixel == 1439


def test_nearest_facility_of_each_placed_station(spark):
    stations = spark.createDataFrame([("A", 41.0, -71.0), (None, 42.0, -71.0), ("C", None, -71.0)], "stn_id string, lat double, long double")
    schema = "pgm_sys_id string, primary_name string, latitude double, longitude double"
    places = spark.createDataFrame([("p2", "Near", 41.0, -71.0), ("p1", "Same place", 41.0, -71.0), ("p0", "Far", 42.5, -71.0), ("p9", "Unplaced", None, 1.0)], schema)
    got = [tuple(r) for r in nearest_facility(stations, places).orderBy("distance_km").collect()]
    assert [r[:3] for r in got] == [("A", "p1", "Same place"), (None, "p0", "Far")]
    assert got[0][3] == 0 and abs(got[1][3] - 55.597) < 0.001
    assert [tuple(r) for r in nearest_facility(stations.limit(1), places.limit(0)).collect()] == [("A", None, None, None)]
