import datetime as dt

from tidewater.plans.ridoh import curate_ridoh, daily_means, mean_sampling_time

from tests.helpers import ordered, rows

# Invented readings: station A listed, B not; one rejected qualifier, one
# unwanted two-dash parameter, one unparseable value and blank times.
READINGS = [
    ("A", "7/4/2019", "9:00:00", "Temperature - 00011", "20", ""),
    ("A", "7/4/2019", "10:00:00", "Temperature - 00011", "22", "Z"),
    ("A", "7/4/2019", "11:00:00", "Temperature - 00011", "99", "N"),
    ("A", "7/4/2019", "14:00:00", "Nitrate - N - 00618", "1", ""),
    ("A", "7/4/2019", "", "Dissolved Oxygen - 00300", "7.5", ""),
    ("A", "7/5/2019", "", "Temperature - 00011", "24", ""),
    ("A", "7/5/2019", "", "pH - 00400", "<0.1", ""),
    ("B", "7/4/2019", "8:00:00", "Salinity - 00480", "30", None),
]
SCHEMA = "ww_id string, date_of_sample string, time string, parameter string, concentration string, qualifier_code string"


def inputs(spark):
    readings = ordered(spark.createDataFrame(READINGS, SCHEMA))
    sites = ordered(
        spark.createDataFrame([("A", "Site A", "Town", 41.5, -71.4)], "ww_station string, site_descr string, town string, lat_dd double, lon_dd double")
    )
    return readings, sites


def test_daily_means_with_mean_sampling_time(spark):
    obs = curate_ridoh(*inputs(spark))
    got = rows(obs, "stn_id", "date", "TEMP", "DO", "PH", "SAL", "timestamp", "location")
    assert got == [
        ("A", dt.date(2019, 7, 4), 21.0, 7.5, None, None, dt.datetime(2019, 7, 4, 11, 0), "Site A"),
        ("A", dt.date(2019, 7, 5), 24.0, None, None, None, None, "Site A"),
        ("B", dt.date(2019, 7, 4), None, None, None, 30.0, dt.datetime(2019, 7, 4, 8, 0), None),
    ]


def test_long_means_and_sampling_time(spark):
    readings, _ = inputs(spark)
    means = rows(daily_means(readings), "ww_id", "parameter_code", "date", "avg_concentration", "readings", "valued")
    assert ("A", "00011", dt.date(2019, 7, 4), 21.0, 2, 2) in means
    assert ("A", "00400", dt.date(2019, 7, 5), None, 1, 0) in means
    times = rows(mean_sampling_time(readings), "ww_id", "date", "avg_time", "timed")
    assert ("A", dt.date(2019, 7, 4), dt.datetime(2019, 7, 4, 11, 0), 4) in times
    assert ("A", dt.date(2019, 7, 5), None, 0) in times
