"""Hand-computed cases of reports: requested gauge values, series of listed places, catalogue, preview and quantiles."""

import datetime as dt

from tests.helpers import ordered, rows
from tidewater.plans.combined import reading_quantiles
from tidewater.plans.nwis import readings_for_sites, site_parameters
from tidewater.schemas import OBSERVATION_SCHEMA


def made(spark, schema, *values):
    """Rows of a schema from the columns that are named; the others are null."""
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def test_requested_gauge_values(spark):
    first, last, early = dt.date(1992, 1, 1), dt.date(2020, 1, 1), dt.date(1991, 12, 31)
    t = [dt.datetime(2021, 1, h) for h in (1, 2)]
    daily = spark.createDataFrame(
        [
            ("1", first, "00010", "00003", 1.0, "P", t[0]),
            ("1", first, "00010", "00003", 2.0, "A", t[1]),
            ("1", last, "00010", "00003", None, "A", t[0]),
            ("1", early, "00010", "00003", 3.0, "A", t[0]),
            ("1", first, "00010", "00001", 9.0, "A", t[1]),
            ("1", first, "99999", "00003", 9.0, "A", t[1]),
            ("2", first, "00010", "00003", 4.0, "A", t[0]),
            (None, first, "00010", "00003", 5.0, "A", t[0]),
        ],
        "site_no string, obs_date date, parm_cd string, stat_cd string, value double, qualifier_cd string, received_at timestamp_ntz",
    )
    sites = spark.createDataFrame([("1",), ("1",), (None,), ("3",)], "site_no string")
    got = rows(readings_for_sites(daily, sites), "site_no", "obs_date", "parm_cd", "value", "qualifier_cd", "received_at")
    assert got == [("1", first, "00010", 2.0, "A", t[1]), ("1", last, "00010", None, "A", t[0])]


def test_parameters_of_a_gauge_site_in_table_order(spark):
    old, new = dt.date(2010, 1, 1), dt.date(2020, 1, 1)
    lines = [("1", "dv", "00400", old), ("1", "dv", "00010", old), ("1", "dv", "00400", new), ("1", "uv", "00300", new), ("2", "uv", "00010", new)]
    catalog = ordered(spark.createDataFrame(lines, "site_no string, data_type_cd string, parm_cd string, end_date date"))
    assert rows(site_parameters(catalog), "site_no", "times", "params", "last_end") == [("1", 2, "00400, 00010", old)]


def test_reading_quantiles_leave_nulls_out(spark):
    values = [{"coalition": "WQP", "TEMP": float(i), "PH": 7.0 if i == 1 else None} for i in range(1, 101)]
    got = rows(reading_quantiles(made(spark, OBSERVATION_SCHEMA, *values)), "coalition", "reading", "values", "p05", "p50", "p95")
    assert got == [("WQP", "PH", 1, 7.0, 7.0, 7.0), ("WQP", "TEMP", 100, 5.0, 50.0, 95.0)]
