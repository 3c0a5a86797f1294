"""Hand-computed cases of the screening, joining and first-row rules."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans.buzzards import curate_buzzards, qc_code_usage, validate_samples
from tidewater.plans.chesapeake import curate_chesapeake, layer_counts
from tidewater.plans.combined import shared_station_ids, top_stations
from tidewater.plans.nwis import active_sites, complete_sites, curate_nwis, daily_wide, request_list, revisions
from tidewater.plans.wqp import curate_wqp, curate_wqp_filled, unit_rejections
from pyspark.sql.types import StructField, StructType

from tidewater.schemas import OBSERVATION_SCHEMA, ORDER_TYPE

from tests.helpers import ordered, rows

SAMPLE_SCHEMA = (
    "stn_id string, samp_date string, time string, temp_c double, do_mgl double, ph double, sal_field double, "
    "totdep_m double, temp_qc int, sal_qc int, do_qc int, ph_qc int, time_qc int"
)
STATION_SCHEMA = "stn_id string, wqi_area string, town string, latitude double, longitude double"


def sample(stn, temp_qc=None, time_qc=None, date="7/4/2019", time="9:05:33"):
    return (stn, date, time, 20.0, 7.0, 8.0, 30.0, 1.0, temp_qc, None, None, None, time_qc)


def test_qc_codes_drop_only_rejecting_values(spark):
    samples = ordered(spark.createDataFrame([sample("S1", q) for q in (None, 1, 5, 9, 12)], SAMPLE_SCHEMA))
    stations = ordered(spark.createDataFrame([("S1", "Area", "Town", 41.0, -71.0)], STATION_SCHEMA))
    obs = curate_buzzards(samples, stations)
    assert obs.count() == 4
    assert rows(obs, "timestamp")[0] == (dt.datetime(2019, 7, 4, 9, 5),)


def test_time_qc_only_in_report_variant(spark):
    samples = ordered(spark.createDataFrame([sample("S1", time_qc=9)], SAMPLE_SCHEMA))
    stations = ordered(spark.createDataFrame([("S1", "Area", "Town", 41.0, -71.0)], STATION_SCHEMA))
    assert curate_buzzards(samples, stations).count() == 1
    assert curate_buzzards(samples, stations, screen_time_qc=True).count() == 0


def test_station_listed_twice_doubles_rows_and_blank_ids_drop(spark):
    samples = ordered(spark.createDataFrame([sample("S1"), sample(""), sample(None), sample("S9")], SAMPLE_SCHEMA))
    stations = ordered(
        spark.createDataFrame([("S1", "Area", "Town", 41.0, -71.0), ("S1", "AREA", "Town", 41.0, -71.0)], STATION_SCHEMA)
    )
    got = rows(curate_buzzards(samples, stations), "stn_id", "location")
    assert got == [("S1", "AREA"), ("S1", "Area"), ("S9", None)]


def test_validation_names_first_problem(spark):
    samples = spark.createDataFrame(
        [sample(None, 9), sample("S1", 9, 9), sample("S1", None, 9), sample("S1", date="2/30/2019"), sample("S1")], SAMPLE_SCHEMA
    )
    got = [r["problem"] for r in validate_samples(samples).collect()]
    assert sorted(got, key=str) == sorted(["station", "qc", "time_qc", "date", None], key=str)


def test_qc_usage_decisions(spark):
    samples = spark.createDataFrame([sample("S1", q) for q in (None, 1, 5, 9)], SAMPLE_SCHEMA)
    got = {(r["qc_column"], r["code"]): (r["decision"], r["rows"]) for r in qc_code_usage(samples).collect()}
    assert got[("temp_qc", None)] == ("unflagged", 1)
    assert got[("temp_qc", 5)] == ("undefined", 1)
    assert got[("temp_qc", 9)] == ("exclude", 1)
    assert got[("temp_qc", 1)] == ("include", 1)
    assert got[("sal_qc", None)] == ("unflagged", 4)


RESULT_SCHEMA = (
    "result_id bigint, file_name string, line_no bigint, monitoring_location_identifier string, "
    "activity_start_date string, activity_start_time string, characteristic_name string, usgs_pcode string, "
    "result_measure_value string, result_measure_unit_code string"
)
SITE_SCHEMA = (
    "monitoring_location_identifier string, monitoring_location_name string, monitoring_location_type string, "
    "county_name string, state_code string, huc_eight_digit_code string, lat double, lon double"
)


def result(i, site, name, value, unit="deg C", time="12:00:00", file="WQP_44_2019.csv", date="2019-07-04", pcode="00010"):
    return (i, file, i + 1, site, date, time, name, pcode, value, unit)


def site(ident, name="Site", state="US:44"):
    return (ident, name, "Estuary", "County", state, "01090004", 41.5, -71.4)


def test_portal_mean_per_time_and_unit_rules(spark):
    results = spark.createDataFrame(
        [
            result(1, "P1", "Temperature, water", "10"),
            result(2, "P1", "Temperature, water", " 12"),
            result(3, "P1", "Temperature, water", "50", unit="deg F"),
            result(4, "P1", "Temperature, water", "7", unit=None),
            result(5, "P2", "Oxygen", "9", unit="mg/L"),
            result(6, "P1", "pH ", "7", unit="std units"),
            result(7, "P1", "Temperature, water", "13", file="backfill.csv"),
        ],
        RESULT_SCHEMA,
    )
    sites = ordered(spark.createDataFrame([site("P1"), site("P2")], SITE_SCHEMA))
    got = rows(curate_wqp(results, sites), "stn_id", "TEMP", "DO", "PH", "SAL", "timestamp")
    assert got == [
        ("P1", 11.0, None, None, None, dt.datetime(2019, 7, 4, 12)),
        ("P2", None, None, None, None, dt.datetime(2019, 7, 4, 12)),
    ]
    rejected = rows(unit_rejections(results), "characteristic_name", "unit", "rows")
    assert rejected == [("Temperature, water", None, 1), ("Temperature, water", "deg F", 1)]


def test_first_non_null_per_site_day(spark):
    results = spark.createDataFrame(
        [
            result(1, "P1", "Temperature, water", None),
            result(2, "P1", "Temperature, water", "1"),
            result(3, "P1", "Temperature, water", None),
            result(4, "P1", "Temperature, water", "3"),
            result(5, "P1", "Oxygen, dissolved", "<0.1", pcode="00300"),
            result(6, "P1", "Dissolved oxygen (DO)", "8", pcode="00300"),
            result(7, "P2", "Temperature, water", "5"),
        ],
        RESULT_SCHEMA,
    )
    sites = ordered(spark.createDataFrame([site("P1", "First"), site("P1", "FIRST"), site("P2", state="US:36")], SITE_SCHEMA))
    got = rows(curate_wqp_filled(results, sites), "stn_id", "location", "TEMP", "DO", "timestamp")
    assert got == [("P1", "First", 1.0, None, dt.datetime(2019, 7, 4))]


READING_SCHEMA = (
    "station string, sample_date string, sample_time string, layer string, parameter string, measure_value double, "
    "total_depth double, latitude double, longitude double"
)


def test_surface_layer_is_exact(spark):
    readings = ordered(
        spark.createDataFrame(
            [
                ("C1", "7/4/2019", "9:00:00", "S ", "DO", 7.0, 5.0, 38.1, -76.1),
                ("C1", "7/4/2019", "9:00:00", "S ", "WTEMP", 20.0, 5.0, 38.1, -76.1),
                ("C1", "7/4/2019", "9:00:00", "S", "PH", 8.0, 5.0, 38.1, -76.1),
                ("C1", "7/4/2019", "9:00:00", None, "PH", 8.0, 5.0, 38.1, -76.1),
            ],
            READING_SCHEMA,
        )
    )
    stations = ordered(
        spark.createDataFrame([("C1", "Bay", "City", 38.0, -76.0)], "station string, station_description string, county_city string, latitude double, longitude double")
    )
    got = rows(curate_chesapeake(readings, stations), "stn_id", "TEMP", "DO", "lat", "location")
    assert got == [("C1", None, 7.0, 38.1, "Bay"), ("C1", 20.0, None, 38.1, "Bay")]
    counts = {(r["layer"], r["parameter"]): r["surface"] for r in layer_counts(readings).collect()}
    assert counts[("S ", "DO")] is True and counts[("S", "PH")] is False and counts[(None, "PH")] is False


def observations(spark, data):
    """Observation rows (stn_id, location, date, coalition, order line) with other columns null."""
    built = []
    for stn, location, date, coalition, line in data:
        row = {f.name: None for f in OBSERVATION_SCHEMA.fields}
        row.update(stn_id=stn, location=location, date=date, coalition=coalition)
        built.append(tuple(row[f.name] for f in OBSERVATION_SCHEMA.fields) + ((0, "f", line, None, None),))
    schema = StructType([*OBSERVATION_SCHEMA.fields, StructField("_ord", ORDER_TYPE)])
    return spark.createDataFrame(built, schema)


def test_top_stations_ties_go_to_smaller_ids(spark):
    obs = observations(spark, [(s, None, None, "WQP", i) for i, s in enumerate("EDCBA")])
    assert rows(top_stations(obs, 4), "stn_id") == [("A",), ("B",), ("C",), ("D",)]


def test_shared_ids(spark):
    obs = observations(spark, [("X", None, None, "WQP", 1), ("X", None, None, "ridoh", 2), ("X", None, None, "ridoh", 3), ("Y", None, None, "WQP", 4)])
    assert rows(shared_station_ids(obs), "stn_id", "coalitions", "names", "rows") == [("X", 2, "WQP, ridoh", 3)]


CATALOG_SCHEMA = (
    "site_no string, station_nm string, huc_cd string, data_type_cd string, parm_cd string, stat_cd string, "
    "begin_date date, end_date date, count_nu bigint, loc_web_ds string, dec_lat_va double, dec_long_va double"
)


def catalog_line(site, parm, end, dtype="dv"):
    return (site, f"Gauge {site}", "01090004", dtype, parm, "00003", dt.date(1990, 1, 1), end, 10, None, 41.0, -71.0)


def test_active_sites_count_before_recency(spark):
    old, new = dt.date(2010, 1, 1), dt.date(2020, 1, 1)
    catalog = ordered(
        spark.createDataFrame(
            [
                catalog_line("1", "00010", old),
                catalog_line("1", "00300", old),
                catalog_line("1", "00400", new),
                catalog_line("2", "00010", new),
                catalog_line("2", "00300", new),
                catalog_line("2", "00060", new),
                catalog_line("3", "00010", new),
                catalog_line("3", "00010", new, dtype="uv"),
                catalog_line("3", "00300", old),
                catalog_line("3", "00400", old),
                catalog_line("3", "00480", old),
            ],
            CATALOG_SCHEMA,
        )
    )
    got = rows(active_sites(catalog, request_list(spark, ["01090004"])), "site_no", "parm_cd", "times", "params")
    assert got == [("1", "00400", 3, "00010, 00300, 00400"), ("3", "00010", 4, "00010, 00300, 00400, 00480")]


DAILY_SCHEMA = "site_no string, obs_date date, parm_cd string, stat_cd string, value double, qualifier_cd string, received_at timestamp_ntz"


def test_daily_values_latest_delivery_wins(spark):
    d = dt.date(2000, 1, 1)
    t = [dt.datetime(2000, 1, h) for h in (2, 3, 4)]
    daily = spark.createDataFrame(
        [
            ("1", d, "00010", "00003", 10.0, "P", t[0]),
            ("1", d, "00010", "00003", 11.5, "A", t[1]),
            ("1", d, "00300", "00003", 8.0, "P", t[0]),
            ("1", d, "00300", "00003", None, "A", t[2]),
            ("1", d, "00400", "00003", 7.0, "A", t[0]),
            ("2", d, "00010", "00003", 1.0, "A", t[0]),
            ("2", d, "00300", "00003", 1.0, "A", t[0]),
        ],
        DAILY_SCHEMA,
    )
    wide = rows(daily_wide(daily), "site_no", "temp", "do", "ph", "params")
    assert wide == [("1", 11.5, None, 7.0, 3), ("2", 1.0, 1.0, None, 2)]
    rev = rows(revisions(daily), "site_no", "parm_cd", "revised_days", "max_change", "provisional_first")
    assert rev == [("1", "00010", 1, 1.5, 1), ("1", "00300", 1, None, 1)]
    assert rows(complete_sites(daily), "site_no", "params", "days") == [("1", "00010, 00300, 00400", 1)]
    sites = spark.createDataFrame([("1", "Gauge", 41.0, -71.0)], "site_no string, station_nm string, dec_lat_va double, dec_long_va double")
    nwis = rows(curate_nwis(daily, sites), "stn_id", "TEMP", "DO", "PH", "SAL", "timestamp")
    assert nwis == [("1", 11.5, None, 7.0, None, dt.datetime(2000, 1, 1))]
