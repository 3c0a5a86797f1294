"""Water-quality portal results: long result lines to observation rows.

Result lines arrive as delivered CSV files (``file_name``, ``line_no``). The
curation keeps five characteristic names from files whose name contains
'WQP', rejects some units, and averages each reading per site, file, date and
timestamp (or per site and day), then attaches site metadata.

The hot site (a tenth of all lines) is spread over many (file, date, time)
groups, by which lines are dealt to tasks. Every other aggregate here is
combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.codes import (
    WQP_CHARACTERISTICS,
    WQP_FILLED_PCODES,
    WQP_FIRST_WORD_COLUMNS,
    WQP_REJECTED_UNITS,
    WQP_STATES,
)
from tidewater.functions import (
    before_comma,
    clock_seconds,
    combine_date_time,
    first_word,
    midnight,
    parse_ymd,
    strip_prefix,
    to_number,
)
from tidewater.operators.joins import attach_dimension, rows_with_keys
from tidewater.operators.quality import accepted_unit, first_problem, is_one_of
from tidewater.operators.reshape import dealt_by, first_per_key, first_present
from tidewater.operators.sequence import PART_ROWS, Sequence
from tidewater.plans.observations import drop_order, order_key, project_observations
from tidewater.plans.sqltext import clock, first_word as first_word_sql, num, obs_select, quoted, stamp, ymd
from tidewater.sources.tables import FILE_COLUMN, LINE_COLUMN, landed

COALITION = "WQP"
FILE_MARK = "WQP"
SITE = "monitoring_location_identifier"
FILLED_SERIES = {"Temperature": "temperature", "Oxygen": "oxygen", "pH": "ph"}
SITE_COLUMNS = {"location": "monitoring_location_name", "town": "county_name", "lat": "lat", "long": "lon"}


def typed(results: DataFrame) -> DataFrame:
    """Add typed ``date``, ``timestamp`` and ``value`` to result lines."""
    date = parse_ymd(F.col("activity_start_date"))
    return results.withColumns(
        {
            "date": date,
            "timestamp": combine_date_time(date, clock_seconds(F.col("activity_start_time"))),
            "value": to_number(F.col("result_measure_value")),
        }
    )


def wanted_lines(characteristics=WQP_CHARACTERISTICS, file_mark: str = FILE_MARK) -> Column:
    """Lines of portal files with one of the wanted characteristic names (exact text)."""
    return F.col("file_name").contains(file_mark) & is_one_of(F.col("characteristic_name"), characteristics)


def selected(results: DataFrame, characteristics=WQP_CHARACTERISTICS, rejected=WQP_REJECTED_UNITS) -> DataFrame:
    """Wanted lines with an accepted unit; every line counts, repeats included."""
    return results.where(
        wanted_lines(characteristics) & accepted_unit(F.col("result_measure_unit_code"), rejected)
    )


def _reading_means(columns=WQP_FIRST_WORD_COLUMNS) -> list[Column]:
    word = first_word(F.col("characteristic_name"))
    return [F.avg(F.when(word == w, F.col("value"))).alias(c) for w, c in columns.items()]


def _with_sites(grouped: DataFrame, sites: DataFrame, stamp: Column) -> DataFrame:
    joined = attach_dimension(grouped, sites, SITE, SITE, SITE_COLUMNS, dim_order=(FILE_COLUMN, LINE_COLUMN))
    columns = {c: F.col(c) for c in ("location", "town", "lat", "long", "date", "TEMP", "DO", "PH", "SAL")}
    columns["stn_id"] = F.col(SITE)
    columns["timestamp"] = stamp
    order = order_key(COALITION, F.col("_first.file_name"), F.col("_first.line_no"))
    return project_observations(joined, columns, COALITION, order)


def curate_wqp(results: DataFrame, sites: DataFrame) -> DataFrame:
    """One observation per (file, site, date, timestamp) group, with ``_ord``.

    ``sites`` needs ``_file``/``_line`` order columns. Lines are first dealt to
    tasks by their group, so a task's memory doesn't grow with the files it reads.
    """
    keys = ("file_name", SITE, "date", "timestamp")
    t = dealt_by(typed(selected(results)), keys, results.count())
    grouped = t.groupBy(*keys).agg(
        F.min("line_no").alias("_line"), *_reading_means()
    )
    grouped = grouped.withColumn("_first", F.struct("file_name", F.col("_line").alias("line_no"))).drop("_line")
    return _with_sites(grouped, sites, F.col("timestamp"))


def curate_wqp_daily(results: DataFrame, sites: DataFrame) -> DataFrame:
    """One observation per (site, date) over all selected files, stamped at midnight."""
    t = typed(selected(results))
    grouped = t.groupBy(SITE, "date").agg(
        F.min(F.struct("file_name", "line_no")).alias("_first"), *_reading_means()
    )
    return _with_sites(grouped, sites, midnight(F.col("date")))


def series_lines(results: DataFrame, listing: DataFrame, pcodes=WQP_FILLED_PCODES) -> DataFrame:
    """Result lines of listed sites with their value text in the column of their series, if they belong to one."""
    lines = rows_with_keys(results.where(F.col("usgs_pcode").isin(list(pcodes))), listing, SITE, SITE)
    series = before_comma(F.col("characteristic_name"))
    return lines.select(
        "file_name",
        "line_no",
        F.col(SITE).alias("stn_id"),
        parse_ymd(F.col("activity_start_date")).alias("date"),
        *[F.when(series == name, F.col("result_measure_value")).alias(c) for name, c in FILLED_SERIES.items()],
    )


def filled_lines(
    results: DataFrame, sites: DataFrame, states=WQP_STATES, pcodes=WQP_FILLED_PCODES, part_rows: int = PART_ROWS
) -> DataFrame:
    """Result lines numbered overall and per station, with gaps filled from the same station and day.

    Lines follow (file_name, line_no). A missing value takes the next one of
    its series on that day, else the last one before. Days without a valid date
    count as one day of their station.
    """
    lines = Sequence(series_lines(results, sites_in(sites, states), pcodes), ["file_name", "line_no"], part_rows)
    lines.number("row")
    lines.number("station_row", within=("stn_id",))
    columns = list(FILLED_SERIES.values())
    lines.fill(columns, within=("stn_id", "date"))
    return lines.rows.select("row", "station_row", "stn_id", "date", *columns)


def curate_wqp_filled(
    results: DataFrame,
    sites: DataFrame,
    states=WQP_STATES,
    pcodes=WQP_FILLED_PCODES,
) -> DataFrame:
    """Per site and day, the first non-null temperature, oxygen and pH text, read as numbers.

    Sites are those listed in ``states``; metadata comes from each site's first
    listing. 'first' follows (file_name, line_no). Salinity and depth are null.
    """
    listing = first_per_key(
        sites_in(sites, states).select(SITE, *SITE_COLUMNS.values(), F.struct(FILE_COLUMN, LINE_COLUMN).alias("_o")),
        [SITE],
        "_o",
    )
    order = F.struct("file_name", "line_no")
    daily = series_lines(results, listing, pcodes).groupBy(F.col("stn_id").alias(SITE), "date").agg(
        first_present(F.col("temperature"), order).alias("_temp"),
        first_present(F.col("oxygen"), order).alias("_do"),
        first_present(F.col("ph"), order).alias("_ph"),
    )
    joined = daily.join(listing, SITE, "inner")
    columns = {
        "stn_id": F.col(SITE),
        "location": F.col("monitoring_location_name"),
        "town": F.col("county_name"),
        "lat": F.col("lat"),
        "long": F.col("lon"),
        "TEMP": to_number(F.col("_temp")),
        "DO": to_number(F.col("_do")),
        "PH": to_number(F.col("_ph")),
        "date": F.col("date"),
        "timestamp": midnight(F.col("date")),
    }
    return project_observations(joined, columns, COALITION)


def last_seen(results: DataFrame) -> DataFrame:
    """Per site seen among wanted lines: its greatest sampling timestamp (nulls skipped)."""
    t = typed(results.where(wanted_lines()))
    return t.groupBy(F.col(SITE).alias("site")).agg(F.max("timestamp").alias("end_date"))


def site_metadata(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Listings of every site seen among the wanted lines (a semi-join; listings kept whole)."""
    seen = results.where(wanted_lines()).select(SITE).distinct()
    return rows_with_keys(sites, seen, SITE, SITE)


def validate_results(results: DataFrame) -> DataFrame:
    """Every result line typed, with the first reason the curation would reject it."""
    t = typed(results)
    problem = first_problem(
        [
            ("file", ~F.col("file_name").contains(FILE_MARK)),
            ("characteristic", ~is_one_of(F.col("characteristic_name"), WQP_CHARACTERISTICS)),
            ("unit", ~accepted_unit(F.col("result_measure_unit_code"), WQP_REJECTED_UNITS)),
            ("date", F.col("date").isNull()),
            ("value", F.col("result_measure_value").isNotNull() & F.col("value").isNull()),
        ]
    )
    return t.select(
        "result_id",
        "file_name",
        "line_no",
        F.col(SITE).alias("stn_id"),
        "characteristic_name",
        "date",
        "timestamp",
        "value",
        F.col("result_measure_unit_code").alias("unit"),
        problem.alias("problem"),
    )


def unit_rejections(results: DataFrame) -> DataFrame:
    """Wanted lines rejected by the unit rule, counted per characteristic and unit."""
    unit = F.col("result_measure_unit_code")
    rejected = results.where(wanted_lines() & ~accepted_unit(unit, WQP_REJECTED_UNITS))
    return rejected.groupBy("characteristic_name", unit.alias("unit")).agg(F.count(F.lit(1)).alias("rows"))


def characteristic_catalog(results: DataFrame) -> DataFrame:
    """Rows per characteristic name with its derived short names and whether it is wanted."""
    counted = results.groupBy("characteristic_name").agg(F.count(F.lit(1)).alias("rows"))
    name = F.col("characteristic_name")
    return counted.select(
        "characteristic_name",
        "rows",
        first_word(name).alias("first_word"),
        before_comma(name).alias("before_comma"),
        is_one_of(name, WQP_CHARACTERISTICS).alias("wanted"),
    )


def late_lines(results: DataFrame, max_days: int = 365) -> DataFrame:
    """Per delivered file: lines, lines arriving more than ``max_days`` after sampling, undated lines."""
    date = parse_ymd(F.col("activity_start_date"))
    late = date.isNotNull() & (F.col("received_at") > F.timestamp_add("DAY", F.lit(max_days), midnight(date)))
    return results.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(date.isNull(), 1)).alias("undated"),
        F.min(date).alias("oldest_date"),
    )


def sites_in(sites: DataFrame, states=WQP_STATES) -> DataFrame:
    """Listings in the given states."""
    return sites.where(F.col("state_code").isin(list(states)))


def sites_in_states(sites: DataFrame, states=WQP_STATES) -> DataFrame:
    """Listings in the requested states with the bare state code."""
    return sites_in(sites, states).withColumn("state", strip_prefix(F.col("state_code"), "US:"))


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return landed(spark, root, "wqp_results"), landed(spark, root, "wqp_sites", ordered=True)


def curated_wqp(spark: SparkSession, root: str) -> DataFrame:
    """Curated portal observations with the order key, for the combined table."""
    return curate_wqp(*_inputs(spark, root))


def curated_wqp_daily(spark: SparkSession, root: str) -> DataFrame:
    """Site-day portal observations with the order key."""
    return curate_wqp_daily(*_inputs(spark, root))


def curate_wqp_job(spark: SparkSession, root: str) -> DataFrame:
    """Curated portal observations."""
    return drop_order(curated_wqp(spark, root))


def curate_wqp_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Portal observations at site-day grain."""
    return drop_order(curated_wqp_daily(spark, root))


def curate_wqp_filled_job(spark: SparkSession, root: str) -> DataFrame:
    """First non-null readings per site and day for sites in the requested states."""
    return curate_wqp_filled(*_inputs(spark, root))


def wqp_filled_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Numbered result lines with gaps filled from the same site and day."""
    return filled_lines(*_inputs(spark, root))


def site_last_seen_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest wanted sampling time per portal site."""
    return last_seen(landed(spark, root, "wqp_results"))


def wqp_site_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """Site listings of the sites seen among wanted results."""
    return site_metadata(landed(spark, root, "wqp_results"), landed(spark, root, "wqp_sites"))


def typed_wqp_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Validated result lines."""
    return validate_results(landed(spark, root, "wqp_results"))


def distinct_results(results: DataFrame) -> DataFrame:
    """Each distinct result line once.

    Nearly all lines are distinct, so tasks would hold all they read to find
    copies. Lines are spread by their content first, in parts of even size.
    """
    return results.repartition(*results.columns).distinct()


def wqp_distinct_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Result lines with twice-loaded copies collapsed."""
    return distinct_results(landed(spark, root, "wqp_results"))


def wqp_unit_rejections_job(spark: SparkSession, root: str) -> DataFrame:
    """Unit-rule rejections per characteristic and unit."""
    return unit_rejections(landed(spark, root, "wqp_results"))


def characteristic_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile of characteristic names."""
    return characteristic_catalog(landed(spark, root, "wqp_results"))


def late_wqp_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving lines per delivered file."""
    return late_lines(landed(spark, root, "wqp_results"))


def sites_in_states_job(spark: SparkSession, root: str) -> DataFrame:
    """Portal sites in the requested states."""
    return sites_in_states(landed(spark, root, "wqp_sites"))


# Reference SQL (DuckDB) of the jobs above, over the landed tables as views.
_WANTED = f"contains(file_name, '{FILE_MARK}') AND characteristic_name IN ({quoted(WQP_CHARACTERISTICS)})"
_UNIT_OK = f"(result_measure_unit_code IS NOT NULL AND result_measure_unit_code NOT IN ({quoted(WQP_REJECTED_UNITS)}))"
_TYPED = f"""
    SELECT *, {stamp("date", clock("activity_start_time"))} AS timestamp
    FROM (SELECT *, {ymd("activity_start_date")} AS date, {num("result_measure_value")} AS value,
                 {first_word_sql("characteristic_name")} AS fw
          FROM wqp_results)
"""


def _curate_sql(daily: bool) -> str:
    keys = "monitoring_location_identifier, date" if daily else "file_name, monitoring_location_identifier, date, timestamp"
    ts = "CAST(g.date AS TIMESTAMP)" if daily else "g.timestamp"
    means = ", ".join(
        f"avg(value) FILTER (WHERE fw = '{w}') AS {c}" for w, c in WQP_FIRST_WORD_COLUMNS.items()
    )
    return f"""
WITH g AS (SELECT {keys}, {means} FROM ({_TYPED}) WHERE {_WANTED} AND {_UNIT_OK} GROUP BY {keys})
SELECT {obs_select(stn_id="g.monitoring_location_identifier", location="s.monitoring_location_name", town="s.county_name",
                   TEMP="g.TEMP", DO="g.DO", PH="g.PH", SAL="g.SAL", lat="s.lat", long="s.lon", coalition="'WQP'",
                   date="g.date", timestamp=ts)}
FROM g LEFT JOIN wqp_sites s ON g.monitoring_location_identifier IS NOT DISTINCT FROM s.monitoring_location_identifier
"""


CURATE_WQP_SQL = _curate_sql(False)
CURATE_WQP_DAILY_SQL = _curate_sql(True)
SITE_LAST_SEEN_SQL = f"""
SELECT monitoring_location_identifier AS site, max(timestamp) AS end_date
FROM ({_TYPED}) WHERE {_WANTED} GROUP BY 1
"""
WQP_SITE_METADATA_SQL = f"""
SELECT * FROM wqp_sites
WHERE monitoring_location_identifier IN (SELECT monitoring_location_identifier FROM wqp_results WHERE {_WANTED})
"""
TYPED_WQP_RESULTS_SQL = f"""
SELECT result_id, file_name, line_no, monitoring_location_identifier AS stn_id, characteristic_name, date, timestamp,
       value, result_measure_unit_code AS unit,
       CASE WHEN NOT contains(file_name, '{FILE_MARK}') THEN 'file'
            WHEN characteristic_name IS NULL OR characteristic_name NOT IN ({quoted(WQP_CHARACTERISTICS)}) THEN 'characteristic'
            WHEN NOT {_UNIT_OK} THEN 'unit'
            WHEN date IS NULL THEN 'date'
            WHEN result_measure_value IS NOT NULL AND value IS NULL THEN 'value' END AS problem
FROM ({_TYPED})
"""
WQP_DISTINCT_RESULTS_SQL = "SELECT DISTINCT * FROM wqp_results"
WQP_UNIT_REJECTIONS_SQL = f"""
SELECT characteristic_name, result_measure_unit_code AS unit, count(*) AS rows
FROM wqp_results WHERE {_WANTED} AND NOT {_UNIT_OK} GROUP BY 1, 2
"""
CHARACTERISTIC_CATALOG_SQL = f"""
SELECT characteristic_name, count(*) AS rows, {first_word_sql("characteristic_name")} AS first_word,
       split_part(characteristic_name, ',', 1) AS before_comma,
       characteristic_name IN ({quoted(WQP_CHARACTERISTICS)}) AS wanted
FROM wqp_results GROUP BY characteristic_name
"""
LATE_WQP_LINES_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE date IS NOT NULL AND received_at > CAST(date AS TIMESTAMP) + INTERVAL 365 DAY) AS late,
       count(*) FILTER (WHERE date IS NULL) AS undated, min(date) AS oldest_date
FROM (SELECT *, {ymd("activity_start_date")} AS date FROM wqp_results) GROUP BY file_name
"""
SITES_IN_STATES_SQL = f"""
SELECT *, replace(state_code, 'US:', '') AS state FROM wqp_sites WHERE state_code IN ({quoted(WQP_STATES)})
"""
_SERIES = {
    c: f"CASE WHEN split_part(characteristic_name, ',', 1) = '{name}' THEN result_measure_value END" for name, c in FILLED_SERIES.items()
}
WQP_FILLED_LINES_SQL = f"""
WITH l AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS row, monitoring_location_identifier AS stn_id,
           {ymd("activity_start_date")} AS date, {", ".join(f"{v} AS {c}" for c, v in _SERIES.items())}
    FROM wqp_results
    WHERE usgs_pcode IN ({quoted(WQP_FILLED_PCODES)}) AND monitoring_location_identifier IN (
        SELECT monitoring_location_identifier FROM wqp_sites WHERE state_code IN ({quoted(WQP_STATES)})))
SELECT row, row_number() OVER (PARTITION BY stn_id ORDER BY row) AS station_row, stn_id, date,
       {", ".join(f"coalesce(first_value({c} IGNORE NULLS) OVER down, last_value({c} IGNORE NULLS) OVER up) AS {c}" for c in _SERIES)}
FROM l
WINDOW down AS (PARTITION BY stn_id, date ORDER BY row ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
       up AS (PARTITION BY stn_id, date ORDER BY row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
