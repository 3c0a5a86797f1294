"""State health-department readings: long lab results to daily station means.

Readings come one per measurement with the parameter as 'name - code' text.
The curation keeps four parameter codes, screens the qualifier code, averages
each parameter per station and day (pooling depths and repeats) and stamps the
day with the mean sampling time of all that day's readings.

Everything per station and day is one aggregation over the readings, so the
mean sampling time (over all rows) and the screened means (over kept rows)
come out of a single shuffle instead of two aggregates and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.codes import RIDOH_CODE_COLUMNS, RIDOH_REJECT_QUALIFIERS
from tidewater.functions import (
    blank_to_null,
    clock_seconds,
    code_suffix,
    combine_date_time,
    midnight,
    name_prefix,
    parse_mdy,
    to_number,
)
from tidewater.operators.joins import attach_dimension
from tidewater.operators.order import preview
from tidewater.operators.quality import first_problem, is_one_of
from tidewater.operators.reshape import dealt_by
from tidewater.plans.observations import drop_order, order_key, project_observations
from tidewater.plans.sqltext import clock, mdy, num, obs_select, quoted, stamp
from tidewater.schemas import ORDER_COLUMN
from tidewater.sources.tables import FILE_COLUMN, LINE_COLUMN, landed

COALITION = "ridoh"
TEXT_COLUMNS = ("ww_id", "date_of_sample", "time", "parameter", "concentration", "qualifier_code", "sample_comment")


def typed_readings(readings: DataFrame) -> DataFrame:
    """Blanks to null, then typed date, clock seconds, timestamp, code and value."""
    present = [c for c in TEXT_COLUMNS if c in readings.columns]
    r = blank_to_null(readings, present)
    date = parse_mdy(F.col("date_of_sample"))
    seconds = clock_seconds(F.col("time"))
    return r.withColumns(
        {
            "date": date,
            "_seconds": seconds,
            "timestamp": combine_date_time(date, seconds),
            "code": code_suffix(F.col("parameter")),
            "value": to_number(F.col("concentration")),
        }
    )


def kept_reading(codes=tuple(RIDOH_CODE_COLUMNS), rejected=RIDOH_REJECT_QUALIFIERS):
    """Kept rows: a wanted parameter code and no rejecting qualifier (null passes)."""
    return is_one_of(F.col("code"), codes) & ~is_one_of(F.col("qualifier_code"), rejected)


def curate_ridoh(
    readings: DataFrame,
    sites: DataFrame,
    with_sampling_time: bool = True,
    code_columns: dict[str, str] = RIDOH_CODE_COLUMNS,
    rejected: tuple[str, ...] = RIDOH_REJECT_QUALIFIERS,
) -> DataFrame:
    """Daily station means of the four parameters in the observation schema (with ``_ord``).

    ``readings`` and ``sites`` need ``_file``/``_line`` order columns. With
    ``with_sampling_time`` the timestamp is the mean sampling time of all the
    station's readings that day, floored to the second; otherwise midnight.
    Readings are first dealt to tasks by station and day, as finding the first
    one sorts the rows of a task, however large the files are that it reads.
    """
    t = dealt_by(typed_readings(readings), ("ww_id", "date"), readings.count())
    kept = kept_reading(tuple(code_columns), rejected)
    means = {
        col: F.avg(F.when(kept & (F.col("code") == code), F.col("value")))
        for code, col in code_columns.items()
    }
    daily = t.groupBy("ww_id", "date").agg(
        F.count(F.when(kept, 1)).alias("_kept"),
        F.avg("_seconds").alias("_mean_seconds"),
        F.min(F.when(kept, F.struct(F.col(FILE_COLUMN), F.col(LINE_COLUMN)))).alias("_first"),
        *[m.alias(c) for c, m in means.items()],
    ).where(F.col("_kept") > 0)
    joined = attach_dimension(
        daily,
        sites,
        "ww_id",
        "ww_station",
        {"location": "site_descr", "town": "town", "lat": "lat_dd", "long": "lon_dd"},
        dim_order=(FILE_COLUMN, LINE_COLUMN),
    )
    if with_sampling_time:
        stamp = combine_date_time(F.col("date"), F.floor("_mean_seconds"))
    else:
        stamp = midnight(F.col("date"))
    columns = {c: F.col(c) for c in ("location", "town", "lat", "long", "date", *code_columns.values())}
    columns["stn_id"] = F.col("ww_id")
    columns["timestamp"] = stamp
    order = order_key(COALITION, F.col("_first")[FILE_COLUMN], F.col("_first")[LINE_COLUMN])
    return project_observations(joined, columns, COALITION, order)


def daily_means(readings: DataFrame) -> DataFrame:
    """Long daily means per station, day and parameter code over kept rows."""
    t = typed_readings(readings).where(kept_reading())
    return t.groupBy("ww_id", "date", F.col("code").alias("parameter_code")).agg(
        F.avg("value").alias("avg_concentration"),
        F.count(F.lit(1)).alias("readings"),
        F.count("value").alias("valued"),
    )


def mean_sampling_time(readings: DataFrame) -> DataFrame:
    """Mean sampling time of every station and day over all its readings."""
    t = typed_readings(readings)
    return t.groupBy("ww_id", "date").agg(
        combine_date_time(F.col("date"), F.floor(F.avg(F.when(F.col("timestamp").isNotNull(), F.col("_seconds"))))).alias("avg_time"),
        F.count("timestamp").alias("timed"),
    )


def validate_readings(readings: DataFrame) -> DataFrame:
    """Every reading line typed, with the first reason a curation would drop it."""
    t = typed_readings(readings)
    problem = first_problem(
        [
            ("code", ~is_one_of(F.col("code"), RIDOH_CODE_COLUMNS)),
            ("qualifier", is_one_of(F.col("qualifier_code"), RIDOH_REJECT_QUALIFIERS)),
            ("date", F.col("date").isNull()),
            ("value", F.col("concentration").isNotNull() & F.col("value").isNull()),
        ]
    )
    return t.select(
        "ww_id", "date", "timestamp", "code", "value", "qualifier_code", problem.alias("problem")
    )


def qualifier_usage(readings: DataFrame, rejected=RIDOH_REJECT_QUALIFIERS) -> DataFrame:
    """Rows per qualifier value (empty counts as null) with the screening decision."""
    q = F.nullif(F.col("qualifier_code"), F.lit(""))
    counted = readings.groupBy(q.alias("qualifier_code")).agg(F.count(F.lit(1)).alias("rows"))
    decision = F.when(is_one_of(F.col("qualifier_code"), rejected), "exclude").otherwise("include")
    return counted.select("qualifier_code", decision.alias("decision"), "rows")


def parameter_names(codes: DataFrame, source: str = "RIDOH") -> DataFrame:
    """The lab's parameter dictionary with names cut before the first spaced dash."""
    return codes.where(F.col("source") == source).select(
        "parameter_cd", name_prefix(F.col("parameter_nm")).alias("parameter_name")
    )


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return landed(spark, root, "ridoh_readings", ordered=True), landed(spark, root, "ridoh_sites", ordered=True)


def curated_ridoh(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings with the order key, for the combined table."""
    return curate_ridoh(*_inputs(spark, root))


def curated_ridoh_daily(spark: SparkSession, root: str) -> DataFrame:
    """Report variant with the order key: stamped with the date alone."""
    return curate_ridoh(*_inputs(spark, root), with_sampling_time=False)


def curate_ridoh_job(spark: SparkSession, root: str) -> DataFrame:
    """Curated health-department observations."""
    return drop_order(curated_ridoh(spark, root))


def curate_ridoh_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Curated health-department observations stamped with the date alone."""
    return drop_order(curated_ridoh_daily(spark, root))


def ridoh_daily_means_job(spark: SparkSession, root: str) -> DataFrame:
    """Long daily means per station, day and parameter code."""
    return daily_means(landed(spark, root, "ridoh_readings"))


def ridoh_mean_sampling_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean sampling time of every station and day."""
    return mean_sampling_time(landed(spark, root, "ridoh_readings"))


def typed_ridoh_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Validated reading lines."""
    return validate_readings(landed(spark, root, "ridoh_readings"))


def ridoh_qualifier_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Qualifier usage with screening decisions."""
    return qualifier_usage(landed(spark, root, "ridoh_readings"))


def ridoh_parameter_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lab parameter names."""
    return parameter_names(landed(spark, root, "parameter_codes"))


def observation_preview_job(spark: SparkSession, root: str) -> DataFrame:
    """First six curated health-department rows in their own order."""
    return drop_order(preview(curated_ridoh(spark, root), F.col(ORDER_COLUMN)))


# Reference SQL (DuckDB) of the jobs above, over the landed tables as views.
_READINGS_SQL = f"""
    SELECT NULLIF(ww_id, '') AS ww_id, date, code, q, value, secs,
           code IN ({quoted(RIDOH_CODE_COLUMNS)}) AND (q IS NULL OR q NOT IN ({quoted(RIDOH_REJECT_QUALIFIERS)})) AS kept,
           concentration
    FROM (SELECT *, {mdy("NULLIF(date_of_sample, '')")} AS date,
                 NULLIF(qualifier_code, '') AS q,
                 regexp_replace(NULLIF(parameter, ''), '.* - ', '', 's') AS code,
                 {num("NULLIF(concentration, '')")} AS value,
                 {clock("NULLIF(time, '')")} AS secs
          FROM ridoh_readings)
"""


def _curate_sql(with_sampling_time: bool) -> str:
    ts = stamp("d.date", "d.msecs") if with_sampling_time else "CAST(d.date AS TIMESTAMP)"
    return f"""
WITH r AS ({_READINGS_SQL}),
d AS (
    SELECT ww_id, date, count(*) FILTER (WHERE kept) AS k, floor(avg(secs)) AS msecs,
           avg(value) FILTER (WHERE kept AND code = '00011') AS t,
           avg(value) FILTER (WHERE kept AND code = '00300') AS o,
           avg(value) FILTER (WHERE kept AND code = '00400') AS p,
           avg(value) FILTER (WHERE kept AND code = '00480') AS s
    FROM r GROUP BY ww_id, date)
SELECT {obs_select(stn_id="d.ww_id", location="x.site_descr", town="x.town", TEMP="d.t", DO="d.o", PH="d.p", SAL="d.s",
                   lat="x.lat_dd", long="x.lon_dd", coalition="'ridoh'", date="d.date", timestamp=ts)}
FROM d LEFT JOIN ridoh_sites x ON d.ww_id IS NOT DISTINCT FROM x.ww_station
WHERE d.k > 0
"""


CURATE_RIDOH_SQL = _curate_sql(True)
CURATE_RIDOH_DAILY_SQL = _curate_sql(False)
RIDOH_DAILY_MEANS_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT ww_id, date, code AS parameter_code, avg(value) AS avg_concentration,
       count(*) AS readings, count(value) AS valued
FROM r WHERE kept GROUP BY ww_id, date, code
"""
RIDOH_MEAN_SAMPLING_TIME_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT ww_id, date, {stamp("date", "floor(avg(secs) FILTER (WHERE date IS NOT NULL))")} AS avg_time,
       count(secs) FILTER (WHERE date IS NOT NULL) AS timed
FROM r GROUP BY ww_id, date
"""
TYPED_RIDOH_READINGS_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT ww_id, date, {stamp("date", "secs")} AS timestamp, code, value, q AS qualifier_code,
       CASE WHEN code IS NULL OR code NOT IN ({quoted(RIDOH_CODE_COLUMNS)}) THEN 'code'
            WHEN q IN ({quoted(RIDOH_REJECT_QUALIFIERS)}) THEN 'qualifier'
            WHEN date IS NULL THEN 'date'
            WHEN NULLIF(concentration, '') IS NOT NULL AND value IS NULL THEN 'value' END AS problem
FROM r
"""
RIDOH_QUALIFIER_USAGE_SQL = f"""
SELECT NULLIF(qualifier_code, '') AS qualifier_code,
       CASE WHEN NULLIF(qualifier_code, '') IN ({quoted(RIDOH_REJECT_QUALIFIERS)}) THEN 'exclude' ELSE 'include' END AS decision,
       count(*) AS rows
FROM ridoh_readings GROUP BY 1, 2
"""
RIDOH_PARAMETER_NAMES_SQL = """
SELECT parameter_cd, regexp_replace(parameter_nm, ' -.*', '', 's') AS parameter_name
FROM parameter_codes WHERE source = 'RIDOH'
"""
