"""Bay-coalition samples: one wide row per station visit with QC code columns.

A sample is dropped when any reading's QC code rejects it (null and unknown
codes pass) or when it has no station. Station positions come from the
station list by a left join; the date is month/day/year and the time is
read as hours and minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.codes import (
    BUZZARDS_ACCEPT_QC,
    BUZZARDS_QC_COLUMNS,
    BUZZARDS_REJECT_QC,
    BUZZARDS_TIME_QC,
)
from tidewater.functions import clock_seconds, combine_date_time, parse_mdy
from tidewater.operators.joins import attach_dimension
from tidewater.operators.quality import first_problem, has_text, none_flagged
from tidewater.plans.observations import drop_order, order_key, project_observations
from tidewater.plans.sqltext import clock, mdy, obs_select, stamp
from tidewater.sources.tables import FILE_COLUMN, LINE_COLUMN, landed
from tidewater.sources.workbooks import workbook_rows

COALITION = "buzzards"
STATION_COLUMNS = {"location": "wqi_area", "town": "town", "lat": "latitude", "long": "longitude"}

#: columns of the sample sheet in delivered workbooks
WORKBOOK_SAMPLES = T.StructType(
    [T.StructField("stn_id", T.StringType()), T.StructField("samp_date", T.DateType()), T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in ("temp_c", "do_mgl", "ph", "sal_field", "totdep_m")]
    + [T.StructField(c, T.IntegerType()) for c in (*BUZZARDS_QC_COLUMNS, BUZZARDS_TIME_QC)]
)
WORKBOOK_SAMPLE_SHEET = 2


def typed(samples: DataFrame) -> DataFrame:
    """Add the parsed ``date`` and ``timestamp`` (hours:minutes, seconds 0)."""
    date = parse_mdy(F.col("samp_date"))
    return samples.withColumns(
        {"date": date, "timestamp": combine_date_time(date, clock_seconds(F.col("time"), with_seconds=False))}
    )


def passes_screen(screen_time_qc: bool = False, rejected=BUZZARDS_REJECT_QC):
    """A station id and no rejecting code in the reading QC columns (and time QC if asked)."""
    columns = list(BUZZARDS_QC_COLUMNS) + ([BUZZARDS_TIME_QC] if screen_time_qc else [])
    return has_text(F.col("stn_id")) & none_flagged([F.col(c) for c in columns], rejected)


def curate_buzzards(samples: DataFrame, stations: DataFrame, screen_time_qc: bool = False) -> DataFrame:
    """Screened samples in the observation schema, with ``_ord``.

    Both inputs need ``_file``/``_line`` order columns. ``screen_time_qc`` is
    the report's variant that also drops samples with a rejecting time code.
    """
    kept = typed(samples.where(passes_screen(screen_time_qc)))
    joined = attach_dimension(kept, stations, "stn_id", "stn_id", STATION_COLUMNS, dim_order=(FILE_COLUMN, LINE_COLUMN))
    columns = {c: F.col(c) for c in ("stn_id", "location", "town", "lat", "long", "date", "timestamp")}
    columns.update(TEMP=F.col("temp_c"), DO=F.col("do_mgl"), PH=F.col("ph"), SAL=F.col("sal_field"), depth=F.col("totdep_m"))
    return project_observations(joined, columns, COALITION, order_key(COALITION, F.col(FILE_COLUMN), F.col(LINE_COLUMN)))


def validate_samples(samples: DataFrame) -> DataFrame:
    """Every sample typed, with the first screening rule that rejects it."""
    t = typed(samples)
    reading_qc = [F.col(c) for c in BUZZARDS_QC_COLUMNS]
    problem = first_problem(
        [
            ("station", ~has_text(F.col("stn_id"))),
            ("qc", ~none_flagged(reading_qc, BUZZARDS_REJECT_QC)),
            ("time_qc", ~none_flagged([F.col(BUZZARDS_TIME_QC)], BUZZARDS_REJECT_QC)),
            ("date", F.col("date").isNull()),
        ]
    )
    return t.select(
        "stn_id", "date", "timestamp", "temp_c", "do_mgl", "ph", "sal_field", "totdep_m", problem.alias("problem")
    )


def qc_code_usage(samples: DataFrame) -> DataFrame:
    """Rows per QC column and code (null included) with the screening decision."""
    columns = list(BUZZARDS_QC_COLUMNS) + [BUZZARDS_TIME_QC]
    long = samples.select(*columns).unpivot([], columns, "qc_column", "code")
    counted = long.groupBy("qc_column", "code").agg(F.count(F.lit(1)).alias("rows"))
    code = F.col("code")
    decision = (
        F.when(code.isNull(), "unflagged")
        .when(code.isin(list(BUZZARDS_REJECT_QC)), "exclude")
        .when(code.isin(list(BUZZARDS_ACCEPT_QC)), "include")
        .otherwise("undefined")
    )
    return counted.select("qc_column", code.cast("int").alias("code"), decision.alias("decision"), "rows")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (
        landed(spark, root, "buzzards_samples", ordered=True),
        landed(spark, root, "buzzards_stations", ordered=True),
    )


def curated_buzzards(spark: SparkSession, root: str) -> DataFrame:
    """Curated samples with the order key, for the combined table."""
    return curate_buzzards(*_inputs(spark, root))


def curate_buzzards_job(spark: SparkSession, root: str) -> DataFrame:
    """Curated coalition samples."""
    return drop_order(curated_buzzards(spark, root))


def workbook_samples(files: DataFrame) -> DataFrame:
    """Typed sample rows of delivered workbooks (path, content): ids trimmed, ``time`` as HH:mm."""
    rows = workbook_rows(files, WORKBOOK_SAMPLES, sheet=WORKBOOK_SAMPLE_SHEET, by_name=True)
    rows = rows.withColumns({"stn_id": F.trim("stn_id"), "time": F.date_format("time", "HH:mm")})
    return rows.withColumnsRenamed({"_file": "file_name", "_row": "row"})


def workbook_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Samples of every landed workbook."""
    return workbook_samples(landed(spark, root, "workbooks").select(F.col("file_name").alias("path"), "content"))


def curate_buzzards_workbook_job(spark: SparkSession, root: str) -> DataFrame:
    """Report variant that also screens the sampling-time QC code."""
    return drop_order(curate_buzzards(*_inputs(spark, root), screen_time_qc=True))


def typed_buzzards_samples_job(spark: SparkSession, root: str) -> DataFrame:
    """Validated samples."""
    return validate_samples(landed(spark, root, "buzzards_samples"))


def qc_code_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """QC code usage with screening decisions."""
    return qc_code_usage(landed(spark, root, "buzzards_samples"))


# Reference SQL (DuckDB) of the jobs above, over the landed tables as views.
def _screen_sql(screen_time_qc: bool) -> str:
    cols = list(BUZZARDS_QC_COLUMNS) + ([BUZZARDS_TIME_QC] if screen_time_qc else [])
    codes = ", ".join(str(c) for c in BUZZARDS_REJECT_QC)
    return " AND ".join(f"({c} IS NULL OR {c} NOT IN ({codes}))" for c in cols)


def _curate_sql(screen_time_qc: bool) -> str:
    date = mdy("b.samp_date")
    ts = stamp(date, clock("b.time", with_seconds=False))
    return f"""
SELECT {obs_select(stn_id="b.stn_id", location="s.wqi_area", town="s.town", TEMP="b.temp_c", DO="b.do_mgl", PH="b.ph",
                   SAL="b.sal_field", depth="b.totdep_m", lat="s.latitude", long="s.longitude", coalition="'buzzards'",
                   date=date, timestamp=ts)}
FROM buzzards_samples b LEFT JOIN buzzards_stations s ON b.stn_id IS NOT DISTINCT FROM s.stn_id
WHERE b.stn_id IS NOT NULL AND b.stn_id <> '' AND {_screen_sql(screen_time_qc)}
"""


CURATE_BUZZARDS_SQL = _curate_sql(False)
CURATE_BUZZARDS_WORKBOOK_SQL = _curate_sql(True)
TYPED_BUZZARDS_SAMPLES_SQL = f"""
SELECT stn_id, date, {stamp("date", clock("time", with_seconds=False))} AS timestamp,
       temp_c, do_mgl, ph, sal_field, totdep_m,
       CASE WHEN stn_id IS NULL OR stn_id = '' THEN 'station'
            WHEN NOT ({_screen_sql(False)}) THEN 'qc'
            WHEN NOT ({_screen_sql(True)}) THEN 'time_qc'
            WHEN date IS NULL THEN 'date' END AS problem
FROM (SELECT *, {mdy("samp_date")} AS date FROM buzzards_samples)
"""
QC_CODE_USAGE_SQL = f"""
SELECT qc_column, code,
       CASE WHEN code IS NULL THEN 'unflagged'
            WHEN code IN ({", ".join(str(c) for c in BUZZARDS_REJECT_QC)}) THEN 'exclude'
            WHEN code IN ({", ".join(str(c) for c in BUZZARDS_ACCEPT_QC)}) THEN 'include'
            ELSE 'undefined' END AS decision,
       count(*) AS rows
FROM ({" UNION ALL ".join(f"SELECT '{c}' AS qc_column, CAST({c} AS INTEGER) AS code FROM buzzards_samples" for c in (*BUZZARDS_QC_COLUMNS, BUZZARDS_TIME_QC))})
GROUP BY qc_column, code
"""
