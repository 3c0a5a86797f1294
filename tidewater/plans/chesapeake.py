"""Bay monitoring readings: one long row per measurement and depth layer.

Only the surface layer is curated, and its code carries a trailing blank
('S '); 'S' and other layers fail. Each surviving measurement becomes one
sparse observation row with a single reading filled, so no aggregation (and
no shuffle beyond the station join) is needed. Positions are the readings'
own, not the station list's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.codes import CHESAPEAKE_PARAMETER_COLUMNS, CHESAPEAKE_SURFACE_LAYER
from tidewater.functions import clock_seconds, combine_date_time, parse_mdy
from tidewater.operators.joins import attach_dimension
from tidewater.operators.quality import first_problem, is_one_of
from tidewater.plans.observations import drop_order, order_key, project_observations
from tidewater.plans.sqltext import clock, mdy, obs_select, stamp
from tidewater.sources.tables import FILE_COLUMN, LINE_COLUMN, landed

COALITION = "eyesonthebay"
STATION_COLUMNS = {"location": "station_description", "town": "county_city"}


def typed(readings: DataFrame) -> DataFrame:
    """Add the parsed ``date`` and ``timestamp`` (H:mm:ss)."""
    date = parse_mdy(F.col("sample_date"))
    return readings.withColumns(
        {"date": date, "timestamp": combine_date_time(date, clock_seconds(F.col("sample_time")))}
    )


def surface(layer: str = CHESAPEAKE_SURFACE_LAYER):
    """The exact surface-layer rule (trailing blank included, null fails)."""
    return F.coalesce(F.col("layer") == F.lit(layer), F.lit(False))


def curate_chesapeake(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Surface measurements in the observation schema, one sparse row each, with ``_ord``."""
    kept = typed(readings.where(surface()))
    joined = attach_dimension(kept, stations, "station", "station", STATION_COLUMNS, dim_order=(FILE_COLUMN, LINE_COLUMN))
    columns = {
        out: F.when(F.col("parameter") == p, F.col("measure_value"))
        for p, out in CHESAPEAKE_PARAMETER_COLUMNS.items()
    }
    columns.update(
        stn_id=F.col("station"),
        location=F.col("location"),
        town=F.col("town"),
        depth=F.col("total_depth"),
        lat=F.col("latitude"),
        long=F.col("longitude"),
        date=F.col("date"),
        timestamp=F.col("timestamp"),
    )
    return project_observations(joined, columns, COALITION, order_key(COALITION, F.col(FILE_COLUMN), F.col(LINE_COLUMN)))


def validate_readings(readings: DataFrame) -> DataFrame:
    """Every reading line typed, flagged when short, with the first rule that rejects it."""
    t = typed(readings)
    short = F.col("total_depth").isNull() & F.col("latitude").isNull() & F.col("longitude").isNull()
    problem = first_problem(
        [
            ("layer", ~surface()),
            ("parameter", ~is_one_of(F.col("parameter"), CHESAPEAKE_PARAMETER_COLUMNS)),
            ("date", F.col("date").isNull()),
            ("value", F.col("measure_value").isNull()),
        ]
    )
    return t.select(
        "station", "date", "timestamp", "layer", "parameter", "measure_value", short.alias("short"), problem.alias("problem")
    )


def layer_counts(readings: DataFrame) -> DataFrame:
    """Rows per exact layer code and parameter, and whether the surface rule keeps them."""
    counted = readings.groupBy("layer", "parameter").agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("surface", surface())


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (
        landed(spark, root, "chesapeake_readings", ordered=True),
        landed(spark, root, "chesapeake_stations", ordered=True),
    )


def curated_chesapeake(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings with the order key, for the combined table."""
    return curate_chesapeake(*_inputs(spark, root))


def curate_chesapeake_job(spark: SparkSession, root: str) -> DataFrame:
    """Curated surface readings."""
    return drop_order(curated_chesapeake(spark, root))


def typed_chesapeake_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Validated reading lines."""
    return validate_readings(landed(spark, root, "chesapeake_readings"))


def chesapeake_layer_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings per layer code and parameter."""
    return layer_counts(landed(spark, root, "chesapeake_readings"))


# Reference SQL (DuckDB) of the jobs above, over the landed tables as views.
_DATE = mdy("r.sample_date")
CURATE_CHESAPEAKE_SQL = f"""
SELECT {obs_select(stn_id="r.station", location="s.station_description", town="s.county_city",
                   TEMP="CASE WHEN r.parameter = 'WTEMP' THEN r.measure_value END",
                   DO="CASE WHEN r.parameter = 'DO' THEN r.measure_value END",
                   PH="CASE WHEN r.parameter = 'PH' THEN r.measure_value END",
                   SAL="CASE WHEN r.parameter = 'SALINITY' THEN r.measure_value END",
                   depth="r.total_depth", lat="r.latitude", long="r.longitude", coalition="'eyesonthebay'",
                   date=_DATE, timestamp=stamp(_DATE, clock("r.sample_time")))}
FROM chesapeake_readings r LEFT JOIN chesapeake_stations s ON r.station IS NOT DISTINCT FROM s.station
WHERE r.layer = 'S '
"""
CHESAPEAKE_LAYER_COUNTS_SQL = """
SELECT layer, parameter, count(*) AS rows, coalesce(layer = 'S ', false) AS surface
FROM chesapeake_readings GROUP BY layer, parameter
"""
TYPED_CHESAPEAKE_READINGS_SQL = f"""
SELECT station, date, {stamp("date", clock("sample_time"))} AS timestamp, layer, parameter, measure_value,
       (total_depth IS NULL AND latitude IS NULL AND longitude IS NULL) AS short,
       CASE WHEN layer IS NULL OR layer <> 'S ' THEN 'layer'
            WHEN parameter IS NULL OR parameter NOT IN ('WTEMP', 'DO', 'PH', 'SALINITY') THEN 'parameter'
            WHEN date IS NULL THEN 'date'
            WHEN measure_value IS NULL THEN 'value' END AS problem
FROM (SELECT *, {mdy("sample_date")} AS date FROM chesapeake_readings)
"""
