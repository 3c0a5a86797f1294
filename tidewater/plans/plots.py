"""Time series of all stations at the size of a plot.

A plot of some hundred pixels can't show millions of points. Of each series
and pixel column only the first, last, lowest and highest point are kept:
they draw the same line, keep the exact extremes, and reducing them again
changes nothing. All four come out of one aggregation, combined before its
shuffle, so a busy station costs no more than others after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.codes import SERIES_END, SERIES_START
from tidewater.plans.combined import COMBINED_OBSERVATIONS_SQL, combined
from tidewater.schemas import READING_COLUMNS

PIXELS = 1440
PIXEL_SECONDS = 613_620
SERIES = ("coalition", "stn_id", "reading")


def points(observations: DataFrame, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Every reading within the inclusive limits as a point of its series."""
    window = F.col("timestamp").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    rows = observations.where(F.col("stn_id").isNotNull() & window)
    long = rows.unpivot(["coalition", "stn_id", "timestamp"], list(READING_COLUMNS), "reading", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).withColumn("value", F.round("value", 6))


def plot_series(series: DataFrame, start: str = SERIES_START, pixels: int = PIXELS, pixel_seconds: int = PIXEL_SECONDS) -> DataFrame:
    """The first, last, lowest and highest point of each series and pixel column, each point once.

    Of points at one time the lower counts as first and last, of points with
    one value the earlier as lowest and highest. The last instant belongs to the last pixel.
    """
    since = F.timestamp_diff("MICROSECOND", F.lit(start).cast("timestamp_ntz"), F.col("timestamp"))
    pixel = F.least(F.floor(since / (pixel_seconds * 1_000_000)), F.lit(pixels - 1)).cast("int")
    point, value = F.struct("timestamp", "value"), F.col("value")
    kept = series.groupBy(*SERIES, pixel.alias("pixel")).agg(
        F.array_distinct(
            F.array(
                F.min_by(point, F.struct(since, value)),
                F.max_by(point, F.struct(since, -value)),
                F.min_by(point, F.struct(value, since)),
                F.max_by(point, F.struct(value, -since)),
            )
        ).alias("points")
    )
    return kept.select("*", F.explode("points").alias("point")).select(*SERIES, "pixel", "point.timestamp", "point.value")


def plot_series_job(spark: SparkSession, root: str) -> DataFrame:
    """All series of the combined observations at plot size."""
    return plot_series(points(combined(spark, root)))


# Reference SQL (DuckDB) of the job above, over the landed tables as views.
_KEPT = ("timestamp, value", "timestamp DESC, value", "value, timestamp", "value DESC, timestamp")
PLOT_SERIES_SQL = f"""
WITH o AS (
    SELECT * FROM ({COMBINED_OBSERVATIONS_SQL})
    WHERE stn_id IS NOT NULL AND timestamp BETWEEN TIMESTAMP '{SERIES_START}' AND TIMESTAMP '{SERIES_END}'),
p AS ({" UNION ALL ".join(f"SELECT coalition, stn_id, '{c}' AS reading, timestamp, round(\"{c}\", 6) AS value FROM o WHERE \"{c}\" IS NOT NULL AND NOT isnan(\"{c}\")" for c in READING_COLUMNS)}),
x AS (SELECT *, CAST(least(date_diff('second', TIMESTAMP '{SERIES_START}', timestamp) // {PIXEL_SECONDS}, {PIXELS - 1}) AS INTEGER) AS pixel FROM p),
n AS (SELECT *, {", ".join(f"row_number() OVER (PARTITION BY coalition, stn_id, reading, pixel ORDER BY {o}) AS n{i}" for i, o in enumerate(_KEPT))} FROM x)
SELECT DISTINCT coalition, stn_id, reading, pixel, timestamp, value FROM n WHERE 1 IN (n0, n1, n2, n3)
"""
