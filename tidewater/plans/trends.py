"""Long-term change of the readings at each station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.combined import combined
from tidewater.schemas import READING_COLUMNS


def station_trends(observations: DataFrame) -> DataFrame:
    """Yearly change of each reading per coalition and station, free of the seasonal cycle.

    Readings are averaged by month, and each month is compared with the mean
    of the same calendar month over all years. ``slope`` is the least-squares
    slope of these deviations per year; a single month has none. Rows without
    station or date take no part. After the monthly means, which are combined
    before the shuffle, a station has at most one row per month and reading.
    """
    station = ["coalition", "stn_id"]
    dated = observations.where(F.col("stn_id").isNotNull() & F.col("date").isNotNull())
    months = dated.groupBy(*station, F.trunc("date", "month").alias("month")).agg(*(F.avg(c).alias(c) for c in READING_COLUMNS))
    values = months.unpivot([*station, "month"], list(READING_COLUMNS), "reading", "value").where("value is not null")
    season = Window.partitionBy(*station, "reading", F.month("month"))
    years = F.year("month") + (F.month("month") - 1) / F.lit(12.0)
    rows = values.select(*station, "reading", "month", years.alias("years"), (F.col("value") - F.avg("value").over(season)).alias("deviation"))
    return rows.groupBy(*station, "reading").agg(
        F.count("*").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.round(F.regr_slope("deviation", "years"), 6).alias("slope"),
    )


def station_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Trends of all stations of the combined table."""
    return station_trends(combined(spark, root))
