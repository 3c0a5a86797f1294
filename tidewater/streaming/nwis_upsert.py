"""Gauge daily values into a table of current values per site, day, parameter and statistic.

Deliveries revise values: the current value is the one received last, even
when it is null. The table also counts deliveries per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import fresh_path
from tidewater.streaming.merge import parquet_stream, read_batches, run_available, table_pattern, write_batch

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("site_no", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("parm_cd", T.StringType()),
        T.StructField("stat_cd", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("qualifier_cd", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
KEY = ("site_no", "obs_date", "parm_cd", "stat_cd")


def latest_per_key(rows: DataFrame, count_column: str | None = None) -> DataFrame:
    """Per key: value, qualifier and arrival of the latest row, and the number of deliveries."""
    deliveries = F.sum(count_column) if count_column else F.count(F.lit(1))
    latest = F.max_by(F.struct("value", "qualifier_cd", "received_at"), F.col("received_at"))
    return rows.groupBy(*KEY).agg(latest.alias("_l"), deliveries.cast("bigint").alias("deliveries")).select(
        *KEY, "_l.value", "_l.qualifier_cd", "_l.received_at", "deliveries"
    )


def merge_batch(rows: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch: its latest row and delivery count per key."""
    write_batch(latest_per_key(rows), table, batch_id)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """Current value per key over all merged batches, with the total delivery count."""
    rows = read_batches(spark, table)
    if rows is None:
        return latest_per_key(spark.createDataFrame([], DAILY_SCHEMA))
    return latest_per_key(rows.drop("batch"), count_column="deliveries")


def upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
           file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every daily-value file available in ``landing`` into ``table``; return current values."""
    stream = parquet_stream(spark, landing, DAILY_SCHEMA, file_pattern, max_files_per_trigger)
    run_available(stream, lambda df, batch_id: merge_batch(df, batch_id, table), checkpoint)
    return read_current(spark, table)


def nwis_daily_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed daily values below ``root`` into a fresh current-value table."""
    work = fresh_path(spark, "nwis_daily_upsert")
    return upsert(spark, table_pattern(root, "nwis_daily"), f"{work}/table", f"{work}/checkpoint")


def compact(spark: SparkSession, table: str, new_table: str) -> None:
    """Write the current values (one row per key, with delivery totals) as the first batch of ``new_table``."""
    write_batch(read_current(spark, table), new_table, 0)
