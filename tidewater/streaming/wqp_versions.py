"""Portal site-day means that follow the deliveries, with every earlier version.

A batch adds, for the site-days that it touches, the sums and counts of its
own lines by delivery day. Means are sums over counts, so later lines never
need the earlier ones again, and a version is what had arrived by the end of
its day: a report can be reproduced as it was then. How the input is cut into
batches doesn't matter, and a batch that runs again replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.codes import WQP_FIRST_WORD_COLUMNS
from tidewater.functions import first_word
from tidewater.plans import wqp
from tidewater.plans.sqltext import first_word as first_word_sql
from tidewater.session import fresh_path
from tidewater.streaming.merge import parquet_stream, read_batches, run_available, table_pattern, write_batch
from tidewater.streaming.wqp_ingest import RESULT_SCHEMA

READINGS = tuple(WQP_FIRST_WORD_COLUMNS.values())
KEYS = ("stn_id", "date", "valid_from")


def delivered_sums(lines: DataFrame) -> DataFrame:
    """Lines, and sum and count of each reading, per site, sampling date and delivery day."""
    rows = wqp.typed(wqp.selected(lines))
    word = first_word(F.col("characteristic_name"))
    sums = []
    for name, column in WQP_FIRST_WORD_COLUMNS.items():
        value = F.when(word == name, F.col("value"))
        sums += [F.sum(value).alias(f"sum_{column}"), F.count(value).alias(f"count_{column}")]
    keys = [F.col(wqp.SITE).alias("stn_id"), "date", F.to_date("received_at").alias("valid_from")]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), *sums)


def daily_versions(sums: DataFrame) -> DataFrame:
    """Every version of each site-day: the means of all lines received by the end of its delivery day.

    The current version has no ``valid_to``. Days without a valid date count as
    one day of their site. A window holds one row per delivery day of a site-day.
    """
    names = [c for c in sums.columns if c not in KEYS]
    days = sums.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in names])
    order = Window.partitionBy("stn_id", "date").orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    return days.select(
        *KEYS,
        F.lead("valid_from").over(order).alias("valid_to"),
        *[F.try_divide(total(f"sum_{c}"), total(f"count_{c}")).alias(c) for c in READINGS],
        total("lines").alias("lines"),
    )


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """All versions from what the batches have added so far."""
    sums = read_batches(spark, table)
    return daily_versions(delivered_sums(spark.createDataFrame([], RESULT_SCHEMA)) if sums is None else sums.drop("batch"))


def ingest(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take every result file available in ``landing`` into ``table`` and return all versions."""
    stream = parquet_stream(spark, landing, RESULT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, lambda lines, batch: write_batch(delivered_sums(lines), table, batch), checkpoint)
    return read_versions(spark, table)


def wqp_daily_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed portal results and return every version of the site-day means."""
    work = fresh_path(spark, "wqp_daily_versions")
    return ingest(spark, table_pattern(root, "wqp_results"), f"{work}/table", f"{work}/checkpoint")


# Reference SQL (DuckDB) of the job above, over the landed tables as views.
WQP_DAILY_VERSIONS_SQL = f"""
WITH l AS (
    SELECT monitoring_location_identifier AS stn_id, date, CAST(received_at AS DATE) AS day, value, {first_word_sql("characteristic_name")} AS word
    FROM ({wqp._TYPED}) WHERE {wqp._WANTED} AND {wqp._UNIT_OK}),
v AS (SELECT DISTINCT stn_id, date, day FROM l)
SELECT v.stn_id, v.date, v.day AS valid_from, lead(v.day) OVER (PARTITION BY v.stn_id, v.date ORDER BY v.day) AS valid_to,
       {", ".join(f"avg(l.value) FILTER (WHERE l.word = '{w}') AS {c}" for w, c in WQP_FIRST_WORD_COLUMNS.items())}, count(*) AS lines
FROM v JOIN l ON l.stn_id IS NOT DISTINCT FROM v.stn_id AND l.date IS NOT DISTINCT FROM v.date AND l.day <= v.day
GROUP BY v.stn_id, v.date, v.day
"""
