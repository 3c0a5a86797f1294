"""Portal result files into a typed result table keyed by ``result_id``.

A result can be delivered more than once: in a later file, in a resend file,
or as a line loaded twice. The table keeps each result's earliest delivery
(least ``received_at``, then ``file_name``, ``line_no``); late rows, sampled
long before they arrive, are kept like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import clock_seconds, combine_date_time, parse_ymd, to_number
from tidewater.plans import wqp
from tidewater.session import fresh_path
from tidewater.streaming.merge import parquet_stream, read_batches, run_available, table_pattern, write_batch

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("monitoring_location_identifier", T.StringType()),
        T.StructField("activity_start_date", T.StringType()),
        T.StructField("activity_start_time", T.StringType()),
        T.StructField("characteristic_name", T.StringType()),
        T.StructField("usgs_pcode", T.StringType()),
        T.StructField("result_measure_value", T.StringType()),
        T.StructField("result_measure_unit_code", T.StringType()),
        T.StructField("result_comment_text", T.StringType()),
    ]
)
OUTPUT_COLUMNS = (
    "result_id", "stn_id", "characteristic_name", "date", "timestamp", "value", "value_text", "unit",
    "file_name", "received_at",
)
# Raw fields kept beside the typed ones so the curation can be refreshed from the table.
RAW_COLUMNS = ("line_no", "activity_start_date", "activity_start_time")
DELIVERY_ORDER = ("received_at", "file_name", "line_no")


def typed_deliveries(lines: DataFrame) -> DataFrame:
    """Result lines in the table's typed layout."""
    date = parse_ymd(F.col("activity_start_date"))
    return lines.select(
        "result_id",
        F.col("monitoring_location_identifier").alias("stn_id"),
        "characteristic_name",
        date.alias("date"),
        combine_date_time(date, clock_seconds(F.col("activity_start_time"))).alias("timestamp"),
        to_number(F.col("result_measure_value")).alias("value"),
        F.col("result_measure_value").alias("value_text"),
        F.col("result_measure_unit_code").alias("unit"),
        "file_name",
        "received_at",
        *RAW_COLUMNS,
    )


def earliest_per_result(rows: DataFrame) -> DataFrame:
    """One row per ``result_id``: the earliest delivery."""
    others = [c for c in rows.columns if c != "result_id"]
    best = F.min_by(F.struct(*others), F.struct(*DELIVERY_ORDER))
    return rows.groupBy("result_id").agg(best.alias("_b")).select("result_id", *[F.col(f"_b.{c}").alias(c) for c in others])


def merge_batch(lines: DataFrame, batch_id: int, table: str) -> None:
    """Add one micro-batch of result lines: the earliest delivery of each of its results.

    Readers settle which delivery is the earliest of all, so a batch costs no
    look at the table; :func:`compact` keeps the table small.
    """
    write_batch(earliest_per_result(typed_deliveries(lines)), table, batch_id)


def read_results(spark: SparkSession, table: str, raw: bool = False) -> DataFrame:
    """The current result table: one row per result from its earliest delivery."""
    rows = read_batches(spark, table)
    rows = typed_deliveries(spark.createDataFrame([], RESULT_SCHEMA)) if rows is None else rows.drop("batch")
    best = earliest_per_result(rows)
    return best if raw else best.select(*OUTPUT_COLUMNS)


def ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
           file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take every result file available in ``landing`` into ``table`` and return the current table."""
    stream = parquet_stream(spark, landing, RESULT_SCHEMA, file_pattern, max_files_per_trigger)
    run_available(stream, lambda df, batch_id: merge_batch(df, batch_id, table), checkpoint)
    return read_results(spark, table)


def refreshed_curation(spark: SparkSession, table: str, sites: DataFrame) -> DataFrame:
    """The portal curation recomputed from the deduplicated result table (with ``_ord``)."""
    results = read_results(spark, table, raw=True).select(
        "file_name",
        "line_no",
        F.col("stn_id").alias("monitoring_location_identifier"),
        "activity_start_date",
        "activity_start_time",
        "characteristic_name",
        F.col("value_text").alias("result_measure_value"),
        F.col("unit").alias("result_measure_unit_code"),
    )
    return wqp.curate_wqp(results, sites)


def wqp_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed portal results below ``root`` into a fresh result table."""
    work = fresh_path(spark, "wqp_stream_ingest")
    return ingest(spark, table_pattern(root, "wqp_results"), f"{work}/table", f"{work}/checkpoint")


def compact(spark: SparkSession, table: str, new_table: str) -> None:
    """Write the reduced result table (one row per result) as the first batch of ``new_table``.

    Later merges can go on into ``new_table`` with the same checkpoint; the old
    table is left for its owner to retire.
    """
    write_batch(read_results(spark, table, raw=True), new_table, 0)
