"""Helpers shared by the corpus operators: intermediate tables and dense numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_path

ROWS_PER_BUCKET = 50_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    What follows is computed from the written rows, so a lost executor costs
    no recomputation and costly steps run once.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def numbered(df: DataFrame, name: str, order: list[str], within: str | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... over all rows, or over the rows of each value of ``within``.

    Rows are dealt to buckets by a hash of ``order``, so no task sorts more
    than its buckets, however many rows share one value. The numbers follow
    the buckets and, in a bucket, ``order``. ``df`` must be a stored table: it is read twice.
    """
    spread = max(1, -(-df.count() // ROWS_PER_BUCKET))
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(spread)))
    key = F.col(within) if within else F.lit(0)
    rows = rows.withColumn("_within", key)
    counts = rows.groupBy("_within", "_bucket").count()
    before = Window.partitionBy("_within").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_within", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_within", "_bucket").orderBy(*order))
    return rows.join(starts, ["_within", "_bucket"]).withColumn(name, F.col("_start") + place - 1).drop("_within", "_bucket", "_start")


def uniform(*keys: str | Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the keys and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
