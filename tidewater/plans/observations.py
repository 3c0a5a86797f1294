"""Projection of a curated source onto the shared observation schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.codes import COALITION_ORDER
from tidewater.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, ORDER_COLUMN


def order_key(coalition: str, file: Column, line: Column) -> Column:
    """Order key of a curated row: source rank, raw position, station-list position."""
    return F.struct(
        F.lit(COALITION_ORDER.index(coalition) if coalition in COALITION_ORDER else len(COALITION_ORDER)).alias("source"),
        file.cast("string").alias("file"),
        line.cast("bigint").alias("line"),
        F.col("_dim_file").cast("string").alias("dim_file"),
        F.col("_dim_line").cast("bigint").alias("dim_line"),
    )


def project_observations(
    df: DataFrame, columns: dict[str, Column], coalition: str, order: Column | None = None
) -> DataFrame:
    """Select the 13 observation columns (missing ones null) with their declared types.

    ``order`` is kept as the ``_ord`` column when given.
    """
    exprs = []
    for field in OBSERVATION_SCHEMA.fields:
        if field.name == "coalition":
            value = F.lit(coalition)
        else:
            value = columns.get(field.name, F.lit(None))
        exprs.append(value.cast(field.dataType).alias(field.name))
    if order is not None:
        exprs.append(order.alias(ORDER_COLUMN))
    return df.select(*exprs)


def drop_order(df: DataFrame) -> DataFrame:
    """The observation columns alone."""
    return df.select(*OBSERVATION_COLUMNS)
