"""Landed tables: one Parquet file or folder per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COLUMN = "_file"
LINE_COLUMN = "_line"


def landed(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """Read table ``name`` below ``root``.

    With ``ordered`` the row's position in the table is added as ``_file`` and
    ``_line`` (the Parquet file path and the row index within it), which is
    what first-row rules order by. Spark computes them only when referenced.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if ordered:
        df = df.withColumns(
            {
                FILE_COLUMN: F.col("_metadata.file_path"),
                LINE_COLUMN: F.col("_metadata.row_index"),
            }
        )
    return df
