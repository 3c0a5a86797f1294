"""Dimension joins with the semantics of an R-style left join.

Null keys match each other, a key listed twice in the dimension fans out,
and unmatched facts survive with null metadata. The join carries the
listing's own position so first-row rules can tell fan-out rows apart.

Spark decides the physical join: a station list below
``spark.sql.autoBroadcastJoinThreshold`` (checked on its real size by AQE at
run time) is broadcast, a larger one falls back to a sort-merge join, and AQE
splits a skewed fact partition when one station dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_dimension(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict[str, str],
    dim_order: tuple[str, str] | None = None,
) -> DataFrame:
    """Left-join ``dim`` onto ``facts`` and add ``columns`` (output name -> dim column).

    With ``dim_order`` (file and line columns of ``dim``) the listing's position
    is kept as ``_dim_file`` / ``_dim_line``.
    """
    picked = [F.col(dim_key).alias("_dim_key")]
    picked += [F.col(src).alias(f"_dim_{out}") for out, src in columns.items()]
    if dim_order:
        picked += [F.col(dim_order[0]).alias("_dim_file"), F.col(dim_order[1]).alias("_dim_line")]
    d = dim.select(*picked)
    joined = facts.join(d, facts[fact_key].eqNullSafe(d["_dim_key"]), "left").drop("_dim_key")
    return joined.withColumnsRenamed({f"_dim_{out}": out for out in columns})


def rows_with_keys(rows: DataFrame, keys: DataFrame, row_key: str, key: str) -> DataFrame:
    """Rows whose key occurs in ``keys`` (a semi-join; each row at most once)."""
    k = keys.select(F.col(key).alias("_semi_key"))
    return rows.join(k, rows[row_key] == k["_semi_key"], "left_semi")
