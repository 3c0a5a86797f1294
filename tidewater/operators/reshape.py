"""Aggregation and reshaping helpers that stay partial-aggregation friendly.

None of these uses a window over all readings of a station: a station that
holds a third of the data would put a third of the data in one task. First-
row and first-non-null rules are aggregates (``min_by`` on an order key),
which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000


def dealt_by(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """``rows``, about ``count`` of them, with all rows of a group in one task and about as many in each task.

    A task's memory for groups then doesn't grow with the files that rows come
    from. For keys with many small groups only, as a group is never split.
    """
    return rows.repartition(max(1, -(-count // ROWS_PER_TASK)), *keys)


def first_present(value: Column, order: Column) -> Column:
    """Aggregate: the first non-null ``value`` in ``order``; null if there is none."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the first row per key in ``order`` with all its columns (distinct .keep_all)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def min_max_strict(value: Column) -> tuple[Column, Column]:
    """Aggregates: least and greatest value, both null when any value is null."""
    complete = F.count(value) == F.count(F.lit(1))
    return F.when(complete, F.min(value)), F.when(complete, F.max(value))


def ordered_join(value: Column, order: Column, sep: str = ", ") -> Column:
    """Aggregate: values joined by ``sep`` in ``order`` (a group-concat)."""
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("o"), value.alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)
