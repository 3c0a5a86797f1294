"""Screening rules that keep or drop readings.

All rules are null-safe in the way the curation needs: a missing code or
qualifier means "not flagged" and passes, where a plain SQL ``NOT IN`` would
evaluate to null and drop the row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_of(value: Column, codes: Iterable) -> Column:
    """True when ``value`` is one of ``codes``; false (never null) otherwise."""
    return F.coalesce(value.isin(list(codes)), F.lit(False))


def none_flagged(columns: Iterable[Column], codes: Iterable) -> Column:
    """True when none of the columns holds a rejecting code; nulls pass."""
    codes = list(codes)
    return ~reduce(lambda a, b: a | b, [is_one_of(c, codes) for c in columns])


def accepted_unit(unit: Column, rejected: Iterable[str]) -> Column:
    """A unit passes when it is present and not exactly one of the rejected spellings."""
    return unit.isNotNull() & ~unit.isin(list(rejected))


def has_text(value: Column) -> Column:
    """Present and not the empty string."""
    return value.isNotNull() & (value != F.lit(""))


def first_problem(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or null when all pass.

    ``checks`` pairs a problem name with a condition that is true when the row
    has that problem.
    """
    expr = None
    for name, failed in reversed(checks):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(
            expr if expr is not None else F.lit(None).cast("string")
        )
    return expr


def code_dictionary(spark, entries, code_type: str = "int"):
    """A code dictionary (code, include_exclude) as a small literal table."""
    return spark.createDataFrame(list(entries), f"code {code_type}, include_exclude string")


def drop_excluded(df, column: str, dictionary):
    """Drop rows whose ``column`` is a code the dictionary excludes; null and unlisted codes pass.

    The dictionary is a fixed literal list, so broadcasting it is bounded.
    """
    from pyspark.sql import functions as F

    excluded = dictionary.where(F.col("include_exclude") == "exclude").select(F.col("code").alias("_excluded"))
    return df.join(F.broadcast(excluded), df[column] == F.col("_excluded"), "left_anti")
