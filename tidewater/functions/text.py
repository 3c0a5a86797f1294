"""Text expressions: name cleaning, code extraction and popup pasting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_word(text: Column) -> Column:
    """Cut a name right after its first run of ASCII letters.

    'Dissolved oxygen (DO)' gives 'Dissolved'; text before the run is kept and
    a name without letters is returned whole.
    """
    return F.regexp_replace(text, r"(?s)([A-Za-z]+).*", "$1")


def code_suffix(text: Column) -> Column:
    """Text after the last ' - ' ('Nitrate - N - 00618' gives '00618')."""
    return F.regexp_replace(text, r"(?s).* - ", "")


def name_prefix(text: Column) -> Column:
    """Text before the first ' -' ('Dissolved Oxygen - mg/l' gives 'Dissolved Oxygen')."""
    return F.regexp_replace(text, r"(?s) -.*", "")


def before_comma(text: Column) -> Column:
    """Text before the first comma ('Temperature, water' gives 'Temperature')."""
    return F.substring_index(text, ",", 1)


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove every occurrence of ``prefix`` ('US:44' gives '44')."""
    return F.replace(text, F.lit(prefix), F.lit(""))


def paste(*parts: Column, sep: str = " ") -> Column:
    """Join values with ``sep``; a null value prints as 'NA'."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("NA")) for p in parts])


def blank_to_null(df, columns=None):
    """Null out empty strings in every string column (or the given ones)."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in names})
