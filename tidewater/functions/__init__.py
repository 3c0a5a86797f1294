"""Column expressions used across the curation jobs (all JVM-side built-ins)."""

from tidewater.functions.numbers import format_number, round_half_away, to_number
from tidewater.functions.text import (
    before_comma,
    blank_to_null,
    code_suffix,
    first_word,
    name_prefix,
    paste,
    strip_prefix,
)
from tidewater.functions.times import (
    clock_seconds,
    combine_date_time,
    format_clock,
    midnight,
    parse_mdy,
    parse_ymd,
)

__all__ = [
    "before_comma",
    "blank_to_null",
    "clock_seconds",
    "code_suffix",
    "combine_date_time",
    "first_word",
    "format_clock",
    "format_number",
    "midnight",
    "name_prefix",
    "parse_mdy",
    "parse_ymd",
    "paste",
    "round_half_away",
    "strip_prefix",
    "to_number",
]
