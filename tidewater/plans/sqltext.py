"""SQL text snippets shared by the reference SQL of the jobs.

The reference SQL restates what a job returns in plain SQL (DuckDB dialect)
over the landed tables registered as views under their table names; the
test suite runs it and compares it with the Spark job.
"""


def num(text: str) -> str:
    """Trimmed text read as a plain decimal number, else null."""
    return (
        f"(CASE WHEN regexp_full_match(trim({text}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({text}) AS DOUBLE) END)"
    )


def mdy(text: str) -> str:
    """Month/day/year text to a date, padded or not; null when invalid."""
    return f"TRY_CAST(try_strptime({text}, '%m/%d/%Y') AS DATE)"


def ymd(text: str) -> str:
    """ISO year-month-day text to a date; null when invalid."""
    return f"TRY_CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"


def clock(text: str, with_seconds: bool = True) -> str:
    """Seconds since midnight of 'H:mm:ss' (or the 'H:mm' prefix) text; null when invalid."""
    pattern = "^([0-9]{1,2}):([0-9]{2}):([0-9]{2})" if with_seconds else "^([0-9]{1,2}):([0-9]{2})"
    h = f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({text}, '{pattern}', 2) AS INTEGER)"
    s = f"TRY_CAST(regexp_extract({text}, '{pattern}', 3) AS INTEGER)" if with_seconds else "0"
    return f"(CASE WHEN regexp_matches({text}, '{pattern}') AND {h} < 24 AND {m} < 60 AND {s} < 60 THEN {h} * 3600 + {m} * 60 + {s} END)"


def stamp(date: str, seconds: str) -> str:
    """Timestamp from a date and seconds since midnight; null if either is."""
    return f"(CAST({date} AS TIMESTAMP) + to_seconds(CAST({seconds} AS BIGINT)))"


def first_word(text: str) -> str:
    return f"regexp_replace({text}, '([A-Za-z]+).*', '\\1', 's')"


def quoted(values) -> str:
    """A SQL list of string literals."""
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def obs_select(**columns: str) -> str:
    """The 13 observation columns, null where not given, with their types."""
    types = {
        "stn_id": "VARCHAR", "location": "VARCHAR", "town": "VARCHAR", "TEMP": "DOUBLE", "DO": "DOUBLE",
        "PH": "DOUBLE", "SAL": "DOUBLE", "depth": "DOUBLE", "lat": "DOUBLE", "long": "DOUBLE",
        "coalition": "VARCHAR", "date": "DATE", "timestamp": "TIMESTAMP",
    }
    return ", ".join(f'CAST({columns.get(c, "NULL")} AS {t}) AS "{c}"' for c, t in types.items())
