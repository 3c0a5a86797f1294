"""File round trips: delimited exports, extra-site lists and workbooks."""

import datetime as dt
import os
import threading

from pyspark.sql import functions as F

from tidewater.schemas import OBSERVATION_SCHEMA


def observation_rows():
    return [
        ("A", "Bay, inner", "Town", 21.0, 7.25, None, 30.0, None, 41.5, -71.25, "WQP", dt.date(2019, 7, 4), dt.datetime(2019, 7, 4, 9, 5)),
        ("S ", "tab\there", None, None, None, 8.1, None, 2.0, None, None, "eyesonthebay", None, None),
        ("Q", 'say "hi"\nnext', "T", 0.1, 1e-05, 7.0, 0.0, None, 1.0, 2.0, "ridoh", dt.date(2020, 1, 2), None),
    ]


def written_lines(path):
    return [line for f in sorted(os.listdir(path)) if f.startswith("part") for line in open(os.path.join(path, f))]


def test_refresh_switches_readers_to_a_complete_version(spark, scratch):
    from tidewater.plans.combined import publish_observations, read_observations
    from tidewater.schemas import ORDER_COLUMN

    order = f"{ORDER_COLUMN} struct<source: int, file: string, line: bigint, dim_file: string, dim_line: bigint>"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA.fields) + ", " + order

    def made(*rows):
        some = [(s, *[None] * 9, c, None if y is None else dt.date(y, 1, 1), None, (0, "f", 1, None, None)) for s, c, y in rows]
        return spark.createDataFrame(some, schema)

    stations = lambda df: sorted((r.coalition, r.stn_id) for r in df.collect())
    table = os.path.join(scratch, "table")
    publish_observations(made(("a", "WQP", 2001), ("b", "WQP", None), ("c", "ridoh", 2001), ("d", "buzzards", 2002)), table)
    old = read_observations(spark, table)
    first = [("WQP", "a"), ("WQP", "b"), ("buzzards", "d"), ("ridoh", "c")]
    assert stations(old) == first
    broken = made(("x", "WQP", 2001)).withColumn("stn_id", F.raise_error(F.lit("made-up failure")))
    try:
        publish_observations(broken, table)
    except Exception as error:
        assert "made-up failure" in str(error)
    assert stations(read_observations(spark, table)) == first
    publish_observations(made(("e", "WQP", 2003)), table, ["WQP", "ridoh"])  # one has fewer years now, one nothing at all
    assert stations(read_observations(spark, table)) == [("WQP", "e"), ("buzzards", "d")]
    assert stations(old) == first  # who began to read before still has the old table
    publish_observations(made(), table, ["WQP", "buzzards"])
    assert stations(read_observations(spark, table)) == []
