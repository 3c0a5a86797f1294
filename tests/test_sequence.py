"""Numbering and filling in an order, against plain loops."""

import random
from tidewater.plans import wqp


def plain(rows):
    """Rows (k, station, day, a, b) in order with their numbers, and gaps filled from the group."""
    rows = sorted(rows)
    seen, groups, out = {}, {}, []
    for row in rows:
        groups.setdefault(row[1:3], []).append(row)
    for n, (k, station, day, *values) in enumerate(rows, 1):
        seen[station] = seen.get(station, 0) + 1
        group = groups[station, day]
        for i, value in enumerate(values):
            later = [r[3 + i] for r in group if r[0] >= k and r[3 + i] is not None]
            before = [r[3 + i] for r in group if r[0] < k and r[3 + i] is not None]
            values[i] = later[0] if later else before[-1] if before else value
        out.append((n, seen[station], k, station, day, *values))
    return out


def test_repeated_lines_keep_one_number_each(spark):
    line = ("WQP_a.csv", 2, "S", "2020-01-01", "Oxygen", "00300", "7")
    columns = "file_name string, line_no int, monitoring_location_identifier string, activity_start_date string, characteristic_name string, usgs_pcode string, result_measure_value string"
    results = spark.createDataFrame([line, line, (*line[:3], "2020-01-01", "pH", "00400", "8"), ("WQP_a.csv", 9, "S", None, "pH", "00400", None)], columns)
    sites = spark.createDataFrame([("S", "US:44"), ("S", "US:44"), ("T", "US:99")], "monitoring_location_identifier string, state_code string")
    got = [tuple(r) for r in wqp.filled_lines(results, sites, part_rows=1).orderBy("row").collect()]
    assert [r[:3] for r in got] == [(1, 1, "S"), (2, 2, "S"), (3, 3, "S"), (4, 4, "S")]
    assert {r[4:] for r in got[:3]} == {(None, "7", "8")}
    assert got[3][3:] == (None, None, None, None)
