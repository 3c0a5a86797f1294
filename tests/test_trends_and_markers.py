"""Station trends, map markers with hand-listed sites, and samples from workbooks, by hand-computed values."""

import datetime as dt
import os

from tests.helpers import write_workbook
from tidewater.plans.buzzards import workbook_samples
from tidewater.plans.trends import station_trends

OBSERVATION = "coalition string, stn_id string, date date, TEMP double, DO double, PH double, SAL double"


def test_trend_ignores_the_season(spark):
    # Januaries at 1, 3 and 5 degrees, Julys always at 20: the January mean is 3, the July mean 20.
    rows = [("ridoh", "A", dt.date(2000 + i, 1, 5), 1.0 + 2 * i, None, None, None) for i in range(3)]
    rows += [("ridoh", "A", dt.date(2000 + i, 7, d), t, None, None, None) for i in range(3) for d, t in ((1, 19.0), (9, 21.0))]
    rows += [("ridoh", "B", dt.date(2001, 3, 3), None, 7.0, None, None), ("ridoh", None, dt.date(2001, 3, 3), 1.0, 1.0, 1.0, 1.0), ("ridoh", "B", None, 1.0, 1.0, 1.0, 1.0)]
    got = {(r.stn_id, r.reading): r for r in station_trends(spark.createDataFrame(rows, OBSERVATION)).collect()}
    assert set(got) == {("A", "TEMP"), ("B", "DO")}
    # years less their mean 1.25: -1.25, -0.75, -0.25, 0.25, 0.75, 1.25; deviations -2, 0, 0, 0, 2, 0
    assert got["A", "TEMP"].slope == round((1.25 * 2 + 0.75 * 2) / (2 * (1.25**2 + 0.75**2 + 0.25**2)), 6)
    assert (got["A", "TEMP"].months, got["A", "TEMP"].first_month, got["A", "TEMP"].last_month) == (6, dt.date(2000, 1, 1), dt.date(2002, 7, 1))
    assert got["B", "DO"].months == 1 and got["B", "DO"].slope is None


def test_samples_from_workbooks(spark, scratch):
    # Made-up samples: columns in another order, a blank row, text in a number column, a time with its date.
    header = ["TIME", "STN_ID", "SAMP_DATE", "TEMP_C", "TEMP_QC"]
    lines = [[0.378472222222222, "WLW1 ", 43650.0, 20.5, 1.0], [], [43650.5, "GLN2", 43650.0, "n/a", None]]
    write_workbook(os.path.join(scratch, "book.xlsx"), header, lines[0], lines[1:])
    files = spark.read.format("binaryFile").load(scratch)
    got = sorted(workbook_samples(files).select("stn_id", "samp_date", "time", "temp_c", "temp_qc", "ph", "row").collect())
    assert [tuple(r) for r in got] == [("GLN2", dt.date(2019, 7, 4), "12:00", None, None, None, 4), ("WLW1", dt.date(2019, 7, 4), "09:05", 20.5, 1, None, 2)]
