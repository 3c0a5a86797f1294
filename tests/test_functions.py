import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import (
    before_comma,
    clock_seconds,
    code_suffix,
    combine_date_time,
    first_word,
    format_number,
    name_prefix,
    parse_mdy,
    parse_ymd,
    paste,
    round_half_away,
    strip_prefix,
    to_number,
)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_to_number_rejects_non_numbers(spark):
    cases = {" 1.5": 1.5, "-2": -2.0, "<0.1": None, "ND": None, "": None, None: None, "1d": None, "NaN": None, "1e3": 1000.0}
    for text, want in cases.items():
        assert one(spark, to_number(F.col("s")), text) == want, text


def test_dates_padded_and_unpadded(spark):
    assert one(spark, parse_mdy(F.col("s")), "7/4/2019") == dt.date(2019, 7, 4)
    assert one(spark, parse_mdy(F.col("s")), "07/04/2019") == dt.date(2019, 7, 4)
    assert one(spark, parse_mdy(F.col("s")), "13/4/2019") is None
    assert one(spark, parse_ymd(F.col("s")), "1990-13-17") is None
    assert one(spark, parse_ymd(F.col("s")), "1990-01-07") == dt.date(1990, 1, 7)


def test_clock_minutes_ignore_seconds(spark):
    df = spark.createDataFrame([("7/4/2019", "9:05:33")], "d string, t string")
    ts = df.select(combine_date_time(parse_mdy(F.col("d")), clock_seconds(F.col("t"), with_seconds=False)).alias("r")).first()["r"]
    assert ts == dt.datetime(2019, 7, 4, 9, 5, 0)
    assert one(spark, clock_seconds(F.col("s")), "25:00:00") is None
    assert one(spark, clock_seconds(F.col("s")), "") is None


def test_name_cleaning(spark):
    assert one(spark, first_word(F.col("s")), "Dissolved oxygen (DO)") == "Dissolved"
    assert one(spark, first_word(F.col("s")), "  pH ") == "  pH"
    assert one(spark, first_word(F.col("s")), "123") == "123"
    assert one(spark, code_suffix(F.col("s")), "Nitrate - N - 00618") == "00618"
    assert one(spark, code_suffix(F.col("s")), "Temperature") == "Temperature"
    assert one(spark, name_prefix(F.col("s")), "Dissolved Oxygen - mg/l - probe") == "Dissolved Oxygen"
    assert one(spark, before_comma(F.col("s")), "Temperature, water") == "Temperature"
    assert one(spark, strip_prefix(F.col("s"), "US:"), "US:44") == "44"


def test_round_ties_away_and_format(spark):
    assert one(spark, round_half_away(F.col("x")), 2.675, "x double") == 2.68
    assert one(spark, round_half_away(F.col("x")), -2.675, "x double") == -2.68
    assert one(spark, format_number(F.col("x")), 21.0, "x double") == "21"
    assert one(spark, format_number(F.col("x")), 22.5, "x double") == "22.5"
    assert one(spark, paste(F.lit("a"), F.col("s")), None) == "a NA"


def test_numbers_print_without_exponent(spark):
    from tidewater.functions import format_number

    rows = spark.createDataFrame([(0.00052,), (12345678.9,), (21.0,), (-1.5,), (None,), (1e-7,)], "x double")
    assert [r[0] for r in rows.select(format_number(F.col("x"))).collect()] == ["0.00052", "12345678.9", "21", "-1.5", None, "0.0000001"]
