"""Column helpers on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from quoteworks.functions import currency_label, parse_time_text, pct_change, time_text, to_number


def test_to_number_reads_decimal_text_only(spark):
    raw = ["1.5000", " 2.25 ", "N/A", "", "NaN", "Infinity", "1.5d", "2024-05-06", "1e400", None, "-3e2"]
    rows = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in rows.select(to_number(F.col("raw"))).collect()]
    assert got == [1.5, 2.25, None, None, None, None, None, None, None, None, -300.0]


def test_to_number_with_percent(spark):
    rows = spark.createDataFrame([("0.8241%",), ("5%%",)], "raw string")
    got = [r[0] for r in rows.select(to_number(F.col("raw"), allow_percent=True)).collect()]
    assert got == [0.8241, None]


def test_pct_change_guards_zero_and_null(spark):
    rows = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (None, 1.0), (30.0, 40.0)], "c double, p double")
    got = [r[0] for r in rows.select(pct_change(F.col("c"), F.col("p"))).collect()]
    assert got == [10.0, None, None, -25.0]


def test_time_text_truncates_and_parses_back(spark):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 999000)
    rows = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    text, parsed = rows.select(time_text(F.col("ts")), parse_time_text(time_text(F.col("ts")))).first()
    assert text == "2024-01-02 03:04:05"
    assert parsed == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_parse_time_text_rejects_other_forms(spark):
    rows = spark.createDataFrame([("2024-05-06",), ("2024-02-30 00:00:00",), ("x",), (None,)], "t string")
    assert [r[0] for r in rows.select(parse_time_text(F.col("t"))).collect()] == [None, None, None, None]


def test_currency_label_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame([(1234.5,), (0.081234,), (2.675,), (-1.5,), (None,)], "p double")
    got = [r[0] for r in rows.select(currency_label(F.col("p"))).collect()]
    assert got == ["$1234.50", "$0.08", "$2.68", "$-1.50", None]
