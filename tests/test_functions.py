"""Column functions on edge inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerflow.functions import casts, dates, text


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_long_truncating(spark):
    values = ["12.7", "-12.7", ".5", "+3", "None", "-", "", "1e3", "1,000", "9223372036854775808", "42", None]
    assert _one(spark, casts.to_long_truncating, values) == [12, -12, 0, 3, None, None, None, None, None, None, 42, None]


def test_bigint_and_double_strict(spark):
    assert _one(spark, casts.to_bigint_strict, ["12", "-3", "1.0", "None", "", "99999999999999999999"]) == \
        [12, -3, None, None, None, None]
    assert _one(spark, casts.to_double_strict, ["1.5", "-.25", "1e3", "None", "abc", ""]) == \
        [1.5, -0.25, 1000.0, None, None, None]


def test_stage_dates(spark):
    got = _one(spark, dates.parse_stage_date, ["2024-01-05", "2024-01-05 00:00:00", "2025-02-30", "2024-1-5",
                                               "2024-01-05 12:00:00", "x"])
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), None, None, None, None]


@pytest.mark.parametrize("day,monday,dow", [(dt.date(2024, 1, 7), dt.date(2024, 1, 1), 0),
                                            (dt.date(2024, 1, 8), dt.date(2024, 1, 8), 1),
                                            (dt.date(2024, 1, 13), dt.date(2024, 1, 8), 6)])
def test_week_and_weekday(spark, day, monday, dow):
    df = spark.createDataFrame([(day,)], "d date")
    r = df.select(dates.week_start(F.col("d")).alias("w"), dates.day_of_week_sunday0(F.col("d")).alias("k")).first()
    assert (r["w"], r["k"]) == (monday, dow)


def test_unquote_and_null_tokens(spark):
    df = spark.createDataFrame([(x,) for x in ['"a""b"', '""', "NULL", '"NULL"', "", "x"]], "v string")
    value, enclosed = casts.unquote_field(F.col("v"))
    rows = df.select(value.alias("v"), casts.is_null_token(F.col("v"), enclosed).alias("n")).collect()
    assert [(r["v"], r["n"]) for r in rows] == [('a"b', False), ("", False), ("NULL", True), ("NULL", False),
                                                ("", True), ("x", False)]


def test_symbols(spark):
    assert _one(spark, text.normalize_symbol, ["  qvtx ", "", "   ", None, "AbC"]) == ["QVTX", None, None, None, "ABC"]
    assert _one(spark, text.normalize_watch_symbol, [" $qvtx", "$$A", "$", "b "]) == ["QVTX", "$A", None, "B"]


def test_numbers_with_type_suffixes_are_no_numbers(spark):
    assert _one(spark, casts.to_double_strict, ["1.5d", "2f", "0x1p3", "1.5", "-.5", "1e3"]) == [
        None, None, None, 1.5, -0.5, 1000.0]
