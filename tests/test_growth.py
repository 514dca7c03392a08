"""Steps whose cost must grow no faster than their input; all rows are made up for the tests."""

import re

from tickerflow.operators.bars import split_adjusted_prices
from tickerflow.operators.batches import next_loads
from tickerflow.operators.star import replay_fact

LINES = "file_key string, line_no int, line string, landed_at timestamp_ntz"


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_later_splits_are_counted_in_one_pass(spark):
    clean = spark.createDataFrame([("A", week, 12.0, 12.0, 12.0, 12.0, 6) for week in ("2024-01-01", "2024-01-08", "2024-01-15")],
                                  "symbol string, week_start string, open double, high double, low double, close double, volume bigint")
    splits = spark.createDataFrame([("A", "2024-01-08", 2.0), ("A", "2024-01-15", 3.0)], "symbol string, week_start string, ratio double")
    adjusted = split_adjusted_prices(clean, splits)
    assert "unboundedfollowing" not in plan(adjusted)
    assert [r["adj_close"] for r in adjusted.orderBy("week_start").collect()] == [2.0, 4.0, 12.0]


def test_next_loads_are_found_in_one_pass(spark):
    stamps = spark.sql("select timestamp_ntz'2024-01-01 10:00:00' _ts")
    loads = spark.sql("select timestamp_ntz'2024-01-02 10:00:00' load_at")
    assert "unboundedfollowing" not in plan(next_loads(stamps, loads, "batch_at"))


def test_fact_replay_deals_the_bars_once(spark):
    at = "timestamp_ntz'2024-01-06 00:00:00' + make_dt_interval(id)"
    bars = spark.range(2).selectExpr("'A' symbol", "timestamp_ntz'2024-01-05 00:00:00' date", "double(id) open", "1d high", "1d low",
                                     "1d close", "1L stock_volume", f"{at} batch_at")
    companies = spark.sql("select 7L company_id, 'A' symbol, timestamp_ntz'2024-01-06 00:00:00' first_batch_at union all "
                          "select 8L, 'A', timestamp_ntz'2024-01-06 00:00:00'")
    dates = spark.sql("select 5L date_id, timestamp_ntz'2024-01-05 00:00:00' date, 2024L year")
    fact = replay_fact(bars, companies, dates)
    assert "leftsemi" not in plan(fact)
    assert sorted((r["company_id"], r["date_id"], r["open"]) for r in fact.collect()) == [(7, 5, 0.0), (8, 5, 0.0)]
