"""Attribution, screening and signal studies on small tables made up for the tests."""

from datetime import date, datetime, timedelta
from statistics import mean, stdev

import pytest

from tickerflow.operators import research

MONDAY = date(2024, 1, 1)


def week(number):
    return MONDAY + timedelta(weeks=number)


def test_attribution_weighs_by_the_capitalization_known_at_the_time(spark):
    returns = spark.createDataFrame([("A", week(1), 0.1), ("B", week(1), -0.2), ("C", week(1), 0.3), ("A", week(2), 0.5),
                                     ("D", week(2), 1.0), ("A", week(0), 9.0)], "symbol string, week_start date, ret double")
    companies = [(" a ", datetime(2024, 1, 3), "USD", "T", 300), ("A", datetime(2024, 1, 8), "USD", "T", 100),
                 ("A", datetime(2024, 1, 8, 0, 0, 1), "USD", "T", 900), ("A", datetime(2024, 1, 9), "USD", None, 0),
                 ("B", datetime(2023, 1, 1), "USD", None, 300), ("C", datetime(2023, 1, 1), "EUR", "T", 5),
                 ("D", datetime(2023, 1, 1), None, "T", 5)]
    profiles = spark.createDataFrame([(s, at, c, sec, cap, "f", i) for i, (s, at, c, sec, cap) in enumerate(companies)],
                                     "symbol string, landed_at timestamp_ntz, currency string, sector string, "
                                     "market_capitalization bigint, file_key string, record_no int")
    rows = {tuple(row)[:3]: tuple(row)[3:] for row in research.market_return_attribution(returns, profiles).collect()}
    assert set(rows) == {("USD", "T", week(1)), ("USD", None, week(1)), ("EUR", "T", week(1)), ("USD", "T", week(2))}
    assert rows["USD", "T", week(1)] == pytest.approx((1, 0.25, 0.1, 0.025, -0.125))
    assert rows["USD", None, week(1)] == pytest.approx((1, 0.75, -0.2, -0.15, -0.125))
    assert rows["USD", "T", week(2)] == pytest.approx((1, 1.0, 0.5, 0.5, 0.5))


def test_marks_count_from_the_worst_of_the_sector(spark):
    profiles = spark.createDataFrame(
        [("A", "a", "T", "10", "0.5", "1"), ("B", "b", "T", "20.", "None", "1"), ("C", "c", "T", "-3", "1e3", ".5"),
         ("D", "d", "T", "5", "0.1", None), ("E", "e", None, "None", "-", "")],
        "symbol string, name string, sector string, pe_ratio string, dividend_yield string, beta string")
    strength = spark.createDataFrame([("A", week(1), 0.9), ("A", week(2), 0.1), ("B", week(1), 0.2)],
                                     "symbol string, week_start date, r52 double")
    rows = {row["symbol"]: tuple(row)[3:] for row in research.screen_companies(profiles, strength).collect()}
    assert rows == {"A": (0.5, 1.0, 0.0, 0.0, 0.375), "B": (0.0, None, 0.0, 1.0, pytest.approx(1 / 3)),
                    "C": (None, None, 1.0, None, 1.0), "D": (1.0, 0.0, None, None, 0.5), "E": (None,) * 5}


def test_events_are_measured_against_the_market(spark):
    prices = {("A", n): 10.0 + n * n for n in range(6)} | {("B", n): 20.0 - n for n in range(6)} | {("C", 0): 0.0, ("C", 1): 5.0}
    levels = {n: 100.0 + n for n in range(6)}
    adjusted = spark.createDataFrame([(s, week(n), p) for (s, n), p in prices.items()], "symbol string, week_start date, adj_close double")
    index = spark.createDataFrame([(week(n), level) for n, level in levels.items()], "week_start date, level double")
    events = [("A", 0, "up"), ("A", 3, "up"), ("B", 1, "up"), ("B", 5, "up"), ("C", 0, "up"), ("A", 1, "single")]
    signals = spark.createDataFrame([(s, week(n), kind) for s, n, kind in events], "symbol string, week_start date, signal string")
    rows = {tuple(row)[:2]: tuple(row)[2:] for row in research.signal_event_study(signals, adjusted, index).collect()}
    for kind, horizon in {("up", 1), ("up", 4), ("single", 1), ("single", 4)}:
        excess = [round(prices[s, n + horizon] / prices[s, n] - levels[n + horizon] / levels[n], 9) for s, n, k in events
                  if k == kind and (s, n + horizon) in prices and prices[s, n] > 0]
        t_value = mean(excess) / (stdev(excess) / len(excess) ** 0.5) if len(excess) > 1 else None
        found = rows.pop((kind, horizon))
        assert found[:3] == pytest.approx((len(excess), mean(excess), sum(e > 0 for e in excess) / len(excess)))
        assert found[3] == (None if t_value is None else pytest.approx(t_value))
    assert not rows
