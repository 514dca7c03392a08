"""Zero prices, and landing rows that arrive after their batch was retired; all rows are made up for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tickerflow.operators import bars
from tickerflow.plans.landing_store import LandingStore
from tickerflow.session import scratch_path


def test_zero_prices_do_not_fail(spark):
    days = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 15)]
    rows = spark.createDataFrame([("A", d, p, p, p) for d, p in zip(days, (0.0, 4.0, 1.0))],
                                 "symbol string, week_start date, close double, high double, low double")
    ranges = bars.rolling_52_week_range(rows).orderBy("week_start").collect()
    assert [r["pct_below_high"] for r in ranges] == [None, 0.0, 0.75]
    fall = bars.max_drawdown(rows.withColumn("adj_close", F.col("close"))).first()
    assert (fall["max_drawdown"], fall["peak_week"], fall["trough_week"]) == (0.75, days[1], days[2])


def test_index_stays_at_zero_after_a_total_loss(spark):
    rows = spark.createDataFrame([("A", date(2024, 1, 1), 0.5), ("A", date(2024, 1, 8), -1.0), ("A", date(2024, 1, 15), 0.5)],
                                 "symbol string, week_start date, ret double")
    assert [round(r["level"], 9) for r in bars.equal_weight_index(rows).orderBy("week_start").collect()] == [150, 0, 0]


def test_rows_landed_after_retirement_stay_live(spark):
    store, batch = LandingStore(spark, scratch_path(spark, "late")), datetime(2024, 1, 5)
    rows = spark.createDataFrame([("early", batch)], "symbol string, batch_at timestamp_ntz")
    store.append_bars(rows)
    store.append_companies(rows)
    store.retire_through(batch)
    assert store.bars().count() == 0
    store.append_bars(rows.withColumn("symbol", F.lit("late")))
    assert [r["symbol"] for r in store.bars().collect()] == ["late"]
