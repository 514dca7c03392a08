"""The set-based star replay against the literal sequential merge, and the golden case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import sequential_merge as M
from tickerflow.operators import star as S
from tickerflow.plans.landing import landing_bars, landing_companies
from tickerflow.plans.loads import IncrementalLoader

BAR_SCHEMA = ("symbol string, date timestamp_ntz, open double, high double, low double, close double, "
              "stock_volume bigint, batch_at timestamp_ntz")
COMPANY_SCHEMA = ("symbol string, asset_type string, name string, description string, exchange string, "
                  "currency string, country string, sector string, industry string, "
                  "market_capitalization bigint, batch_at timestamp_ntz")


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _spark_view(star):
    view = S.fact_with_dimensions(star).select(
        "symbol", "name", "market_capitalization", "date", *M.MEASURES, "batch_at")
    return sorted((tuple(r) for r in view.collect()), key=repr)


def _golden(spark):
    # Invented rows of the two-batch case: batch 1 is the initial load.
    b1, b2 = dt.datetime(2024, 1, 6, 12), dt.datetime(2024, 1, 13, 12)
    def d(day):
        return dt.datetime(2024, 1, day)

    bars = [("AAA", d(5), 1.0, 1.0, 1.0, 11.0, 10, b1), ("AAA", d(10), 1.0, 1.0, 1.0, 12.0, 10, b1),
            ("BBB", d(5), 1.0, 1.0, 1.0, 20.5, 10, b1), ("ZZZ", d(7), 1.0, 1.0, 1.0, 1.0, 10, b1),
            ("AAA", d(5), 1.0, 1.0, 1.0, 11.5, 10, b2), ("AAA", d(12), 1.0, 1.0, 1.0, 13.0, 10, b2),
            ("BBB", d(12), 1.0, 1.0, 1.0, 21.0, 10, b2), ("BBB", d(12), 1.0, 1.0, 1.0, 21.0, 10, b2),
            ("CCC", d(12), 1.0, 1.0, 1.0, 5.0, 10, b2)]
    def prof(s, cap, b):
        return (s, "Common Stock", f"{s} Corp", "Makes things", "XA", "USD", "USA", "INDUSTRY", "BOLTS", cap, b)

    comps = [prof("AAA", 1000, b1), prof("BBB", None, b1), prof("AAA", 2000, b2),
             prof("CCC", 300, b2), prof("CCC", 310, b2)]
    return spark.createDataFrame(bars, BAR_SCHEMA), spark.createDataFrame(comps, COMPANY_SCHEMA)


def test_golden_two_batches(spark):
    bars, comps = _golden(spark)
    star = S.replay_star(bars, comps)
    assert star.dim_date.count() == 4
    assert star.dim_company.count() == 4
    assert star.fact.count() == 8
    dows = {r["date"].day: r["day_of_week"] for r in star.dim_date.collect()}
    assert dows == {5: 5, 7: 0, 10: 3, 12: 5}
    closes = sorted(r["close"] for r in star.fact.collect())
    assert closes == [5.0, 5.0, 11.0, 12.0, 13.0, 20.5, 21.0, 21.0]


def test_golden_dedupe(spark):
    bars, comps = _golden(spark)
    star = S.replay_star(bars, comps, dedupe=True)
    assert (star.dim_date.count(), star.dim_company.count(), star.fact.count()) == (4, 3, 6)


def test_ids_are_dense_and_distinct(spark):
    bars, comps = _golden(spark)
    star = S.replay_star(bars, comps)
    ids = sorted(r["company_id"] for r in star.dim_company.collect())
    assert ids == [1, 2, 3, 4]
    first = {r["symbol"]: r["company_id"] for r in star.dim_company.where("symbol = 'AAA'").collect()}
    assert first["AAA"] in (1, 2)


@pytest.mark.parametrize("dedupe", [False, True])
def test_replay_matches_sequential_merge(spark, small, dedupe):
    bars = landing_bars(spark, small).checkpoint(eager=True)
    comps = landing_companies(spark, small).checkpoint(eager=True)
    star = S.replay_star(bars, comps, dedupe)
    dd, dc, fact = M.merge_all(_dicts(bars), _dicts(comps), dedupe)
    assert star.dim_date.count() == len(dd)
    assert star.dim_company.count() == len(dc)
    assert _spark_view(star) == M.fact_view(dd, dc, fact)


def test_replaying_a_batch_adds_nothing(spark, tmp_path):
    bars, comps = _golden(spark)
    loader = IncrementalLoader(spark, str(tmp_path / "star"))
    for b in sorted({r["batch_at"] for r in bars.select("batch_at").collect()}):
        lit = F.lit(b).cast("timestamp_ntz")
        loader.merge(bars.where(F.col("batch_at") == lit).drop("batch_at"),
                     comps.where(F.col("batch_at") == lit).drop("batch_at"), b)
    again = loader.merge(bars.where(F.col("batch_at") == F.lit(b)).drop("batch_at"),
                         comps.where(F.col("batch_at") == F.lit(b)).drop("batch_at"), b)
    assert again == {"dim_date": 0, "dim_company": 0, "fact": 0}
    assert _spark_view(loader.star()) == _spark_view(S.replay_star(bars, comps))


def test_retire_keeps_later_and_pending_rows(spark, small, tmp_path):
    from tickerflow.plans import star_jobs
    from tickerflow.plans.landing import landing_bars

    bars = landing_bars(spark, small)
    batches = sorted({r["batch_at"] for r in bars.select("batch_at").distinct().collect() if r["batch_at"]})
    cutoff = batches[len(batches) // 2]
    left = star_jobs.retire_loaded_batch(spark, small, cutoff=cutoff, landing_root=str(tmp_path / "landing"))
    want = bars.where(F.col("batch_at").isNull() | (F.col("batch_at") > F.lit(cutoff)))
    assert sorted(tuple(r) for r in left.collect()) == sorted(
        tuple(r) for r in want.select("file_key", "line_no", "batch_at").collect())


def test_interrupted_merge_completes_on_rerun(spark, tmp_path, monkeypatch):
    bars, comps = _golden(spark)
    nulls = spark.createDataFrame([("AAA", None, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 13, 12))], BAR_SCHEMA)
    bars = bars.unionByName(nulls)
    loader = IncrementalLoader(spark, str(tmp_path / "star"))
    batches = sorted({r["batch_at"] for r in bars.select("batch_at").collect()})
    real_append = loader._append

    def failing(df, name):
        if name == "fact_weekly_stock_price":
            raise RuntimeError("executor lost")
        return real_append(df, name)

    for i, b in enumerate(batches):
        lit = F.lit(b).cast("timestamp_ntz")
        args = (bars.where(F.col("batch_at") == lit).drop("batch_at"),
                comps.where(F.col("batch_at") == lit).drop("batch_at"), b)
        if i == 1:
            monkeypatch.setattr(loader, "_append", failing)
            with pytest.raises(RuntimeError):
                loader.merge(*args)
            monkeypatch.setattr(loader, "_append", real_append)
        loader.merge(*args)
    want = S.replay_star(bars, comps)
    assert loader.dim_date().count() == want.dim_date.count()
    assert loader.dim_company().count() == want.dim_company.count()
    assert _spark_view(loader.star()) == _spark_view(want)
