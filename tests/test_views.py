"""Aggregations over loaded profiles and the star, against DuckDB and the merge model."""

import datetime as dt

from pyspark.sql import functions as F

from tests import sequential_merge as M
from tests.compare import assert_same_bag, duck_frames
from tickerflow.plans import bar_jobs, star_jobs
from tickerflow.plans.landing import landing_bars, landing_companies, latest_profiles, returns


def _duck(sql, **frames):
    return duck_frames(sql, **frames)


def test_sector_performance(spark, medium):
    r = returns(spark, medium).toPandas()
    latest = latest_profiles(spark, medium).toPandas()
    want = _duck("""
        SELECT l.sector, r.week_start, count(*) AS symbols, avg(r.ret) AS mean_ret,
               count(*) FILTER (WHERE r.ret > 0) AS advancers, count(*) FILTER (WHERE r.ret < 0) AS decliners
        FROM r JOIN latest l USING (symbol) WHERE r.ret IS NOT NULL GROUP BY l.sector, r.week_start""",
                 r=r, latest=latest)
    assert_same_bag(bar_jobs.sector_weekly_performance(spark, medium), want)


def test_initial_load_matches_model(spark, small):
    bars = landing_bars(spark, small)
    comps = landing_companies(spark, small)
    first = bars.select("batch_at").unionByName(comps.select("batch_at")).agg(F.min("batch_at")).first()[0]
    b = [r.asDict() for r in bars.where(F.col("batch_at") == F.lit(first)).collect()]
    c = [r.asDict() for r in comps.where(F.col("batch_at") == F.lit(first)).collect()]
    dd, dc, fact = M.merge_all(b, c)
    want = [row[:-1] for row in M.fact_view(dd, dc, fact)]
    got = star_jobs.initial_load_star(spark, small).select(
        "symbol", "name", "market_capitalization", "date", *M.MEASURES).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_superseded_weeks_match_model(spark, small):
    bars = [r.asDict() for r in landing_bars(spark, small).collect()]
    comps = [r.asDict() for r in landing_companies(spark, small).collect()]
    view = M.fact_view(*M.merge_all(bars, comps))
    weeks = {}
    for row in view:
        symbol, date = row[0], row[3]
        monday = (date - dt.timedelta(days=date.weekday())).date()
        weeks.setdefault((symbol, monday), set()).add(date)
    want = sorted((s, w, len(ds), min(ds), max(ds)) for (s, w), ds in weeks.items() if len(ds) >= 2)
    got = sorted(tuple(r) for r in star_jobs.superseded_midweek_bars(spark, small).collect())
    assert got == want
