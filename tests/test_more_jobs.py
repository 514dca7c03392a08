"""Coverage, company dimension, year slice, EMA signals and the fetcher."""

import datetime as dt

from tests import sequential_merge as M
from tickerflow.plans import bar_jobs, star_jobs
from tickerflow.plans.landing import clean_bars, landing_bars, landing_companies
from tickerflow.sources import api
from tickerflow.sources.tables import read_table


def test_build_dim_company(spark, small):
    rows = [r.asDict() for r in landing_companies(spark, small).collect()]
    first = {}
    for r in rows:
        if r["symbol"] is None:
            continue
        key = (r["batch_at"] is None, r["batch_at"] or dt.datetime.min)
        first[r["symbol"]] = min(first.get(r["symbol"], key), key)
    want = {tuple(r[c] for c in M.COMPANY) + (r["batch_at"],) for r in rows
            if r["symbol"] is not None and (r["batch_at"] is None, r["batch_at"] or dt.datetime.min) == first[r["symbol"]]}
    got = {tuple(r) for r in star_jobs.build_dim_company(spark, small).collect()}
    assert got == want


def test_year_slice(spark, small):
    bars = [r.asDict() for r in landing_bars(spark, small).collect()]
    comps = [r.asDict() for r in landing_companies(spark, small).collect()]
    view = M.fact_view(*M.merge_all(bars, comps))
    want = sorted(((v[0], v[1], v[3], *v[4:9]) for v in view if v[3].year == 2024), key=repr)
    got = sorted((tuple(r) for r in star_jobs.year_slice_weekly_bars(spark, small, year=2024).collect()), key=repr)
    assert want and got == want


def test_ema_crossovers_match_recursion(spark, medium):
    clean = clean_bars(spark, medium).select("symbol", "week_start", "close").toPandas()
    want = set()
    for sym, g in clean.sort_values("week_start").groupby("symbol"):
        e12 = e26 = None
        prev = None
        for t, (ws, c) in enumerate(zip(g["week_start"], g["close"]), start=1):
            e12 = c if e12 is None else 2 / 13 * c + (1 - 2 / 13) * e12
            e26 = c if e26 is None else 2 / 27 * c + (1 - 2 / 27) * e26
            d = e12 - e26
            if t >= 27 and prev is not None:
                if prev <= 0 < d:
                    want.add((sym, ws, "bullish"))
                elif prev >= 0 > d:
                    want.add((sym, ws, "bearish"))
            prev = d
    got = {(r["symbol"], r["week_start"], r["signal"]) for r in bar_jobs.ema_crossover_signals(spark, medium).collect()}
    assert got == want


def test_fetch_uses_transport_and_keeps_bodies(spark):
    # Made-up plan and transport; bodies with repeated keys and odd spacing stay as they are.
    plan = spark.createDataFrame(
        [("AAA", "weekly_series", "https://example.invalid/q?function=F&symbol=AAA&apikey={apikey}", ["core"], "raw/", 0),
         ("BBB", "weekly_series", "https://example.invalid/q?function=F&symbol=BBB&apikey={apikey}", ["core"], "raw/", 0),
         ("CCC", "weekly_series", "https://example.invalid/q?function=F&symbol=CCC&apikey={apikey}", ["core"], "raw/", 0)],
        "symbol string, feed string, url string, lists array<string>, raw_prefix string, min_interval_ms int")

    def transport(url):
        sym = url.split("symbol=")[1].split("&")[0]
        return None if sym == "CCC" else (200, '{"a": 1,  "a": "\u00e9%s"}' % sym)

    out = {r["symbol"]: r for r in api.fetch_responses(plan, transport, partitions=2).collect()}
    assert set(out) == {"AAA", "BBB"}
    assert out["AAA"]["body"] == '{"a": 1,  "a": "\u00e9AAA"}' and out["BBB"]["http_status"] == 200
    assert all("{apikey}" in r["url"] for r in out.values())


def test_plan_ignores_repeated_entries(spark, medium):
    entries = read_table(spark, medium, "watchlist_entries")
    feeds = read_table(spark, medium, "api_feeds")
    once = {tuple(r) for r in api.plan_requests(entries, feeds).select("symbol", "feed", "url").collect()}
    twice = {tuple(r) for r in api.plan_requests(entries.unionByName(entries.limit(5)), feeds)
             .select("symbol", "feed", "url").collect()}
    assert once == twice
