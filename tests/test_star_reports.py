"""Reports that replay the merges, against the sequential merge model."""

from collections import Counter, defaultdict

import pytest

from tests import sequential_merge as M
from tickerflow.plans import star_jobs as SJ
from tickerflow.plans.landing import landing_bars, landing_companies


@pytest.fixture(scope="module")
def model(spark, small):
    bars = [r.asDict() for r in landing_bars(spark, small).collect()]
    comps = [r.asDict() for r in landing_companies(spark, small).collect()]
    log = []
    dd, dc, fact = M.merge_all(bars, comps, log=log)
    return {"dim_date": dd, "dim_company": dc, "fact": fact, "log": log}


def _same(a, b):
    return sorted(map(repr, a)) == sorted(map(repr, b))


def test_counts(spark, small, model):
    got = {r["table_name"]: r["row_count"] for r in SJ.star_table_counts(spark, small).collect()}
    assert got == {"dim_date": len(model["dim_date"]), "dim_company": len(model["dim_company"]),
                   "fact_weekly_stock_price": len(model["fact"])}


def test_multi_profile(spark, small, model):
    per = defaultdict(list)
    for r in model["dim_company"]:
        if r["symbol"] is not None:
            per[r["symbol"]].append(r)
    want = [(s, len(rs), len({r["market_capitalization"] for r in rs if r["market_capitalization"] is not None}),
             rs[0]["first_batch_at"]) for s, rs in per.items() if len(rs) >= 2]
    got = [tuple(r) for r in SJ.multi_profile_symbols(spark, small).collect()]
    assert _same(got, want)


def test_duplicates(spark, small, model):
    comps = {r["company_id"]: r for r in model["dim_company"]}
    dates = {r["date_id"]: r["date"] for r in model["dim_date"]}
    groups = defaultdict(list)
    for f in model["fact"]:
        groups[(f["company_id"], f["date_id"])].append(tuple(f[m] for m in M.MEASURES))
    want = []
    for (c, d), rows in groups.items():
        if len(rows) >= 2:
            co = comps[c]
            want.append((co["symbol"], co["name"], co["market_capitalization"], dates[d], len(rows), len(set(rows)) == 1))
    got = [tuple(r) for r in SJ.duplicate_fact_rows(spark, small).collect()]
    assert _same(got, want)


def test_dropped_bars(spark, small, model):
    want = Counter()
    added = Counter()
    for e in model["log"]:
        for r in e["bars"]:
            if r["symbol"] is None or r["symbol"] not in e["symbols_after"]:
                want[(e["batch"], r["symbol"])] += 1
                added[(e["batch"], r["symbol"])] += int(r["date"] in e["dates_added"])
    got = {(r["batch_at"], r["symbol"]): (r["bars"], r["dates_added"])
           for r in SJ.dropped_bars_without_company(spark, small).collect()}
    assert got == {k: (v, added[k]) for k, v in want.items()}


def test_price_revisions(spark, small, model):
    want = []
    for e in model["log"][1:]:
        stored = defaultdict(list)
        for f in e["fact_before"]:
            stored[(f["company_id"], f["date_id"])].append(f)
        for r in e["bars"]:
            if r["symbol"] is None or r["date"] is None:
                continue
            for c in e["dim_company"]:
                if c["symbol"] != r["symbol"]:
                    continue
                key = (c["company_id"], e["date_ids"][r["date"]])
                if key not in stored:
                    continue
                vals = tuple(r[m] for m in M.MEASURES)
                if all(tuple(f[m] for m in M.MEASURES) != vals for f in stored[key]):
                    want.append((e["batch"], r["symbol"], r["date"], *vals,
                                 min(f["close"] for f in stored[key])))
    got = [tuple(r) for r in SJ.price_revisions_ignored(spark, small).collect()]
    assert _same(got, want)


def test_profile_drift(spark, small, model):
    others = M.COMPANY[1:]
    want = []
    for e in model["log"][1:]:
        stored = defaultdict(list)
        for c in e["companies_before"]:
            if c["symbol"] is not None:
                stored[c["symbol"]].append(c)
        rows = {tuple(r[c] for c in M.COMPANY) for r in e["companies"]}
        for t in rows:
            row = dict(zip(M.COMPANY, t))
            if row["symbol"] is None or row["symbol"] not in stored:
                continue
            if any(all(s[c] == row[c] for c in others) for s in stored[row["symbol"]]):
                continue
            changed = [c for c in others if all(s[c] != row[c] for s in stored[row["symbol"]])]
            want.append((e["batch"], row["symbol"], row["name"], row["market_capitalization"], changed))
    got = [(r["batch_at"], r["symbol"], r["name"], r["market_capitalization"], list(r["changed"]))
           for r in SJ.profile_drift_ignored(spark, small).collect()]
    assert _same(got, want)
