"""A literal, one-batch-at-a-time insert-only merge in plain Python.

It follows the warehouse statements step by step (distinct staging, then
MERGE ... WHEN NOT MATCHED THEN INSERT for dates, companies and facts) and
serves as the brute-force model the Spark replay is compared with.
"""

from __future__ import annotations

import datetime as dt

COMPANY = ("symbol", "asset_type", "name", "description", "exchange", "currency",
           "country", "sector", "industry", "market_capitalization")
MEASURES = ("open", "high", "low", "close", "stock_volume")


def _weekday_sunday0(d: dt.datetime) -> int:
    return (d.weekday() + 1) % 7


def _lowest(rows, cols):
    def key(r):
        return tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in cols)
    return min(rows, key=key)


def merge_all(bars: list[dict], companies: list[dict], dedupe: bool = False, log: list | None = None):
    """Replay every batch; returns (dim_date, dim_company, fact) as lists of dicts.

    When ``log`` is a list, one entry per batch is appended with what the
    reports need: the batch, its bars and profiles, the dates it added, the
    symbols and profiles stored before it and after its company merge, and
    the fact rows stored before it.
    """
    batches = sorted({r["batch_at"] for r in bars + companies if r["batch_at"] is not None})
    dim_date, dim_company, fact = [], [], []
    for b in batches:
        companies_before = [dict(r) for r in dim_company]
        fact_before = list(fact)
        dates_before = {r["date"] for r in dim_date if r["date"] is not None}
        bb = [r for r in bars if r["batch_at"] == b]
        cb = [r for r in companies if r["batch_at"] == b]
        stored_dates = {r["date"] for r in dim_date if r["date"] is not None}
        staged = {r["date"] for r in bb}
        for d in sorted(staged, key=lambda x: (x is None, x or dt.datetime.min)):
            if d is None or d not in stored_dates:
                dim_date.append({"date_id": len(dim_date) + 1, "date": d, "first_batch_at": b})
        stored_symbols = {r["symbol"] for r in dim_company if r["symbol"] is not None}
        staged_c = {tuple(r[c] for c in COMPANY) for r in cb}
        new = [dict(zip(COMPANY, t)) for t in staged_c if t[0] is None or t[0] not in stored_symbols]
        if dedupe:
            by_symbol = {}
            for r in new:
                by_symbol.setdefault(r["symbol"], []).append(r)
            new = [_lowest(rs, COMPANY[1:]) for rs in by_symbol.values()]
        for r in sorted(new, key=repr):
            dim_company.append({"company_id": len(dim_company) + 1, **r, "first_batch_at": b})
        date_ids = {r["date"]: r["date_id"] for r in dim_date if r["date"] is not None}
        before = {(f["company_id"], f["date_id"]) for f in fact}
        joined = []
        for r in bb:
            if r["symbol"] is None or r["date"] is None:
                continue
            for c in dim_company:
                if c["symbol"] == r["symbol"]:
                    joined.append({"company_id": c["company_id"], "date_id": date_ids[r["date"]],
                                   **{m: r[m] for m in MEASURES}, "batch_at": b})
        fresh = [j for j in joined if (j["company_id"], j["date_id"]) not in before]
        if dedupe:
            by_key = {}
            for j in fresh:
                by_key.setdefault((j["company_id"], j["date_id"]), []).append(j)
            fresh = [_lowest(js, MEASURES) for js in by_key.values()]
        fact.extend(fresh)
        if log is not None:
            log.append({"batch": b, "bars": bb, "companies": cb,
                        "dates_added": {d for d in staged if d is not None and d not in dates_before},
                        "symbols_after": {r["symbol"] for r in dim_company if r["symbol"] is not None},
                        "companies_before": companies_before, "fact_before": fact_before,
                        "dim_company": [dict(r) for r in dim_company],
                        "date_ids": dict(date_ids)})
    return dim_date, dim_company, fact


def fact_view(dim_date, dim_company, fact):
    """Fact rows with their dimension values, ids replaced by the natural attributes."""
    dates = {r["date_id"]: r["date"] for r in dim_date}
    comps = {r["company_id"]: r for r in dim_company}
    out = []
    for f in fact:
        c = comps[f["company_id"]]
        out.append((c["symbol"], c["name"], c["market_capitalization"], dates[f["date_id"]],
                    *[f[m] for m in MEASURES], f["batch_at"]))
    return sorted(out, key=repr)
