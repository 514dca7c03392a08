"""The refresh over one root: runs that fail at each step, repeated runs and later ones; all replies are made up for the test."""

import json

import pytest

from tickerflow.plans import refresh
from tickerflow.plans.loads import IncrementalLoader
from tickerflow.sources.api import SimulatedClock


def reply(url):
    """A weekly series with one new week, or nothing for other feeds."""
    if "TIME_SERIES_WEEKLY" not in url:
        return None
    symbol = url.split("symbol=")[1].split("&")[0]
    bar = dict(zip(("1. open", "2. high", "3. low", "4. close", "5. volume"), ("1", "2", "1", "2", "7")))
    return 200, json.dumps({"Meta Data": {"2. Symbol": symbol}, "Weekly Time Series": {"2031-01-03": bar}})


def no_reply(url):
    raise AssertionError("a completed run asks for nothing")


def run(spark, folder, root, run_id="first", transport=reply):
    rows = refresh.end_to_end_refresh(spark, folder, transport, str(root), run_id, clock=SimulatedClock()).collect()
    return {r["table_name"]: (r["rows_before"], r["rows_added"], r["rows_after"]) for r in rows}


def test_a_failed_run_goes_on_where_it_stopped(spark, small, tmp_path, monkeypatch):
    want = run(spark, small, tmp_path / "whole")
    assert want["dim_date"][1] == 1 and want["fact_weekly_stock_price"][1] > 0

    root = tmp_path / "failing"
    for owner, name in ((refresh, "transform"), (refresh.I, "ingest_csv_stage"), (IncrementalLoader, "merge")):
        work = getattr(owner, name)

        def fails(*args, work=work, **kwargs):
            work(*args, **kwargs)
            raise OSError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(owner, name, fails)
            with pytest.raises(OSError, match="stopped"):
                run(spark, small, root)
    assert run(spark, small, root, transport=no_reply) == want

    # Repeated, the run adds nothing; a later run starts from what is stored and finds nothing new.
    assert run(spark, small, root, transport=no_reply) == want
    later = run(spark, small, root, "second")
    assert later["fact_weekly_stock_price"] == (want["fact_weekly_stock_price"][2], 0, want["fact_weekly_stock_price"][2])
