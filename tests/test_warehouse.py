"""Landing once, and the weekly load over one root with failures and new files; all rows are made up for the tests."""

from datetime import datetime, timedelta

import pytest

from tickerflow.operators import star as S
from tickerflow.plans import loads
from tickerflow.plans.landing_store import LandingStore
from tickerflow.plans.loads import Warehouse
from tickerflow.session import scratch_path

LINES = "file_key string, line_no int, line string, landed_at timestamp_ntz"
FILES = "file_key string, landed_at timestamp_ntz, content string"
START = datetime(2023, 12, 20)
PROFILE = "{0},S,{0} Corp,d,X,USD,USA,T,I,{1}"


def stage(spark, weeks):
    """A bar and a company file a week, one bad bar file, and a load a day after each week but the last."""
    lines, files = [], []
    for week in range(weeks):
        at, day = START + timedelta(weeks=week), (START + timedelta(weeks=week)).date()
        bars = ["header", f"AAA,{day},1,2,1,{week},5", "AAA,2023-12-01,1,1,1,1,1", f"NEW{week % 3},{day},1,1,1,1,1",
                f"ZZZ,{day},1,1,1,1,1", f"AAA,,1,1,1,{week},1"]
        lines += [(f"bars-{week}", number + 1, line, at) for number, line in enumerate(bars)]
        files.append((f"companies-{week}", at, "\n".join(["h", PROFILE.format("AAA", week), PROFILE.format(f"NEW{week % 3}", week)])))
    lines += [("bad", 1, "header", START), ("bad", 2, "AAA,2023-12-01", START)]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES)


def runs(spark, weeks):
    rows = [(week, "success", START + timedelta(weeks=week, days=1)) for week in range(weeks)]
    return spark.createDataFrame(rows, "run_id long, load_state string, load_at timestamp_ntz")


def land(store, staged, log):
    return store.land_bars(staged[0], log) + store.land_companies(staged[1], log)


def held(store, name):
    rows = store.history(name).drop("landing_id")
    return sorted(map(repr, rows.select(sorted(rows.columns)).collect()))


def facts(star):
    view = S.fact_with_dimensions(star).select("symbol", "market_capitalization", "date", "close", "batch_at")
    return sorted(map(repr, view.collect()))


@pytest.fixture(scope="module")
def expected(spark):
    """The landing and the star of one run over all files."""
    store = LandingStore(spark, scratch_path(spark, "whole"))
    land(store, stage(spark, 4), runs(spark, 3))
    star = S.replay_star(store.bars(), store.companies())
    return {name: held(store, name) for name in store.tables}, facts(star), star.dim_date.count()


def test_files_land_once_and_waiting_rows_get_their_load(spark, expected, monkeypatch):
    store = LandingStore(spark, scratch_path(spark, "steps"))
    assert land(store, stage(spark, 2), runs(spark, 1)) == 2
    assert land(store, stage(spark, 2), runs(spark, 1)) == 0
    assert store.history("stock_info").where("batch_at is null").count() == 5
    assert land(store, stage(spark, 2), runs(spark, 2)) == 2
    assert store.history("stock_info").where("batch_at is null").count() == 0

    def lost(*_):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(store, "_commit", lost)
    with pytest.raises(RuntimeError):
        land(store, stage(spark, 4), runs(spark, 3))
    monkeypatch.undo()
    assert land(store, stage(spark, 4), runs(spark, 3)) == 2
    assert {name: held(store, name) for name in store.tables} == expected[0]
    bad = store.landed_files("stock_info").where("reason is not null").collect()
    assert [(row["file_key"], row["first_bad"], row["reason"]) for row in bad] == [("bad", 2, "width")]


@pytest.mark.parametrize("step", ["fact_weekly_stock_price", "retired"])
def test_a_load_that_failed_at_any_step_completes(spark, expected, monkeypatch, step):
    root = scratch_path(spark, "restart")
    house = Warehouse(spark, root)
    land(house.landing, stage(spark, 2), runs(spark, 2))
    assert house.merge_waiting() == []
    house = Warehouse(spark, root)
    land(house.landing, stage(spark, 4), runs(spark, 3))
    append = loads.IncrementalLoader._append

    def failing(self, rows, name):
        if name == step:
            raise RuntimeError("executor lost")
        return append(self, rows, name)

    def not_retired(*_):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(loads.IncrementalLoader, "_append", failing)
    if step == "retired":
        monkeypatch.setattr(LandingStore, "retire", not_retired)
    with pytest.raises(RuntimeError):
        house.merge_waiting()
    monkeypatch.undo()
    house = Warehouse(spark, root)
    assert house.merge_waiting() == [START + timedelta(weeks=2, days=1)]
    assert facts(house.loader.star()) == expected[1]
    assert house.loader.dim_date().count() == expected[2]
    assert Warehouse(spark, root).merge_waiting() == []
    dropped = loads.dropped_bars(spark, house.loader.root).read().where("symbol = 'ZZZ'").orderBy("batch_at").collect()
    assert [(row["batch_at"], row["bars"]) for row in dropped] == [(START + timedelta(weeks=week, days=1), 1) for week in range(3)]


def test_a_first_load_that_failed_is_begun_again(spark, expected, monkeypatch):
    root = scratch_path(spark, "first")
    house = Warehouse(spark, root)
    land(house.landing, stage(spark, 4), runs(spark, 3))
    monkeypatch.setattr(LandingStore, "retire", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        house.merge_waiting()
    monkeypatch.undo()
    house = Warehouse(spark, root)
    house.merge_waiting()
    assert facts(house.loader.star()) == expected[1]


def test_readers_open_only_the_folders_they_need(spark, capsys):
    house = Warehouse(spark, scratch_path(spark, "pruned"))
    land(house.landing, stage(spark, 4), runs(spark, 3))
    house.merge_waiting()
    house.loader.fact().where("year = 2024").select("close").explain()
    plan = capsys.readouterr().out
    assert "year" in plan.split("PartitionFilters: [")[1].split("]")[0] and "ReadSchema: struct<close:double>" in plan
    house.landing.batch("stock_info", START + timedelta(days=1)).select("symbol").explain()
    plan = capsys.readouterr().out
    assert "batch" in plan.split("PartitionFilters: [")[1].split("]")[0] and "close" not in plan.split("ReadSchema")[1]
