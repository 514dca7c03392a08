"""Repair and audit of stored facts; the files are made up for the tests."""

from datetime import date, datetime

from tickerflow.operators.restatement import _stored_pairs, audit_against_source
from tickerflow.operators import star as S
from tickerflow.plans.loads import Warehouse
from tickerflow.session import scratch_path
from tests.test_warehouse import FILES, LINES, PROFILE

BATCHES = [datetime(2024, 1, 6), datetime(2024, 1, 13)]


def warehouse(spark):
    """AAA has a revised bar, a repeated one and one that came before its company; BBB comes late."""
    first = ["h", "AAA,2024-01-01,1,1,1,1,1", "AAA,2024-01-02,1,1,1,1,1", "AAA,2024-01-02,1,1,1,1,1", "BBB,2024-01-01,7,7,7,7,7",
             "AAA,2024-01-03,1,1,1,1,1"]
    second = ["h", "aaa ,2024-01-01,2,2,2,2,2", "AAA,2024-01-03,1,1,1,1,", "ZZZ,2024-01-01,1,1,1,1,1"]
    lines = [(f"f{n}", i + 1, line, BATCHES[n]) for n, file in enumerate((first, second)) for i, line in enumerate(file)]
    files = [(f"c{n}", BATCHES[n], f"h\n{PROFILE.format(symbol, 5)}") for n, symbol in enumerate(("AAA", "BBB"))]
    runs = spark.createDataFrame([(1, "success", at) for at in BATCHES], "run_id long, load_state string, load_at timestamp_ntz")
    house = Warehouse(spark, scratch_path(spark, "restate"))
    house.landing.land_bars(spark.createDataFrame(lines, LINES), runs)
    house.landing.land_companies(spark.createDataFrame(files, FILES), runs)
    house.merge_waiting()
    return house


def test_repair_applies_revisions_once(spark):
    house = warehouse(spark)
    changes = {(row["symbol"], row["date"].day): (row["change"], row["stored_rows"], row["close"]) for row in house.restate().collect()}
    assert changes == {("AAA", 1): ("update", 1, 2.0), ("AAA", 2): ("dedupe", 2, 1.0), ("BBB", 1): ("add", 0, 7.0)}
    facts = S.fact_with_dimensions(Warehouse(spark, house.root).loader.star()).collect()
    assert sorted((row["symbol"], row["date"].day, row["close"]) for row in facts) == [
        ("AAA", 1, 2.0), ("AAA", 2, 1.0), ("AAA", 3, 1.0), ("BBB", 1, 7.0)]
    again = Warehouse(spark, house.root)
    assert again.restate().count() == 0 and again.merge_waiting() == []


def test_audit_follows_the_newest_document_that_covers_a_day(spark):
    star = warehouse(spark).loader.star()
    bars = [(1, "AAA", 1, 1.0), (1, "AAA", 3, 9.0), (2, "aaa", 1, 1.0), (2, "aaa", 2, 1.0), (3, "BBB", 1, 7.0), (3, "BBB", 5, 7.0)]
    reported = spark.createDataFrame([(d, s, f"2024-01-0{day}", date(2024, 1, day), p, p, p, p, int(p)) for d, s, day, p in bars],
                                     "doc_id long, symbol string, date_key string, date date, open double, high double, "
                                     "low double, close double, volume bigint")
    documents = spark.createDataFrame([(d, datetime(2024, 2, d)) for d in (1, 2, 3)], "doc_id long, landed_at timestamp_ntz")
    found = {(row["symbol"], row["date"].day): tuple(row)[2:6] for row in audit_against_source(star, reported, documents).collect()}
    assert found == {("AAA", 2): ("repeated", 2, 2, 1.0), ("AAA", 3): ("different", 1, 1, 9.0),
                     ("BBB", 1): ("missing", 3, 0, 7.0), ("BBB", 5): ("missing", 3, 0, 7.0)}


def test_stored_pairs_are_summed_up_without_a_sort(spark):
    pairs = _stored_pairs(warehouse(spark).loader.star())
    assert "SortAggregate" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {row["date"].day: (row["stored_rows"], row["_known_close"]) for row in pairs.collect()} == {1: (1, 1), 2: (2, 2), 3: (1, 1)}
