"""Stage CSV and raw document rules against plain-Python models."""

import pytest

from tests import brute
from tests.conftest import data_dir
from tickerflow.sources import raw_documents as R
from tickerflow.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_verdicts_match_model(spark, scale):
    series = read_table(spark, data_dir(scale), "series_docs")
    got = {r["doc_id"]: (r["reason"], r["message"]) for r in R.validate_series_documents(series).collect()}
    want = {r["doc_id"]: brute.series_verdict(r["object_key"], r["body"]) for r in series.collect()}
    assert got == want
    overview = read_table(spark, data_dir(scale), "overview_docs")
    got = {r["doc_id"]: (r["reason"], list(r["missing"])) for r in R.validate_overview_documents(overview).collect()}
    want = {r["doc_id"]: brute.overview_verdict(r["object_key"], r["body"]) for r in overview.collect()}
    assert got == want


def test_flatten_matches_model(spark, medium):
    series = read_table(spark, medium, "series_docs")
    got = sorted((r["doc_id"], r["symbol"], r["date_key"], r["open"], r["close"])
                 for r in R.flatten_weekly_series(series).collect())
    want = []
    for r in series.collect():
        if brute.series_verdict(r["object_key"], r["body"])[0] is None:
            want += brute.series_rows(r["doc_id"], r["body"])
    assert got == sorted(want)


def test_edge_documents(spark):
    # Made-up documents covering the rejection reasons and odd values.
    docs = [
        (1, "raw/a.json", '{"Meta Data": {"2. Symbol": "AAA"}, "Weekly Time Series": {'
                          '"2024-02-30": {"1. open": "None", "4. close": "1.5"}, '
                          '"2024-01-05": {"1. open": "1", "5. volume": "12.7"}, '
                          '"2024-01-05": {"1. open": "2", "5. volume": "-12.7"}}}'),
        (2, "raw/b.json", '{"Information": "limit"}'),
        (3, "raw/c.json", '{"Meta Data": {"2. Symbol": 5}, "Weekly Time Series": {}}'),
        (4, "raw/d.json", '{"Meta Data": {"2. Symbol": "DDD"}, "Weekly Time Series": {}}'),
        (5, "raw/e.JSON", '{}'),
        (6, "raw/f.json", '{"Meta Data": {"2. Symbol": "FFF"}, "Weekly Time Series": {"2024-01-05": {"1. op'),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, object_key string, body string")
    verdicts = {r["doc_id"]: r["reason"] for r in R.validate_series_documents(df).collect()}
    assert verdicts == {1: None, 2: "api_message", 3: "missing_symbol", 4: None,
                        5: "not_json_object_key", 6: "unparsable"}
    rows = {r["date_key"]: r for r in R.flatten_weekly_series(df).collect()}
    assert set(rows) == {"2024-02-30", "2024-01-05"}
    assert rows["2024-02-30"]["date"] is None and rows["2024-02-30"]["open"] is None
    assert rows["2024-01-05"]["open"] == 2.0 and rows["2024-01-05"]["volume"] == -12
