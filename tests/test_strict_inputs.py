"""Odd documents and stage files; all rows are made up for the tests."""

import pytest

from tickerflow.schemas import PROFILE_KEYS
from tickerflow.sources import api
from tickerflow.sources import raw_documents as R

SERIES = [
    ('{"Meta Data": {"2. Symbol": "A"}, "Weekly Time Series": {}}', None),
    ('{"Meta Data": {"2. Symbol": "A"}, "Weekly Time Series": "{}"}', "missing_series"),
    ('{"Meta Data": "{\\"2. Symbol\\": \\"A\\"}", "Weekly Time Series": {}}', "missing_symbol"),
    ('{"Meta Data": {"2. Symbol": 5}, "Weekly Time Series": {}}', "missing_symbol"),
    ('{"Meta Data": {"2. Symbol": "A"}, "Weekly Time Series": {}} {}', "unparsable"),
    ('{"Meta Data": {"2. Symbol": "A"}, "Weekly Time Series": {}}, {"a": 1}', "unparsable"),
    ("{'Meta Data': {'2. Symbol': 'A'}, 'Weekly Time Series': {}}", "unparsable"),
    ('{"Note": "slow down"}', "api_message"),
    ("{}", "missing_symbol"),
    ("[1]", "unparsable"),
    ("", "unparsable"),
    (None, "unparsable"),
]


def documents(spark, bodies):
    return spark.createDataFrame([(i, "a.json", b) for i, b in enumerate(bodies)],
                                 "doc_id bigint, object_key string, body string")


def test_series_documents_are_judged_by_parsed_types(spark):
    got = R.validate_series_documents(documents(spark, [b for b, _ in SERIES])).orderBy("doc_id").collect()
    assert [r["reason"] for r in got] == [reason for _, reason in SERIES]


def test_repeated_keys_keep_the_last_value(spark):
    body = ('{"Meta Data": {"2. Symbol": "A", "2. Symbol": "B"}, "Weekly Time Series": '
            '{"2024-01-05": {"4. close": "1"}, "2024-01-05": {"4. close": "2"}}}')
    rows = R.flatten_weekly_series(documents(spark, [body])).collect()
    assert [(r["symbol"], r["close"]) for r in rows] == [("B", 2.0)]


def test_profiles_with_other_values_than_strings_give_no_row(spark):
    good = "{" + ", ".join(f'"{k}": "12"' for k in PROFILE_KEYS) + "}"
    number = good.replace('"MarketCapitalization": "12"', '"MarketCapitalization": 12')
    nested = good.replace('"Name": "12"', '"Name": {"a": 1}')
    rows = R.flatten_company_overviews(documents(spark, [good, number, nested])).collect()
    assert [(r["doc_id"], r["market_capitalization"]) for r in rows] == [(0, 12)]


HEADER = "symbol,asset_type,name,description,exchange,currency,country,sector,industry,market_capitalization"


def test_responses_land_unchanged_under_their_prefix(spark, tmp_path):
    bodies = {"AAA": '{"a":  "é\\n",\r\n "a": 1}', "BBB": "not json ", "CCC": ""}
    rows = spark.createDataFrame(
        [(s, "weekly_series", "u", None if s == "BBB" else 200, b, None, "raw/series/") for s, b in bodies.items()],
        "symbol string, feed string, url string, http_status int, body string, landed_at timestamp_ntz, raw_prefix string")
    folders = api.land_responses(rows, str(tmp_path), "run-1")
    assert folders == [f"{tmp_path}/raw/series/run-1"]
    landed = {r["symbol"]: r for r in spark.read.schema(api.LANDED_SCHEMA).json(folders).collect()}
    assert {s: r["body"] for s, r in landed.items()} == bodies
    assert landed["BBB"]["http_status"] is None
    assert landed["AAA"]["object_key"] == "raw/series/run-1/weekly_series/AAA.json"


def test_one_batch_merge_continues_the_replay(spark, small):
    from tickerflow.plans import star_jobs

    last = {r["table_name"]: r for r in star_jobs.incremental_merge_one_batch(spark, small).collect()}
    final = {r["table_name"]: r["row_count"] for r in star_jobs.star_table_counts(spark, small).collect()}
    assert {t: r["row_count"] for t, r in last.items()} == final
    assert all(0 <= r["rows_added"] <= r["row_count"] for r in last.values())
