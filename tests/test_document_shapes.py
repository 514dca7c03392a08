"""Profiles of raw documents; all bodies are made up for the test."""

from datetime import datetime
from tickerflow.sources.document_shapes import document_shape, profile_documents


def shape(body):
    return {(row["path"], row["value_type"]): row["found"] for row in document_shape(body)}


def test_paths_and_types():
    body = """{"a": {"2024-01-05": {"x/y": 1}, "2024-01-12": {"x/y": "1"}, "2024-1-5": null},
               "b": [1, 2.5e3, [true], {}], "c": 7, "c": "last"}"""
    assert shape(body) == {
        ("a", "object"): 1, ("a/*", "object"): 2, ("a/*/x/y", "number"): 1, ("a/*/x/y", "string"): 1, ("a/2024-1-5", "null"): 1,
        ("b", "array"): 1, ("b/[]", "number"): 2, ("b/[]", "array"): 1, ("b/[]/[]", "boolean"): 1, ("b/[]", "object"): 1,
        ("c", "string"): 1}


def test_only_complete_objects_count():
    for body in (None, "", "[]", "1", "{", '{"a": 1} x', '{"a": NaN}', "{'a': 1}", '{"a":' * 200_000):
        assert document_shape(body) == []
    assert shape('{"n": ' + "9" * 5000 + "}") == {("n", "number"): 1}
    assert shape(r'{"\ud800": 1}') == {("?", "number"): 1}


def test_counts_per_document(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    docs = spark.createDataFrame([('{"a": [1, 2]}', late), ('{"a": [3]}', early), ('{"a": [3]}', None), (None, early)],
                                 "body string, landed_at timestamp_ntz")
    rows = {tuple(row) for row in profile_documents(docs).collect()}
    assert rows == {("a", "array", 3, 3, early, late), ("a/[]", "number", 3, 4, early, late)}
