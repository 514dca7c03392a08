"""Reading raw objects from storage and positional unions."""

import pytest

from tickerflow.operators.joins import union_all
from tickerflow.sources import raw_documents as R


def test_read_raw_objects_keeps_json_keys(spark, tmp_path):
    # Made-up raw objects: two documents and a stray note.
    (tmp_path / "a.json").write_text('{"Symbol": "AAA"}')
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.json").write_text('{"Information": "limit"}')
    (tmp_path / "notes.txt").write_text("not a document")
    (tmp_path / "c.JSON").write_text("{}")
    rows = R.read_raw_objects(spark, str(tmp_path)).collect()
    keys = sorted(r["object_key"].rsplit("/", 1)[-1] for r in rows)
    assert keys == ["a.json", "b.json"]
    assert all(r["landed_at"] is not None for r in rows)


def test_union_all_is_positional(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2, "y"), (2, "y")], "m int, t string")
    assert sorted(tuple(r) for r in union_all([a, b]).collect()) == [(1, "x"), (2, "y"), (2, "y")]
    with pytest.raises(ValueError):
        union_all([])
