"""Removal of repeated passages against a plain version that remembers every string, on texts made up for the tests."""

import random

import numpy as np
import pytest

from tickerflow.llm import repeated_passages

DOCS = "doc_id long, text string, starts string"


def plain_removal(docs, width):
    """``(bytes, removed, runs, kept)`` by id, for texts in ascending order of id."""
    first, out = {}, {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - width + 1):
            if first.setdefault(data[at:at + width], doc_id) != doc_id:
                gone[at:at + width] = True
        kept = bytes(byte for byte, removed in zip(data, gone) if not removed)
        out[doc_id] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return out


def texts():
    made = random.Random(3)
    shared = "".join(made.choice("abcdeé ") for _ in range(130))
    docs = [(1, shared), (2, None), (3, ""), (4, "short"), (5, "a" * 400), (6, "b" + "a" * 90), (7, shared),
            (8, "x" + shared[:50] + "y" + shared[40:]), (9, shared[:49]), (10, "long " * 30_000), (11, "\0" * 70),
            (12, "\0" * 60)]
    # A line that every further text holds, each between other words.
    for doc_id in range(20, 120):
        words = ["".join(made.choice("abcdefgh") for _ in range(5)) for _ in range(20)]
        docs.append((doc_id, " ".join(words[:10]) + shared[60:125] + " ".join(words[10:])))
    return docs


@pytest.mark.parametrize("width", [50, 17, 33])
@pytest.mark.parametrize("piece, sort", [(2 << 20, 4 << 20), (1000, 700)])
def test_removal_matches_a_plain_version(spark, monkeypatch, width, piece, sort):
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", piece)
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", sort)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 20_000)
    docs = texts()
    frame = spark.createDataFrame([(*doc, "clash") for doc in docs], DOCS).repartition(3)
    found = {row["id"]: tuple(row)[1:] for row in repeated_passages.without_repeated_passages(frame, width=width).collect()}
    expected = plain_removal(docs, width)
    assert {key: (*row[:3], bytes(row[3])) for key, row in found.items()} == expected


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = "The same sentence stands in every one of these documents, word for word."
    rows = [(None, text, ""), (1, text, ""), (1, text, ""), (1, "other " + text, ""), (2, text, ""), (None, text, "")]
    found = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, DOCS))
    assert sorted((row["id"] or 0, row["n_removed"]) for row in found.collect()) == [
        (0, 0), (0, 0), (1, 0), (1, 0), (1, 0), (2, len(text))]
    empty = repeated_passages.without_repeated_passages(spark.createDataFrame([], DOCS))
    assert empty.count() == 0 and empty.columns == ["id", "n_bytes", "n_removed", "n_spans", "kept"]


def test_suffixes_are_bucketed_to_the_full_width():
    data = np.frombuffer(b"banana bandana banana band", np.uint8)
    for width in (8, 9, 13):
        members, buckets = repeated_passages.equal_strings(data, width)
        padded = data.tobytes() + b"\0" * width
        strings = [padded[i:i + width] for i in range(len(data))]
        assert sorted(members) == [i for i, s in enumerate(strings) if strings.count(s) > 1]
        by_string = {}
        for member, bucket in zip(members, buckets):
            assert by_string.setdefault(strings[member], bucket) == bucket
        assert len(set(by_string.values())) == len(by_string)
