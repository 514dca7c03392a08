"""The columns that the jobs return, against plain versions; all rows, personal data included, are made up for the tests."""

import base64
import hashlib
import re
import zlib

import pytest

from tickerflow.llm import jobs
from tickerflow.session import scratch_path

PASSAGE = "this passage of well over fifty bytes stands in several documents, é included"
TEXTS = [None, "", "Write to ann.b@mail.example.org or +49 (30) 1234-5678.", f"One. {PASSAGE} Two.", f"{PASSAGE}",
         "card 4111 1111 1111 1111 and 4111 1111 1111 1112, host 10.0.0.255 not 10.0.0.256", f"x{PASSAGE}{PASSAGE}y",
         "1.2.3.4.5.6.7.8 and a@b.c and a@b", "a b c d e f g", "a b c d e f g"]


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_path(spark, "test-jobs")
    pages = [(3, "u", "same"), (1, None, "same"), (2, "http://a.net/", None), (4, "u", ""), (5, "u", "é")]
    vectors = [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [1.0, 0.0], 2), (4, None, 1), (5, [0.0, 1.0], None), (6, [1.0, 0.0], 1)]
    documents = [(number, text, "en", "web", len(text or "")) for number, text in enumerate(TEXTS)]
    for name, rows, columns in (("pages", pages, "page_id long, url string, html string"),
                                ("embeddings", vectors, "vec_id long, embedding array<float>, label int"),
                                ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
                                ("labels", [(n, n % 2, 0) for n in range(8)], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, columns).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(frame, key):
    found = frame.collect()
    assert frame.count() == len(found)
    return {row[key]: row.asDict() for row in found}


def test_archived_pages(spark, folder):
    found = rows(jobs.archive_pages(spark, folder), "page_id")
    for page_id, payload, refers in ((1, "same", None), (2, "", None), (3, "same", 1), (4, "", 2), (5, "é", None)):
        data = payload.encode()
        assert found[page_id] == {"page_id": page_id, "payload_bytes": len(data), "refers_to": refers,
                                  "payload_digest": base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                  "record_type": "revisit" if refers else "response"}


def test_vector_components(spark, folder):
    found = rows(jobs.vector_components(spark, folder), "vec_id")
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        1: (2, 1, True), 2: (2, 1, False), 3: (0, 3, True), 4: (0, 4, True), 5: (0, 5, True), 6: (2, 1, False)}


def plain_spans(text):
    """Kind, start and end of the four base kinds."""
    digits = lambda found: [int(c) for c in found if c in "0123456789"]

    def luhn(found):
        turned = digits(found)[::-1]
        return 13 <= len(turned) <= 19 and sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(turned)) % 10 == 0

    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15))
    return [(kind, m.start(), m.end()) for kind, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m[0])]


def test_personal_data(spark, folder):
    found = rows(jobs.personal_data_spans(spark, folder), "doc_id")
    for number, text in enumerate(TEXTS):
        spans = plain_spans(text or "")
        listed = [":".join(map(str, span)) for span in spans]
        assert found[number]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [found[number][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(span[0] == kind for span in spans) for kind in ("email", "ip", "card", "phone")]
        assert set(listed) <= set(found[number]["spans"].split(","))


def test_documents_without_repeats(spark, folder):
    found, seen = rows(jobs.documents_without_repeats(spark, folder), "doc_id"), set()
    for number, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        covered = {at for i, string in enumerate(strings) if string in seen for at in range(i, i + 50)}
        seen |= set(strings)
        kept = bytes(byte for at, byte in enumerate(data) if at not in covered)
        assert found[number] == {"doc_id": number, "n_bytes": len(data), "n_removed": len(covered),
                                 "n_spans": sum(at - 1 not in covered for at in covered),
                                 "kept_sha256": hashlib.sha256(kept).hexdigest()}


def test_document_components(spark, folder):
    found = rows(jobs.document_components(spark, folder), "doc_id")
    assert found[0]["fingerprint"] == found[1]["fingerprint"] == "0" * 16 and found[1]["component_id"] == 0
    assert found[8]["fingerprint"] == found[9]["fingerprint"] and found[9]["component_id"] == found[8]["component_id"]


def test_document_quality(spark, folder):
    found = rows(jobs.document_quality(spark, folder), "doc_id")
    assert len(found) == len(TEXTS)
    for number, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(number).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
