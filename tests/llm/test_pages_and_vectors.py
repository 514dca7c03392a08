"""Archives, url verdicts and vector operators against plain versions, on rows made up for the tests."""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm import url_filter, vector_graph, vector_search, warc
from tickerflow.session import scratch_path

VECTORS = "vec_id long, embedding array<float>, label int, node string"


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "<p>é</p>", "x"), (2, None, "<p>é</p>", "x"), (3, "http://b.example/", None, "x"),
             (4, "u", "", "x"), (5, "u", "line\r\n\r\nline", "x"), (6, "u", "y" * 600_000, "x"), (7, "u", "<p>é</p>", "x")]
    path = scratch_path(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), path)
    found = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == 7
    for page_id, _, html, _ in pages:
        record, payload = found[f"urn:page:{page_id}"], (html or "").encode()
        first = min(p for p, _, h, _ in pages if (h or "") == (html or ""))
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        assert record["refers_to"] == (None if first == page_id else f"urn:page:{first}")
        assert record["payload"] == (payload if first == page_id else None)
    picked = warc.read_records(spark, path, ["urn:page:5"]).collect()
    assert [bytes(r["payload"]) for r in picked] == [b"line\r\n\r\nline"]
    assert warc.read_records(spark, path, ["urn:page:99"]).count() == 0


def test_records_carry_the_headers_that_the_standard_requires(spark):
    path = scratch_path(spark, "test-warc")
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    warc.write_archives(pages, path, captured_at=datetime(2024, 5, 6, 7, 8, 9))
    heads = {}
    for row in spark.read.parquet(f"{path}/bundles").join(spark.read.parquet(f"{path}/index"), "bundle_id").collect():
        plain = warc.read_frame(bytes(row["data"]), row["frame"])[row["start"]:row["start"] + row["length"]]
        heads[row["record_id"]] = dict(line.split(": ", 1) for line in plain.decode().split("\r\n\r\n")[0].split("\r\n")[1:])
    required = {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"}
    assert all(required <= set(head) and head["WARC-Date"] == "2024-05-06T07:08:09Z" for head in heads.values())
    assert heads["urn:page:2"]["WARC-Profile"].endswith("identical-payload-digest") and "WARC-Profile" not in heads["urn:page:1"]


def test_no_archives_of_an_empty_table(spark):
    path = scratch_path(spark, "test-warc")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0 and warc.read_records(spark, path, ["urn:page:1"]).count() == 0


def test_learned_verdicts_of_urls_left_out_of_the_rules(spark):
    """Long numbered paths are blocked by the rules; the same kind of url on hosts that no rule names must be too."""
    def url(host, number, bad):
        return f"http://{host}/{f'{number * 7919:09d}/' * 3 if bad else 'about/us'}?n={number % 3}"

    rows = [(n, url(f"{'bad' if n % 2 else 'good'}{n % 40}.example", n, n % 2), "clash") for n in range(400)]
    rows += [(n, url(f"new{n}.test", n, n % 2), "clash") for n in range(400, 500)]
    rules = [url_filter.Rule("block" if n % 2 else "allow", f"{'bad' if n % 2 else 'good'}{n}.example") for n in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, features string")
    found = url_filter.judge_urls(pages, rules, ["page_id"], trees=3).where("rule is null").collect()
    assert len(found) == 100
    assert sum(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in found) >= 95


def test_url_rules_and_verdicts(spark):
    urls = {"http://WWW.Example.NET/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "https://example.net/de": ("example.net", "/de", "net/", "block"),
            "http://notnet": ("notnet", "", None, None), "http://net": ("net", "", None, None),
            "plain": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
            "a://b.com#f://c.net/": ("b.com", "", None, None)}
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/")]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(rows, rules, ["page_id"], trees=2).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict if verdict else found[i]["verdict"] in ("allow", "block")
    assert {r["verdict"] for r in url_filter.judge_urls(rows, [], ["page_id"]).collect()} == {"allow"}


def vectors(spark):
    rng = np.random.default_rng(8)
    made = rng.normal(size=(400, 16)).astype(np.float32)
    made[50:120] = made[49] + rng.normal(size=(70, 16)) * 0.05
    made[200:210] = made[199]
    rows = [(i, v.tolist(), i // 200, "clash") for i, v in enumerate(made)]
    rows += [(400, None, 0, ""), (401, [0.0] * 16, 0, ""), (402, [float("nan")] * 16, 0, ""),
             (403, made[49].tolist(), None, ""), (404, [None] * 16, 1, ""), (405, [1.0], 1, "")]
    return spark.createDataFrame(rows, VECTORS), rows


def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 90)
    frame, rows = vectors(spark)
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_graph.near_duplicate_vectors(frame).collect()}
    values = np.array([r[1] for r in rows[:400]])
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] // 200 == np.arange(400) // 200)
    np.fill_diagonal(linked, False)
    root = np.arange(400)
    for _ in range(400):
        root = np.minimum(root, np.where(linked, root[None, :], 400).min(axis=1))
    exact = {i: (int(linked[i].sum()), int(root[i])) for i in range(400)}
    assert sum(found[i][0] for i in range(400)) >= 0.99 * linked.sum() > 0
    assert all(found[i][0] <= exact[i][0] and found[i][1] == exact[i][1] for i in range(400))
    assert all(found[i] == (0, i) for i in range(400, 406))


def test_audit_sees_misses_beside_a_large_group(monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2048, 32))
    points[::3] = points[0] + 0.01 * rng.normal(size=points[::3].shape)
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    world = vector_graph.SmallWorld(points, [])

    def search(queries, least, beam):
        """Every close pair, but below a beam of 64 only those of the large group."""
        hits = queries @ points.T >= least
        return hits if beam >= 64 else hits & (hits.sum(axis=1) > 100)[:, None]

    monkeypatch.setattr(world, "close_pairs", search)
    assert world.audited_beam(points, 0.98, True) == 64
    monkeypatch.setattr(world, "close_pairs", lambda queries, least, beam: (queries @ points.T >= least)
                        & (queries @ points.T < 0.99999))
    assert world.audited_beam(points, 0.98, True) == vector_graph.FANOUT


def test_top_scores_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 64)
    frame, rows = vectors(spark)
    found = vector_search.top_k_scores(frame, F.col("vec_id") % 100 == 0, 10).collect()
    values = {i: np.floor(1024 * np.array(v, float)) for i, v, *_ in rows if i < 400 or i == 401 or i == 403}
    expected = set()
    for query in range(0, 400, 100):
        scores = sorted((-int(values[query] @ v), i) for i, v in values.items() if i != query)[:10]
        expected |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_top_scores_of_large_ids_beside_a_null(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    made = np.random.default_rng(2).normal(size=(300, 12))
    made[250:] *= 1e5
    ids = [None, *range(2 ** 60, 2 ** 60 + 299)]
    frame = spark.createDataFrame([(i, v.tolist(), 0, "clash") for i, v in zip(ids, made)],
                                  "vec_id long, embedding array<double>, label int, cells string").repartition(3)
    found = vector_search.top_k_scores(frame, F.col("vec_id") % 10 == 0, 4)
    whole = [[int(x) for x in row] for row in np.floor(1024 * made)]
    expected = set()
    for at, query in enumerate(ids):
        if query is not None and query % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(whole[at], row)), i) for i, row in enumerate(whole) if i != at)[:4]
            expected |= {(query, rank + 1, ids[i], -score) for rank, (score, i) in enumerate(scores)}
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected) == 120
    assert vector_search.top_k_scores(frame.limit(0), F.lit(True)).count() == 0
