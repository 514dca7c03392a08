"""Spacing, repetition and landing of requests; plans and replies are made up for the tests."""

import pytest

from tickerflow.sources import api

PLAN = "symbol string, feed string, url string, lists array<string>, raw_prefix string, min_interval_ms int"


class Flaky:
    """Answers a url with its listed replies in turn."""

    def __init__(self, replies):
        self.replies, self.calls = replies, {}

    def __call__(self, url):
        number = self.calls[url] = self.calls.get(url, 0) + 1
        listed = self.replies.get(url, [(200, "{}")])
        return listed[number - 1] if number <= len(listed) else None


def plan(spark, count):
    rows = [(f"S{i}", feed, f"{feed}/{i}", ["core"], f"raw/{feed}/", gap)
            for i in range(count) for feed, gap in (("series", 700), ("profile", 250), ("free", None))]
    return spark.createDataFrame(rows, PLAN)


def test_starts_of_a_feed_keep_their_distance_over_all_workers(spark):
    broken = Flaky({f"series/{i}": [(429, '{"Note": "slow down"}'), (200, "{}")] for i in range(0, 40, 3)})
    rows = api.fetch_attempts(plan(spark, 40), broken, partitions=7, clock=api.SimulatedClock()).collect()
    for feed, gap in (("series", 700), ("profile", 250)):
        starts = sorted(row["started_ms"] for row in rows if row["feed"] == feed)
        assert len(starts) >= 40 and min(b - a for a, b in zip(starts, starts[1:])) >= gap
    first = {(row["symbol"], row["feed"]): row["started_ms"] for row in rows if row["attempt"] == 1}
    repeated = [row for row in rows if row["attempt"] == 2]
    assert len(repeated) == 14 and all(row["started_ms"] > first[row["symbol"], row["feed"]] for row in repeated)


def test_a_late_worker_keeps_to_its_own_slots():
    tables = [api.Timetable(100, worker, 3) for worker in range(3)]
    starts = [table.next_start(now) for now in (0, 955, 960, 2000) for table in tables]
    assert len({start // 100 for start in starts}) == len(starts) and all(start % 100 == 0 for start in starts)


@pytest.mark.parametrize("replies, landed, attempts", [
    ([(429, '{"Note": "slow"}'), (200, '{"a": 1}')], (200, '{"a": 1}'), 2), ([(429, "{}")] * 3, (429, "{}"), 2),
    ([(None, "{}")], (None, "{}"), 1), ([(200, '{"a": ')], (200, '{"a": '), 1), ([(503, "<p>"), (200, "[1]")], (200, "[1]"), 2)])
def test_a_failed_request_is_repeated_once(spark, replies, landed, attempts):
    one = plan(spark, 1).where("feed = 'series'")
    rows = api.fetch_attempts(one, Flaky({"series/0": replies}), clock=api.SimulatedClock()).orderBy("attempt").collect()
    assert [row["attempt"] for row in rows] == list(range(1, attempts + 1))
    assert [(row["http_status"], row["body"]) for row in rows if row["landed"]] == [landed] and rows[-1]["landed"]


def test_a_half_landed_run_completes(spark, tmp_path, monkeypatch):
    replies = api.fetch_responses(plan(spark, 3), Flaky({}), clock=api.SimulatedClock()).cache()
    write_once = api.write_once

    def stops(session, base, write):
        if "series" in base:
            raise RuntimeError("stopped")
        return write_once(session, base, write)

    monkeypatch.setattr(api, "write_once", stops)
    with pytest.raises(RuntimeError):
        api.land_responses(replies, str(tmp_path), "run")
    monkeypatch.undo()
    for _ in range(2):
        folders = api.land_responses(replies, str(tmp_path), "run")
        assert spark.read.schema(api.LANDED_SCHEMA).json(folders).count() == 9
