"""Planning and fetching market-data API requests on executors.

A request plan is a DataFrame: every active watch-list symbol crossed with
the enabled feeds (a handful of rows, broadcast).  Fetching runs inside
``mapInPandas`` so requests are spread over executors.  The transport is a
plain callable ``(url) -> (status, body)`` supplied by the caller; the API key
is added by the transport at call time and never stored in a column.

All workers keep one timetable a feed.  Time is cut into slots as long as the
feed's least interval, and the slots are dealt to the workers in turn.  A
worker starts requests only when a slot of its own begins, so two starts are
never closer than the interval, however many workers there are and however
late one of them is.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.text import fill_url, normalize_watch_symbol
from tickerflow.schemas import API_MESSAGE_KEYS
from tickerflow.sources.stored_tables import write_once

Transport = Callable[[str], tuple]


def active_symbols(entries: DataFrame) -> DataFrame:
    """Distinct normalized symbols of active entries with their sorted list names."""
    active = entries.where(F.col("removed_at").isNull()).withColumn(
        "symbol", normalize_watch_symbol(F.col("symbol"))).where(F.col("symbol").isNotNull())
    return active.groupBy("symbol").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))


def plan_requests(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """One request per (active symbol, enabled feed) with the filled-in URL."""
    enabled = feeds.where(F.col("enabled")).select("feed", "api_function", "url_template",
                                                   "raw_prefix", "min_interval_ms")
    plan = active_symbols(entries).crossJoin(_broadcast_if_small(enabled))
    return plan.select("symbol", "feed",
                       fill_url(F.col("url_template"), F.col("api_function"), F.col("symbol")).alias("url"),
                       "lists", "raw_prefix", "min_interval_ms")


def _broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Broadcast a feed list only after checking it is a small table."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def normalize_body(body: str | None) -> str | None:
    """Re-serialize a JSON body so that a repeated key keeps only its last value."""
    try:
        return json.dumps(json.loads(body), ensure_ascii=False)
    except (ValueError, TypeError):
        return body


class WallClock:
    """Milliseconds since the fetch was planned; executors' clocks must agree."""

    def __init__(self):
        self.zero = time.time()

    def now(self) -> float:
        return (time.time() - self.zero) * 1000

    def wait_until(self, at: float) -> None:
        time.sleep(max(0.0, at - self.now()) / 1000)


class SimulatedClock:
    """A clock that jumps to the time waited for, to replay recorded replies without waiting."""

    def __init__(self):
        self.at = 0.0

    def now(self) -> float:
        return self.at

    def wait_until(self, at: float) -> None:
        self.at = max(self.at, at)


class Timetable:
    """The starts of one worker's requests to one feed."""

    def __init__(self, interval_ms: float | None, worker: int, workers: int):
        self.interval, self.worker, self.workers = interval_ms or 0, worker, workers
        self.turn, self.last = -1, -1

    def next_start(self, now: float) -> int:
        """The first own slot that begins at or after ``now`` and after the last start."""
        if self.interval <= 0:
            self.last = max(math.ceil(now), self.last + 1)
            return self.last
        self.turn = max(self.turn + 1, math.ceil((now / self.interval - self.worker) / self.workers))
        return int((self.worker + self.turn * self.workers) * self.interval)


def reply_failed(status: int | None, body: str | None) -> bool:
    """Whether a reply is worth another attempt: a bad status, broken JSON, or a message in place of data."""
    def refuse(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=refuse)
    except (ValueError, TypeError, RecursionError):
        return True
    return status not in (None, 200) or not isinstance(parsed, dict) or any(key in parsed for key in API_MESSAGE_KEYS)


def fetch_attempts(plan: DataFrame, transport: Transport, partitions: int = 1, attempts: int = 2,
                   clock: WallClock | SimulatedClock | None = None) -> DataFrame:
    """Fetch every planned request from ``partitions`` workers; one row per attempt.

    Adds ``attempt, started_ms, http_status, body, failed, landed, landed_at``
    to the plan.  A failed request is repeated until ``attempts`` were made.
    ``landed`` marks a request's last reply.  An attempt for which the
    transport returns None gives no row and is the last.
    """
    clock = clock or WallClock()

    def fetch(batches: Iterator) -> Iterator:
        worker, tables = TaskContext.get().partitionId(), {}
        for pdf in batches:
            rows = []
            for place, (url, feed, gap) in enumerate(zip(pdf["url"], pdf["feed"], pdf["min_interval_ms"])):
                table = tables.setdefault(feed, Timetable(None if pd.isna(gap) else float(gap), worker, partitions))
                for attempt in range(1, attempts + 1):
                    start = table.next_start(clock.now())
                    clock.wait_until(start)
                    reply = transport(url)
                    if reply is None:
                        break
                    rows.append([place, attempt, start, *reply, reply_failed(*reply), False, time.time()])
                    if not rows[-1][5]:
                        break
                if rows and rows[-1][0] == place:
                    rows[-1][6] = True
            columns = list(zip(*rows)) if rows else [()] * 8
            kinds = ("int32", "int64", "Int32", "object", "bool", "bool", "float64")
            made = {name: pd.array(column, kind) for name, column, kind in zip(ATTEMPT_COLUMNS, columns[1:], kinds)}
            yield pdf.iloc[list(columns[0])].assign(**made)

    schema = plan.schema.simpleString()[len("struct<"):-1] + "," + ",".join(f"{n}:{t}" for n, t in ATTEMPT_COLUMNS.items())
    return (plan.repartition(partitions, "symbol").mapInPandas(fetch, schema)
            .withColumn("landed_at", F.timestamp_seconds("fetched_epoch").cast("timestamp_ntz"))
            .drop("fetched_epoch"))


ATTEMPT_COLUMNS = {"attempt": "int", "started_ms": "bigint", "http_status": "int", "body": "string", "failed": "boolean",
                   "landed": "boolean", "fetched_epoch": "double"}


def fetch_responses(plan: DataFrame, transport: Transport, partitions: int = 1,
                    clock: WallClock | SimulatedClock | None = None) -> DataFrame:
    """The last reply to every planned request: the plan's rows plus status, unchanged body and time."""
    replies = fetch_attempts(plan, transport, partitions, clock=clock).where("landed")
    return replies.drop("attempt", "started_ms", "failed", "landed")


LANDED_SCHEMA = ("symbol string, feed string, object_key string, url string, http_status int, body string, "
                 "landed_at timestamp_ntz")


def land_responses(responses: DataFrame, root: str, run_id: str) -> list[str]:
    """Store every response under ``<root>/<raw_prefix><run_id>``; returns these folders, one per prefix.

    ``object_key`` names each response: its feed's prefix, the run, the feed
    and the symbol.  Bodies are kept to the character as strings of JSON
    lines.  A prefix that the run has landed already is left as it is, so a
    run that stopped between two prefixes completes when it is repeated.
    """
    prefix = F.coalesce("raw_prefix", F.lit(""))
    key = F.concat(prefix, F.lit(f"{run_id}/"), "feed", F.lit("/"), "symbol", F.lit(".json"))
    keyed = responses.withColumn("object_key", key).withColumn("_prefix", prefix)
    columns = ["symbol", "feed", "object_key", "url", "http_status", "body", "landed_at"]
    return [write_once(responses.sparkSession, f"{root.rstrip('/')}/{own}{run_id}",
                       keyed.where(F.col("_prefix") == own).select(*columns).write.json)
            for own, in keyed.select("_prefix").distinct().orderBy("_prefix").collect()]
