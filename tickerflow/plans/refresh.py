"""One manual run, end to end: plan, fetch, land, transform, ingest and merge.

The order is the one the weekly pipeline follows.  Streams are drained
before the merge starts, so no file of this run is still on its way.  The
merge takes exactly the rows that this run landed and tags them with its
load time.
"""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.operators import star as S
from tickerflow.plans.landing_store import BAR_COLUMNS, COMPANY_LANDING
from tickerflow.plans.loads import STAR_TABLES
from tickerflow.plans.star_jobs import open_warehouse
from tickerflow.plans.steps import StepLedger
from tickerflow.plans.transform import transform
from tickerflow.schemas import RAW_DOC_SCHEMA
from tickerflow.session import durable, scratch_path
from tickerflow.sources import api
from tickerflow.sources.stored_tables import StoredTable, write_once
from tickerflow.sources.tables import read_table
from tickerflow.streaming import ingest as I


def fetch_log(spark: SparkSession, folder: str, transport: api.Transport, out_root: str, run_id: str,
              partitions: int = 2, clock: api.WallClock | api.SimulatedClock | None = None) -> DataFrame:
    """Fetch every planned request once for the run, land the last replies, and return all attempts.

    The attempts are stored before anything is landed.  So a run that is
    repeated asks for nothing twice and lands only what is missing.
    """
    plan = api.plan_requests(read_table(spark, folder, "watchlist_entries"),
                             read_table(spark, folder, "api_feeds"))
    attempts = api.fetch_attempts(plan, transport, partitions, clock=clock)
    log = spark.read.schema(attempts.schema).parquet(
        write_once(spark, f"{out_root.rstrip('/')}/fetch_log/{run_id}", attempts.write.parquet))
    api.land_responses(log.where("landed"), out_root, run_id)
    return log


def fetch_and_land(spark: SparkSession, folder: str, transport: api.Transport, out_root: str,
                   run_id: str, partitions: int = 2, clock: api.WallClock | api.SimulatedClock | None = None) -> DataFrame:
    """Fetch every planned request and land the bodies unchanged; returns the landed responses."""
    log = fetch_log(spark, folder, transport, out_root, run_id, partitions, clock)
    landed = api.land_responses(log.where("landed"), out_root, run_id)
    if not landed:
        return spark.createDataFrame([], api.LANDED_SCHEMA)
    return spark.read.schema(api.LANDED_SCHEMA).json(landed)


@F.pandas_udf(T.StringType())
def _without_repeated_keys(bodies: pd.Series) -> pd.Series:
    return bodies.map(api.normalize_body)


def as_raw_documents(landed: DataFrame, run_id: str) -> DataFrame:
    """Landed responses in the raw-document shape the transform reads; repeated keys keep their last value."""
    return landed.select(
        F.xxhash64(F.col("feed"), F.col("symbol"), F.lit(run_id)).alias("doc_id"),
        "object_key", "landed_at", F.col("symbol").alias("requested_symbol"),
        "http_status", _without_repeated_keys("body").alias("body"), "feed").select(*RAW_DOC_SCHEMA.fieldNames(), "feed")


def end_to_end_refresh(spark: SparkSession, folder: str, transport: api.Transport,
                       work_root: str | None = None, run_id: str = "manual-run",
                       load_at: datetime | None = None,
                       clock: api.WallClock | api.SimulatedClock | None = None, partitions: int = 2) -> DataFrame:
    """Run one refresh on top of the stored star; returns the rows each table held before and gained.

    All runs given the same ``work_root`` share its warehouse: the first
    builds the star from the landed stage, later ones add to it.  A run that
    failed goes on at the failed step when its ``run_id`` is given again, and
    a completed one adds nothing.
    """
    house = open_warehouse(spark, folder, f"{work_root.rstrip('/')}/warehouse" if work_root else None)
    house.merge_waiting()
    root = (work_root or scratch_path(spark, "refresh")).rstrip("/")
    steps = StepLedger(spark, root, run_id)
    _, batch = steps.once("start", at=load_at)
    landed = fetch_and_land(spark, folder, transport, f"{root}/raw", run_id, partitions, clock)

    def write_stage(path: str) -> None:
        docs = as_raw_documents(landed, run_id).transform(durable)
        transform(docs.where(F.col("feed") == "weekly_series").drop("feed"),
                  docs.where(F.col("feed") == "company_overview").drop("feed"), path, run_id)

    stage, _ = steps.once("stage", write_stage)
    run_log = read_table(spark, folder, "run_log")
    landing, _ = steps.once("landing", lambda path: I.ingest_csv_stage(spark, stage, run_log, path))
    bars, companies = (StoredTable(spark, f"{landing}/{name}/{name}", f"{columns}, landed_at timestamp_ntz").read()
                       for name, columns in (("stock_info", BAR_COLUMNS), ("company_info", COMPANY_LANDING)))
    steps.once("merge", lambda path: house.loader.merge(bars, companies, batch), at=batch)
    return _gains(house.loader.star(), batch)


def _gains(star: S.Star, batch: datetime) -> DataFrame:
    """Rows of each table before a batch was merged, added by it, and now."""
    mine, parts = F.lit(batch).cast("timestamp_ntz"), []
    for name, rows, column in zip(STAR_TABLES, (star.dim_date, star.dim_company, star.fact),
                                  ("first_batch_at", "first_batch_at", "batch_at")):
        parts.append(rows.agg(F.count("*").alias("rows_after"), F.count_if(F.col(column) == mine).alias("rows_added"))
                     .select(F.lit(name).alias("table_name"), (F.col("rows_after") - F.col("rows_added")).alias("rows_before"),
                             "rows_added", "rows_after"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
