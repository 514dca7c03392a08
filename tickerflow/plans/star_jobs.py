"""Warehouse load jobs and the reports that replay the insert-only merges."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.dates import week_start
from tickerflow.operators import star as S
from tickerflow.operators.batches import successful_loads
from tickerflow.plans.bar_jobs import LOADED_BARS_SQL
from tickerflow.operators.companies import company_profile_history
from tickerflow.operators.keys import assign_surrogate_keys
from tickerflow.operators.restatement import audit_against_source
from tickerflow.plans.landing import (clean_bars, landing_bars, landing_companies, loaded_bars, loaded_companies, run_log,
                                      stored_landing)
from tickerflow.plans.landing_store import LandingStore, stage_store
from tickerflow.plans.loads import Warehouse, merge_landed_batch, write_star
from tickerflow.schemas import BAR_MEASURES, COMPANY_COLUMNS, COMPANY_LENGTH_LIMITS
from tickerflow.session import durable, scratch_path
from tickerflow.sources.raw_documents import (flatten_company_overviews, flatten_weekly_series, validate_overview_documents,
                                              validate_series_documents)
from tickerflow.sources.stored_tables import write_once
from tickerflow.sources.tables import read_table

#: The name of the batch made of what failed runs left behind; it comes after every load.
RECOVERY_BATCH = datetime(9999, 12, 31)


def _landings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Landing rows of both feeds; each is derived from checkpointed parses, so reuse is cheap."""
    return landing_bars(spark, folder), landing_companies(spark, folder)


def replayed_star(spark: SparkSession, folder: str, dedupe: bool = False,
                  out_root: str | None = None) -> S.Star:
    """The stored star after every batch has been merged, written under ``out_root``."""
    bars, companies = _landings(spark, folder)
    star = S.replay_star(bars, companies, dedupe)
    return write_star(star, _new_folder(spark, out_root, "star"))


def _new_folder(spark: SparkSession, out_root: str | None, name: str) -> str:
    """A folder for tables built from scratch: always a new one, as nothing stored is replaced."""
    return f"{out_root.rstrip('/')}/{name}-{uuid.uuid4().hex}" if out_root else scratch_path(spark, name)


FACT_OUTPUT = ("company_id", "date_id", "symbol", "name", "market_capitalization", "date",
               *BAR_MEASURES)


def initial_load_star(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Dimensions and fact built from scratch out of the earliest load batch."""
    bars, companies = _landings(spark, folder)
    star = write_star(S.initial_load(bars, companies), _new_folder(spark, out_root, "initial"))
    return S.fact_with_dimensions(star).select(
        "company_id", "date_id", "symbol", "name", "market_capitalization", "date",
        "day_of_week", *BAR_MEASURES)


def open_warehouse(spark: SparkSession, folder: str, out_root: str | None) -> Warehouse:
    """The warehouse at ``out_root`` with all stage files landed; without a root a new one over the shared landing."""
    if out_root:
        house = Warehouse(spark, out_root)
        stored_landing(spark, folder, house.landing)
        return house
    return Warehouse(spark, scratch_path(spark, "warehouse"), stored_landing(spark, folder))


def incremental_load_star(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Final fact rows after merging every batch, with the batch that inserted each.

    Given the same ``out_root`` again, a run lands only files it has not seen,
    merges only batches with rows that wait, and completes what an earlier run
    left undone.  Bars without a company are reported in the table
    ``dropped_bars`` beside the star.
    """
    house = open_warehouse(spark, folder, out_root)
    house.merge_waiting()
    return S.fact_with_dimensions(house.loader.star()).select(*FACT_OUTPUT, "batch_at")


def incremental_merge_one_batch(spark: SparkSession, folder: str, batch=None, out_root: str | None = None) -> DataFrame:
    """The weekly load: merge one landed batch into the stored star; rows added to and held by each table.

    ``batch`` is the time of a load and defaults to the latest one.  All
    earlier batches are merged first where the warehouse lacks them.  Without
    any batch all counts are zero.
    """
    house = open_warehouse(spark, folder, out_root)
    batches = house.store.waiting_batches()
    batch = batch or max(batches, default=None)
    house.merge_waiting(max((b for b in batches if batch is not None and b < batch), default=datetime.min))
    added = {} if batch is None else merge_landed_batch(house.loader, house.store, batch)
    rows = [(table, added.get("fact" if table.startswith("fact") else table, 0), held)
            for table, held in S.table_counts(house.loader.star()).collect()]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, row_count bigint")


def store_landing_tables(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Land both stage feeds once; per table and load batch the files, rows and symbols held."""
    store = stored_landing(spark, folder, LandingStore(spark, out_root) if out_root else None)
    return reduce(DataFrame.unionByName, [
        store.history(name).groupBy(F.lit(name).alias("table_name"), "batch_at").agg(
            F.count_distinct("file_key").alias("files"), F.count("*").alias("row_count"),
            F.count_distinct("symbol").alias("symbols")) for name in store.tables])


def restate_star(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Apply price revisions, add missed bars and remove duplicate facts in the stored star; returns every change."""
    house = open_warehouse(spark, folder, out_root)
    house.merge_waiting()
    return house.restate()


def audit_star_against_source(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Stored facts that are missing, unknown, different or repeated against the newest API reports."""
    house = open_warehouse(spark, folder, out_root)
    house.merge_waiting()
    docs = read_table(spark, folder, "series_docs", spread=True)
    return audit_against_source(house.loader.star(), durable(flatten_weekly_series(docs)), docs)


def recover_failed_runs(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Merge the raw documents that failed runs left behind, with the landed rows no load took; returns the facts gained.

    They form one further batch after the last.  Rejected documents and
    company rows over a length limit are listed in ``recovery_rejects``, and
    the raw objects taken in ``consumed_objects``, both beside the star.
    """
    house = open_warehouse(spark, folder, out_root)
    house.merge_waiting()
    series, overviews = (read_table(spark, folder, name, spread=True) for name in ("series_docs", "overview_docs"))
    bars = flatten_weekly_series(series).select("symbol", F.col("date").cast("timestamp_ntz").alias("date"), "open", "high",
                                                "low", "close", F.col("volume").alias("stock_volume"))
    over_long = reduce(Column.__or__, [F.coalesce(F.length(name) > limit, F.lit(False))
                                       for name, limit in COMPANY_LENGTH_LIMITS.items()])
    companies = durable(flatten_company_overviews(overviews).withColumn("over_long", over_long))
    rejected = (validate_series_documents(series).where("not accepted").select(F.lit("weekly_series").alias("feed"), "doc_id", "reason")
                .unionByName(validate_overview_documents(overviews).where("not accepted")
                             .select(F.lit("company_overview").alias("feed"), "doc_id", "reason"))
                .unionByName(companies.where("over_long").select(F.lit("company_overview").alias("feed"), "doc_id",
                                                                 F.lit("length").alias("reason"))))
    write_once(spark, f"{house.loader.root}/recovery_rejects", rejected.write.parquet)
    waiting = {name: house.landing.history(name).where("batch_at is null") for name in house.landing.tables}
    house.loader.merge(bars.unionByName(waiting["stock_info"].select(*bars.columns)),
                       companies.where("not over_long").select(*COMPANY_COLUMNS)
                       .unionByName(waiting["company_info"].select(*COMPANY_COLUMNS)), RECOVERY_BATCH)
    consumed = series.select("object_key").unionByName(overviews.select("object_key"))
    write_once(spark, f"{house.loader.root}/consumed_objects", consumed.write.parquet)
    gained = S.fact_with_dimensions(house.loader.star()).where(F.col("batch_at") == F.lit(RECOVERY_BATCH).cast("timestamp_ntz"))
    return gained.select("symbol", "name", "market_capitalization", "date", *BAR_MEASURES)


def build_versioned_star(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Weekly prices with the company profile known at the time, from a star whose companies have versions."""
    root = _new_folder(spark, out_root, "versioned")
    clean, history = clean_bars(spark, folder), company_profile_history(loaded_companies(spark, folder))
    versions = assign_surrogate_keys(history, "company_version_id", ["symbol", "version"])
    dates = clean.select("date").distinct()
    dates = assign_surrogate_keys(dates.select("date", *S.date_parts(F.col("date"))), "date_id", ["date"])
    tables = {}
    for name, rows in (("dim_company", versions), ("dim_date", dates)):
        rows.write.parquet(f"{root}/{name}")
        tables[name] = spark.read.parquet(f"{root}/{name}")
    versions = tables["dim_company"]
    # Of the versions that began before the day ended, the last; failing that, the first of all.
    ended = F.date_add("date", 1).cast("timestamp_ntz")
    known = (F.col("valid_from") < ended) & (F.col("valid_to").isNull() | (F.col("valid_to") >= ended))
    predates = (F.col("version") == 1) & ~(F.col("valid_from") < ended)
    spans = versions.select("symbol", "company_version_id", "version", "valid_from", "valid_to")
    fact = (clean.join(S.broadcast_checked(spans), "symbol").where(known | predates)
            .join(tables["dim_date"].select("date_id", "date"), "date")
            .select("company_version_id", "date_id", "week_start", predates.alias("predates"), "open", "high", "low", "close", "volume"))
    fact.write.parquet(f"{root}/fact_weekly_stock_price")
    return (spark.read.parquet(f"{root}/fact_weekly_stock_price").join(versions, "company_version_id")
            .join(tables["dim_date"].select("date_id", "date"), "date_id")
            .select("symbol", "week_start", "date", "version", "predates", "name", "exchange", "sector", "industry",
                    "open", "high", "low", "close", "volume"))


def incremental_load_dedupe(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The replay with one profile per new symbol and one fact row per new key."""
    star = replayed_star(spark, folder, True, out_root)
    return S.fact_with_dimensions(star).select(*FACT_OUTPUT, "batch_at")


def star_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.table_counts(replayed_star(spark, folder))


def year_slice_weekly_bars(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Fact rows of one calendar year, read from the star (repeats stay)."""
    star = replayed_star(spark, folder)
    dates = star.dim_date.where(F.col("year") == year).select("date_id", "date")
    comp = star.dim_company.select("company_id", "symbol", "name")
    return (star.fact.where(F.col("year") == year).join(F.broadcast(dates), "date_id").join(comp, "company_id")
            .select("symbol", "name", "date", *BAR_MEASURES))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Observed bar dates with calendar parts (not a full calendar)."""
    d = loaded_bars(spark, folder).select("date").where(F.col("date").isNotNull()).distinct()
    return d.select("date", *S.date_parts(F.col("date")))


def build_dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct profiles of each symbol's earliest batch (NULL batch last)."""
    c = landing_companies(spark, folder).where(F.col("symbol").isNotNull())
    order = F.struct(F.col("batch_at").isNull(), F.col("batch_at"))
    first = c.groupBy("symbol").agg(F.min(order).alias("_o"))
    own = c.join(first, "symbol").where(
        F.struct(F.col("batch_at").isNull(), F.col("batch_at")) == F.col("_o"))
    return own.select(*COMPANY_COLUMNS, F.col("batch_at").alias("first_batch_at")).distinct()


def multi_profile_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols owning two or more dimension rows."""
    dim = S.replay_dim_company(landing_companies(spark, folder)).where(F.col("symbol").isNotNull())
    out = dim.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_distinct("market_capitalization").alias("distinct_caps"),
        F.min("first_batch_at").alias("first_batch_at"))
    return out.where(F.col("profiles") >= 2)


def duplicate_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys stored more than once, with whether the copies agree."""
    star = replayed_star(spark, folder)
    m = F.struct(*[F.col(c) for c in BAR_MEASURES])
    dup = star.fact.groupBy("company_id", "date_id").agg(
        F.count(F.lit(1)).alias("copies"), (F.size(F.collect_set(m)) == 1).alias("identical"))
    dup = dup.where(F.col("copies") >= 2)
    comp = star.dim_company.select("company_id", "symbol", "name", "market_capitalization")
    return (dup.join(comp, "company_id").join(star.dim_date.select("date_id", "date"), "date_id")
            .select("symbol", "name", "market_capitalization", "date", "copies", "identical"))


def superseded_midweek_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks where a company's facts carry two or more dates."""
    star = replayed_star(spark, folder)
    f = S.fact_with_dimensions(star).withColumn("week_start", week_start(F.col("date")))
    out = f.groupBy("symbol", "week_start").agg(
        F.count_distinct("date").alias("dates"), F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"))
    return out.where(F.col("dates") >= 2)


def _symbol_first_batches(companies: DataFrame) -> DataFrame:
    return (S.landed(companies).where(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.min("batch_at").alias("_sym_batch")))


def dropped_bars(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Per batch and symbol: bars whose symbol no stored company carries after the batch's merge."""
    b = S.landed(bars)
    first = _symbol_first_batches(companies)
    date_first = (b.where(F.col("date").isNotNull()).groupBy("date")
                  .agg(F.min("batch_at").alias("_date_batch")))
    j = b.join(S.broadcast_checked(first), "symbol", "left").join(date_first, "date", "left")
    gone = j.where(F.col("_sym_batch").isNull() | (F.col("_sym_batch") > F.col("batch_at")))
    return gone.groupBy("batch_at", "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("_date_batch") == F.col("batch_at"), 1)).alias("dates_added"))


def dropped_bars_without_company(spark: SparkSession, folder: str) -> DataFrame:
    """Bars the fact join drops because no stored company carries their symbol yet."""
    bars, companies = _landings(spark, folder)
    return dropped_bars(bars, companies)


def price_revisions_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Later bars for a stored (company, date) whose values differ from every stored row."""
    bars, companies = _landings(spark, folder)
    first = _symbol_first_batches(companies)
    e = (S.landed(bars).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
         .join(S.broadcast_checked(first), "symbol").where(F.col("batch_at") >= F.col("_sym_batch"))
         .select("symbol", "date", *BAR_MEASURES, "batch_at"))
    owners = e.groupBy("symbol", "date").agg(F.min("batch_at").alias("_owner"))
    e = e.join(owners, ["symbol", "date"])
    stored = e.where(F.col("batch_at") == F.col("_owner")).drop("_owner", "batch_at")
    later = e.where(F.col("batch_at") > F.col("_owner")).drop("_owner")
    s_alias = stored.select("symbol", "date", *[F.col(c).alias(f"s_{c}") for c in BAR_MEASURES])
    cond = (later["symbol"] == s_alias["symbol"]) & (later["date"] == s_alias["date"])
    for c in BAR_MEASURES:
        cond = cond & later[c].eqNullSafe(s_alias[f"s_{c}"])
    changed = later.join(s_alias, cond, "left_anti")
    stored_close = stored.groupBy("symbol", "date").agg(F.min("close").alias("stored_close"))
    rows_per_symbol = (S.replay_dim_company(companies).where(F.col("symbol").isNotNull())
                       .select("symbol", "company_id"))
    out = changed.join(stored_close, ["symbol", "date"]).join(S.broadcast_checked(rows_per_symbol), "symbol")
    return out.select("batch_at", "symbol", "date",
                      *[F.col(c).alias(f"new_{c}") for c in ("open", "high", "low", "close")],
                      F.col("stock_volume").alias("new_volume"), "stored_close")


def profile_drift_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Later profiles of a stored symbol that match no stored profile; reported only."""
    companies = landing_companies(spark, folder)
    dim = S.replay_dim_company(companies).where(F.col("symbol").isNotNull())
    others = [c for c in COMPANY_COLUMNS if c != "symbol"]
    stored = dim.groupBy("symbol").agg(
        F.min("first_batch_at").alias("_sym_batch"),
        F.collect_list(F.struct(*[F.col(c) for c in others])).alias("_stored"))
    cand = (S.landed(companies).where(F.col("symbol").isNotNull())
            .select(*COMPANY_COLUMNS, "batch_at").distinct()
            .join(S.broadcast_checked(stored), "symbol").where(F.col("batch_at") > F.col("_sym_batch")))

    def matches(c):
        return lambda s: s[c].eqNullSafe(F.col(c))

    def matches_all(s):
        cond = None
        for c in others:
            e = s[c].eqNullSafe(F.col(c))
            cond = e if cond is None else cond & e
        return cond

    changed = F.filter(
        F.array(*[F.when(~F.exists("_stored", matches(c)), F.lit(c)) for c in others]),
        lambda x: x.isNotNull())
    return cand.where(~F.exists("_stored", matches_all)).select(
        "batch_at", "symbol", "name", "market_capitalization", changed.alias("changed"))


def retire_loaded_batch(spark: SparkSession, folder: str, cutoff=None,
                        landing_root: str | None = None) -> DataFrame:
    """Land both feeds, retire every batch at or before ``cutoff`` and return what remains.

    ``cutoff`` defaults to the last successful load.  Retiring records the
    batches in a ``retired_batches`` table under ``landing_root``; readers of
    live rows exclude them, so rows that land while a merge runs are never lost.
    """
    store = stage_store(spark, folder, landing_root or scratch_path(spark, "landing"))
    stored_landing(spark, folder)
    if cutoff is None:
        cutoff = successful_loads(run_log(spark, folder)).agg(F.max("load_at")).first()[0]
    store.retire_through(cutoff)
    return store.bars().select("file_key", "line_no", "batch_at")


# DuckDB statement of the observed-date dimension, used as an independent check.
BUILD_DIM_DATE_SQL = "WITH " + LOADED_BARS_SQL + """
SELECT DISTINCT date, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       CAST(day(date) AS BIGINT) AS day, CAST(dayofweek(date) AS BIGINT) AS day_of_week
FROM loaded_bars WHERE date IS NOT NULL"""
