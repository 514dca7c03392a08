"""Landing tables built from the load stage: typed rows tagged with their batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators.bars import clean_weekly_bars, weekly_returns
from tickerflow.operators.companies import latest_profile_per_symbol
from tickerflow.plans.landing_store import LandingStore, stage_store
from tickerflow.schemas import COMPANY_COLUMNS
from tickerflow.session import stored
from tickerflow.sources.tables import read_table

BAR_LANDING_COLUMNS = ("file_key", "line_no", "symbol", "date", "open", "high", "low",
                       "close", "stock_volume")
COMPANY_LANDING_COLUMNS = ("file_key", "record_no") + COMPANY_COLUMNS


def bar_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_lines", spread=True)


def company_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_files", spread=True)


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def stored_landing(spark: SparkSession, folder: str, store: LandingStore | None = None, bars: bool = True,
                   companies: bool = True) -> LandingStore:
    """A landing store that has taken every stage file of the feeds asked for.

    The store that all jobs over ``folder`` share is the default, so the
    stage is parsed once and later jobs read only the columns and batches
    they need.
    """
    shared, store = store is None, store or stage_store(spark, folder)
    if bars and not (shared and store.has("stock_info")):
        store.land_bars(bar_lines(spark, folder), run_log(spark, folder))
    if companies and not (shared and store.has("company_info")):
        store.land_companies(company_files(spark, folder), run_log(spark, folder))
    return store


def landing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of accepted bar files with the ``landed_at`` of their file and the ``batch_at`` of the load that takes it."""
    rows = stored_landing(spark, folder, companies=False).history("stock_info")
    return rows.select(*BAR_LANDING_COLUMNS, "batch_at", "landed_at")


def landing_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of accepted company files, likewise."""
    rows = stored_landing(spark, folder, bars=False).history("company_info")
    return rows.select(*COMPANY_LANDING_COLUMNS, "batch_at", "landed_at")


def rejected_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``file_key, first_bad, reason`` of the files that the landing of table ``name`` refused."""
    store = stored_landing(spark, folder, bars=name == "stock_info", companies=name == "company_info")
    return store.landed_files(name).where("reason is not null").select("file_key", "first_bad", "reason")


def loaded_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of accepted bar files, with the file's ``landed_at``."""
    return landing_bars(spark, folder).drop("batch_at")


def loaded_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of accepted company files, with the file's ``landed_at``."""
    return landing_companies(spark, folder).drop("batch_at")


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean weekly bars, stored: one row per symbol-week, far smaller than the
    loaded lines, and read several times by most analytics."""
    return clean_weekly_bars(loaded_bars(spark, folder)).transform(stored)


def returns(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_returns(clean_bars(spark, folder))


def latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return latest_profile_per_symbol(loaded_companies(spark, folder))


def drop_landed(df: DataFrame) -> DataFrame:
    return df.drop("landed_at") if "landed_at" in df.columns else df

