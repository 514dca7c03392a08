"""Stock research jobs: return attribution, company screening and the study of trading signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.text import normalize_symbol
from tickerflow.operators import bars, research
from tickerflow.plans.bar_jobs import adjusted_returns, relative_strength_rank
from tickerflow.plans.landing import clean_bars, loaded_companies
from tickerflow.session import durable
from tickerflow.sources import raw_documents
from tickerflow.sources.tables import read_table


def market_return_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """How much every sector contributed to each week's market return."""
    return research.market_return_attribution(adjusted_returns(spark, folder), loaded_companies(spark, folder))


def newest_profiles(docs: DataFrame) -> DataFrame:
    """The newest accepted profile document of every symbol, with the fields that stock selection reads as text."""
    accepted = raw_documents.flatten_company_overviews(docs).select("doc_id", "symbol", "name", "sector")
    extra = F.from_json("body", "PERatio string, DividendYield string, Beta string")
    fields = docs.select("doc_id", "landed_at", extra["PERatio"].alias("pe_ratio"),
                         extra["DividendYield"].alias("dividend_yield"), extra["Beta"].alias("beta"))
    rows = accepted.join(fields, "doc_id").withColumn("symbol", normalize_symbol(F.col("symbol"))).where("symbol is not null")
    newest = F.max_by(F.struct("name", "sector", "pe_ratio", "dividend_yield", "beta"), F.struct("landed_at", "doc_id"))
    return rows.groupBy("symbol").agg(newest.alias("newest")).select("symbol", "newest.*")


def screen_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Score every company within its sector from its newest profile and its prices."""
    profiles = newest_profiles(read_table(spark, folder, "overview_docs", spread=True))
    return research.screen_companies(profiles, relative_strength_rank(spark, folder))


def signal_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Excess returns 1, 4 and 13 weeks after each kind of trading signal."""
    clean = clean_bars(spark, folder)
    adjusted = durable(bars.split_adjusted_prices(clean, durable(bars.detect_stock_splits(clean))))
    signals = research.trading_signals(bars.ema_crossover_signals(clean), bars.volume_spikes(clean), bars.bollinger_bands(clean))
    return research.signal_event_study(signals, adjusted, durable(bars.equal_weight_index(bars.adjusted_returns(adjusted))))
