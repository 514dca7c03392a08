"""Stock research over returns, prices and profiles: attribution, screening and signal studies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import week_start
from tickerflow.functions.text import normalize_symbol

HORIZONS = (1, 4, 13)
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def market_return_attribution(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """What each sector added to its market's weekly return, companies weighted by capitalization at the time.

    A return takes the symbol's last profile with a capitalization above 0 and
    a currency that landed by the beginning of its week.  Each currency is a
    market of its own.  Profiles are folded to one per symbol and week before
    they are carried forward, so a symbol that is fetched very often costs at
    most one row a week.
    """
    landed = F.col("landed_at")
    monday = week_start(landed)
    usable = F.when(landed == monday.cast("timestamp_ntz"), monday).otherwise(F.date_add(monday, 7))
    profiles = (companies.withColumn("symbol", normalize_symbol(F.col("symbol")))
                .where("symbol is not null and market_capitalization > 0 and currency is not null and landed_at is not null")
                .groupBy("symbol", usable.alias("week_start")).agg(F.max_by(
                    F.struct("currency", "sector", F.col("market_capitalization").cast("double").alias("cap")),
                    F.struct("landed_at", "file_key", "record_no")).alias("profile")))
    weeks = returns.where("ret is not null").select("symbol", "week_start", "ret").join(
        profiles, ["symbol", "week_start"], "full")
    so_far = Window.partitionBy("symbol").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (weeks.withColumn("profile", F.last("profile", ignorenulls=True).over(so_far))
             .where("ret is not null and profile is not null").select("week_start", "ret", "profile.*"))
    sectors = known.groupBy("currency", "sector", "week_start").agg(
        F.count("*").alias("companies"), F.sum("cap").alias("_cap"), F.sum(F.col("cap") * F.col("ret")).alias("_gain"))
    market = Window.partitionBy("currency", "week_start")
    total = F.sum("_cap").over(market)
    return sectors.select("currency", "sector", "week_start", "companies", (F.col("_cap") / total).alias("weight"),
                          (F.col("_gain") / F.col("_cap")).alias("ret"), (F.col("_gain") / total).alias("contribution"),
                          (F.sum("_gain").over(market) / total).alias("market_ret"))


def screen_companies(profiles: DataFrame, strength: DataFrame) -> DataFrame:
    """Marks from 0 to 1 of every company within its sector for value, income, calm and momentum, and their mean.

    ``profiles`` has one row per symbol with the text fields ``pe_ratio``,
    ``dividend_yield`` and ``beta``; anything but a plain decimal number, and a
    price-earnings ratio not above 0, is missing.  ``strength`` has the
    52-week return ``r52`` of every symbol and week, of which the latest counts.
    """
    def number(name: str) -> Column:
        return F.when(F.col(name).rlike(PLAIN_NUMBER), F.col(name).try_cast("double"))

    latest = strength.groupBy("symbol").agg(F.max_by("r52", "week_start").alias("momentum"))
    ratio = number("pe_ratio")
    valued = profiles.join(latest, "symbol", "left").select(
        "symbol", "name", "sector", (-F.when(ratio > 0, ratio)).alias("value"), number("dividend_yield").alias("income"),
        (-number("beta")).alias("calm"), "momentum")
    traits = ("value", "income", "calm", "momentum")

    def mark(name: str) -> Column:
        among = Window.partitionBy("sector", F.col(name).isNull()).orderBy(name)
        return F.when(F.col(name).isNotNull(), F.percent_rank().over(among)).alias(name)

    marked = valued.select("symbol", "name", "sector", *[mark(name) for name in traits])
    given = F.filter(F.array(*traits), lambda x: x.isNotNull())
    total = F.aggregate(given, F.lit(0.0), lambda a, x: a + x)
    return marked.withColumn("score", F.when(F.size(given) > 0, total / F.size(given)))


def signal_event_study(signals: DataFrame, adjusted: DataFrame, index: DataFrame, horizons=HORIZONS) -> DataFrame:
    """How symbols did against the market some weeks after each kind of signal.

    ``signals`` has ``symbol, week_start, signal``.  The excess of an event is
    the growth of its adjusted price less that of the index over the same
    weeks; events without all four values, or with a first value not above 0,
    are left out of that horizon.
    """
    levels = index.select("week_start", "level")
    priced = adjusted.select("symbol", "week_start", F.col("adj_close").alias("price")).join(levels, "week_start")
    events = (signals.select("symbol", "week_start", "signal").join(priced, ["symbol", "week_start"])
              .where("price > 0 and level > 0")
              .withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in horizons]))))
    later = priced.select("symbol", F.col("week_start").alias("_week"), F.col("price").alias("_price"), F.col("level").alias("_level"))
    events = events.withColumn("_week", F.expr("date_add(week_start, 7 * horizon)")).join(later, ["symbol", "_week"])
    excess = F.round(F.col("_price") / F.col("price") - F.col("_level") / F.col("level"), 9)
    found = events.withColumn("excess", excess).where("excess is not null").groupBy("signal", "horizon").agg(
        F.count("*").alias("events"), F.avg("excess").alias("mean_excess"),
        F.avg((F.col("excess") > 0).cast("double")).alias("hit_rate"), F.stddev_samp("excess").alias("_dev"),
        (F.min("excess") < F.max("excess")).alias("_differ"))
    t_value = F.when(F.col("_differ"), F.col("mean_excess") / (F.col("_dev") / F.sqrt("events")))
    return found.select("signal", "horizon", "events", "mean_excess", "hit_rate", t_value.alias("t_value"))


def trading_signals(crossovers: DataFrame, spikes: DataFrame, bands: DataFrame) -> DataFrame:
    """All signals as ``symbol, week_start, signal``."""
    outside = F.when(F.col("pct_b") > 1, "above_band").when(F.col("pct_b") < 0, "below_band")
    return reduce(DataFrame.unionByName, [
        crossovers.select("symbol", "week_start", "signal"),
        spikes.select("symbol", "week_start", F.lit("volume_spike").alias("signal")),
        bands.select("symbol", "week_start", outside.alias("signal")).where("signal is not null")])
