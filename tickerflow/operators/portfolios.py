"""Portfolios of symbols valued by weekly returns (``symbol, week_start, ret``).

Everything is keyed by symbol and week; only tables with one row per week, or
per list and week, are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.text import normalize_watch_symbol


def _level(ret: str, *keys: str) -> Column:
    """The value of 100 after compounding all returns so far."""
    so_far = Window.partitionBy(*keys).orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return 100 * F.product(1 + F.col(ret)).over(so_far)


def momentum_backtest(returns: DataFrame, ranks: DataFrame, index: DataFrame, least_rank: float = 0.9) -> DataFrame:
    """Hold, in equal shares, the symbols that ranked at least ``least_rank`` a week earlier.

    ``turnover`` is the share of symbols that the portfolio before did not
    hold; weeks without any holding have no row.
    """
    chosen = ranks.where(F.col("pct_rank") >= least_rank).select("symbol", F.date_add("week_start", 7).alias("week_start"))
    held = chosen.join(returns, ["symbol", "week_start"]).select(
        "symbol", "week_start", "ret",
        F.lag("week_start").over(Window.partitionBy("symbol").orderBy("week_start")).alias("_held_before"))
    weeks = held.select("week_start").distinct().select(
        "week_start", F.lag("week_start").over(Window.orderBy("week_start")).alias("_previous"))
    stayed = F.coalesce(F.col("_held_before") == F.col("_previous"), F.lit(False))
    weekly = held.join(weeks, "week_start").groupBy("week_start").agg(
        F.count("*").alias("holdings"), F.avg("ret").alias("ret"), F.avg((~stayed).cast("int")).alias("turnover"))
    return weekly.join(index.select("week_start", F.col("mean_ret").alias("market_ret")), "week_start").select(
        "week_start", "holdings", "ret", "market_ret", _level("ret").alias("level"), "turnover")


def watchlist_performance(entries: DataFrame, returns: DataFrame, index: DataFrame) -> DataFrame:
    """Mean return of every list in every week, over the symbols on it when the week began.

    An entry counts from ``added_at`` until ``removed_at``; repeated entries
    count once, and weeks in which no symbol of the list has a return have no
    row.
    """
    newest = index.agg(F.max("week_start").alias("_newest"))
    instant = F.expr("INTERVAL '0.000001' SECOND")
    first = F.next_day(F.date_sub((F.col("added_at") + F.expr("INTERVAL '1' DAY") - instant).cast("date"), 1), "MON")
    last = F.least((F.col("removed_at") - instant).cast("date"), "_newest")
    weeks = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL '7' DAY")))
    members = (entries.select("list_name", normalize_watch_symbol(F.col("symbol")).alias("symbol"), "added_at", "removed_at")
               .where("symbol IS NOT NULL").distinct().crossJoin(F.broadcast(newest))
               .select("list_name", "symbol", F.explode(weeks).alias("week_start")).distinct())
    weekly = members.join(returns.select("symbol", "week_start", "ret"), ["symbol", "week_start"], "left").groupBy(
        "list_name", "week_start").agg(
        F.count("*").alias("members"), F.count("ret").alias("priced"), F.avg("ret").alias("ret")).where("priced > 0")
    return weekly.join(index.select("week_start", F.col("mean_ret").alias("market_ret")), "week_start").select(
        "list_name", "week_start", "members", "priced", "ret", "market_ret", _level("ret", "list_name").alias("level"))


def watchlist_value_at_risk(entries: DataFrame, returns: DataFrame, one_in: int = 20) -> DataFrame:
    """Loss that the present symbols of a list exceeded in one week of ``one_in``, and the mean loss of those weeks.

    The portfolio return of a week is the mean over the symbols with a return
    in it.  Losses are positive.
    """
    present = entries.where("removed_at IS NULL").select(
        "list_name", normalize_watch_symbol(F.col("symbol")).alias("symbol")).where("symbol IS NOT NULL").distinct()
    debut = F.lag("week_start").over(Window.partitionBy("symbol").orderBy("week_start")).isNull().cast("int")
    weekly = present.join(returns.select("symbol", "week_start", "ret", debut.alias("_debut")), "symbol").groupBy(
        "list_name", "week_start").agg(F.avg("ret").alias("ret"), F.sum("_debut").alias("_debuts"))
    whole = Window.partitionBy("list_name")
    ranked = weekly.select(
        "list_name", "week_start", "ret", F.sum("_debuts").over(whole).alias("symbols"),
        F.count("*").over(whole).alias("weeks"), F.row_number().over(whole.orderBy("ret", "week_start")).alias("_place"))
    return ranked.where(F.col("_place") <= F.ceil(F.col("weeks") / one_in)).groupBy("list_name", "symbols", "weeks").agg(
        (0 - F.max("ret")).alias("var_95"), (0 - F.avg("ret")).alias("es_95"),
        F.min_by("week_start", "_place").alias("worst_week")).select(
        "list_name", "symbols", "weeks", "var_95", "es_95", "worst_week")
