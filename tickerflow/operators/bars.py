"""Trusted weekly bars, returns and the per-symbol time-series analytics.

``clean_weekly_bars`` reduces everything ever loaded to one bar per symbol
and week in a single aggregation: rows are grouped by (symbol, week) and
the kept row is chosen with ``min_by`` over a composite key, which Spark
computes partially on the map side, so repeated copies of the same bar
(re-sent history, retried files, a symbol fetched far more often than the
others) are collapsed before the shuffle.  After that step a symbol holds
at most one row per calendar week, so the per-symbol windows below work on
calendar-bounded partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import month_start, week_start
from tickerflow.functions.text import normalize_symbol

CLEAN_COLUMNS = ("symbol", "week_start", "date", "open", "high", "low", "close", "volume")


def clean_weekly_bars(loaded: DataFrame) -> DataFrame:
    """One bar per (symbol, week_start) from loaded bar rows with ``landed_at``.

    Symbols are trimmed and upper-cased; rows without symbol, date or any
    price are dropped.  Per (symbol, date) the first-landed row wins (least
    ``landed_at``, ``file_key``, ``line_no``); per week the latest date wins,
    so a partial mid-week bar yields to the week's final bar.
    """
    rows = (loaded
            .withColumn("symbol", normalize_symbol(F.col("symbol")))
            .where(F.col("symbol").isNotNull() & F.col("date").isNotNull()
                   & F.col("open").isNotNull() & F.col("high").isNotNull()
                   & F.col("low").isNotNull() & F.col("close").isNotNull())
            .withColumn("date", F.col("date").cast("date"))
            .withColumn("week_start", week_start(F.col("date"))))
    # Greatest date first, then first landed: one lexicographic minimum.
    key = F.struct(F.negative(F.unix_date("date")).alias("d"), "landed_at", "file_key", "line_no")
    row = F.struct("date", "open", "high", "low", "close", F.col("stock_volume").alias("volume"))
    best = rows.groupBy("symbol", "week_start").agg(F.min_by(row, key).alias("b"))
    return best.select("symbol", "week_start", *[F.col("b")[c].alias(c) for c in CLEAN_COLUMNS[2:]])


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("week_start")


def _rows(lo: int, hi: int) -> Window:
    return by_symbol().rowsBetween(lo, hi)


def weekly_returns(clean: DataFrame) -> DataFrame:
    """Close-to-close return against the symbol's previous bar (weeks may be skipped)."""
    with_prev = clean.select("symbol", "week_start", "close",
                             F.lag("close").over(by_symbol()).alias("prev_close"))
    ok = F.col("prev_close") > 0
    return with_prev.select(
        "symbol", "week_start", "close", "prev_close",
        F.when(ok, F.col("close") / F.col("prev_close") - 1).alias("ret"),
        F.when(ok, F.log(F.col("close") / F.col("prev_close"))).alias("log_ret"),
    )


def yearly_company_summary(clean: DataFrame) -> DataFrame:
    """Per symbol and calendar year: first open, last close, range, volume, weeks."""
    y = clean.withColumn("year", F.year("date"))
    out = y.groupBy("symbol", "year").agg(
        F.min_by("open", "date").alias("first_open"),
        F.max_by("close", "date").alias("last_close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("weeks"),
    )
    return out.withColumn(
        "year_return",
        F.when(F.col("first_open") > 0, F.col("last_close") / F.col("first_open") - 1))


def monthly_ohlc_rollup(clean: DataFrame) -> DataFrame:
    """Weekly bars rolled up to calendar months."""
    m = clean.withColumn("month", month_start(F.col("date")))
    return m.groupBy("symbol", "month").agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("weeks"),
    )


def moving_average_close(clean: DataFrame, weeks: int = 10) -> DataFrame:
    """Simple moving average of the close over the last ``weeks`` rows."""
    w = _rows(-(weeks - 1), 0)
    sma = F.when(F.count("close").over(w) == weeks, F.avg("close").over(w))
    out = clean.select("symbol", "week_start", "close", sma.alias("sma_10"))
    return out.withColumn("above", F.when(F.col("sma_10").isNotNull(), F.col("close") > F.col("sma_10")))


def rolling_52_week_range(clean: DataFrame) -> DataFrame:
    """High and low over the trailing 364 calendar days (gaps allowed).

    The distance below a high of zero is NULL.
    """
    w = (Window.partitionBy("symbol").orderBy(F.unix_date("week_start"))
         .rangeBetween(-363, 0))
    out = clean.select(
        "symbol", "week_start", "close",
        F.max("high").over(w).alias("high_52w"),
        F.min("low").over(w).alias("low_52w"),
        F.count(F.lit(1)).over(w).alias("weeks_in_window"),
    )
    return out.select("symbol", "week_start", "high_52w", "low_52w",
                      (1 - F.try_divide("close", "high_52w")).alias("pct_below_high"),
                      "weeks_in_window")


def annual_volatility(returns: DataFrame, min_returns: int = 10) -> DataFrame:
    """Sample standard deviation of weekly log returns per year, annualized by sqrt(52)."""
    r = returns.where(F.col("log_ret").isNotNull()).withColumn("year", F.year("week_start"))
    out = r.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("log_ret").alias("_sd"))
    return out.where(F.col("n") >= min_returns).select(
        "symbol", "year", "n", (F.col("_sd") * math.sqrt(52)).alias("volatility"))


def longest_up_streak(returns: DataFrame) -> DataFrame:
    """Longest run of consecutive rows with a positive return; earliest on ties."""
    up = F.coalesce(F.col("ret") > 0, F.lit(False))
    breaks = F.sum(F.when(up, 0).otherwise(1)).over(_rows(Window.unboundedPreceding, 0))
    tagged = returns.select("symbol", "week_start", up.alias("up"), breaks.alias("grp"))
    streaks = tagged.where("up").groupBy("symbol", "grp").agg(
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.min("week_start").alias("start_week"),
        F.max("week_start").alias("end_week"))
    best = streaks.groupBy("symbol").agg(F.min_by(
        F.struct("weeks", "start_week", "end_week"),
        F.struct(F.negative("weeks"), "start_week")).alias("s"))
    return best.select("symbol", "s.weeks", "s.start_week", "s.end_week")


def yearly_vwap(clean: DataFrame) -> DataFrame:
    """Volume-weighted average close per symbol and year (positive volumes only)."""
    v = clean.where(F.col("volume") > 0).withColumn("year", F.year("date"))
    out = v.groupBy("symbol", "year").agg(
        F.sum(F.col("close") * F.col("volume")).alias("_cv"), F.sum("volume").alias("volume"))
    return out.select("symbol", "year", (F.col("_cv") / F.col("volume")).alias("vwap"), "volume")


def missing_week_gaps(clean: DataFrame) -> DataFrame:
    """Runs of absent weeks between two weeks that have a bar."""
    nxt = F.lead("week_start").over(by_symbol())
    g = clean.select("symbol", "week_start", nxt.alias("_next"))
    days = F.datediff("_next", "week_start")
    return g.where(days > 7).select(
        "symbol", F.date_add("week_start", 7).alias("first_missing"),
        (F.floor(days / 7) - 1).cast("int").alias("missing_weeks"))


def stale_symbols(clean: DataFrame, max_lag_days: int = 28) -> DataFrame:
    """Symbols whose newest week lags the market's newest week by more than four weeks."""
    last = clean.groupBy("symbol").agg(F.max("week_start").alias("last_week"))
    latest = clean.agg(F.max("week_start").alias("_latest"))
    j = last.crossJoin(F.broadcast(latest))
    days = F.datediff("_latest", "last_week")
    return j.where(days > max_lag_days).select(
        "symbol", "last_week", F.floor(days / 7).cast("int").alias("weeks_behind"))


# Split ratios looked for, largest first, each matched within 10%.
SPLIT_RATIOS = (3.0, 2.0, 1.5)


def detect_stock_splits(clean: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Probable splits: previous close over this open close to 3, 2 or 1.5."""
    prev = F.lag("close").over(by_symbol())
    d = clean.select("symbol", "week_start", "open", prev.alias("_prev"))
    d = d.where((F.col("open") > 0) & F.col("_prev").isNotNull())
    obs = F.col("_prev") / F.col("open")
    ratio = None
    for r in SPLIT_RATIOS:
        hit = (obs >= r * (1 - tolerance)) & (obs <= r * (1 + tolerance))
        ratio = F.when(hit, F.lit(r)) if ratio is None else ratio.when(hit, F.lit(r))
    out = d.select("symbol", "week_start", obs.alias("observed"), ratio.alias("ratio"))
    return out.where(F.col("ratio").isNotNull())


def split_adjusted_prices(clean: DataFrame, splits: DataFrame) -> DataFrame:
    """Divide prices by the product of later split ratios; multiply volume by it.

    The product is formed from counts of each ratio, so it is exact.  Weeks
    are taken latest first, so that the later splits are counted in one pass.
    """
    s = splits.select("symbol", "week_start", "ratio")
    j = clean.join(s, ["symbol", "week_start"], "left")
    later = Window.partitionBy("symbol").orderBy(F.desc("week_start")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.lit(1.0)
    for r in SPLIT_RATIOS:
        n = F.coalesce(F.sum(F.when(F.col("ratio") == r, 1).otherwise(0)).over(later), F.lit(0))
        factor = factor * F.pow(F.lit(r), n)
    f = j.withColumn("factor", factor)
    return f.select(
        "symbol", "week_start", "factor",
        *[(F.col(c) / F.col("factor")).alias(f"adj_{c}") for c in ("open", "high", "low", "close")],
        (F.col("volume") * F.col("factor")).alias("adj_volume"),
    )


def adjusted_returns(adjusted: DataFrame) -> DataFrame:
    """Return over the previous row when it lies exactly one week earlier."""
    prev = F.lag("adj_close").over(by_symbol())
    prev_week = F.lag("week_start").over(by_symbol())
    r = adjusted.select("symbol", "week_start", "adj_close", prev.alias("_p"), prev_week.alias("_pw"))
    ok = (F.datediff("week_start", "_pw") == 7) & (F.col("_p") > 0)
    return r.where(ok).select("symbol", "week_start", (F.col("adj_close") / F.col("_p") - 1).alias("ret"))


def equal_weight_index(returns: DataFrame) -> DataFrame:
    """Mean return across symbols each week and the compounded index level from 100.

    The weekly table is bounded by the calendar, so the running product is a
    single ordered window over weeks.
    """
    wk = returns.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("constituents"), F.avg("ret").alias("mean_ret"))
    run = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return wk.withColumn("level", 100 * F.product(1 + F.col("mean_ret")).over(run))


def beta_to_index(returns: DataFrame, index: DataFrame, min_weeks: int = 26) -> DataFrame:
    """Beta and correlation of each symbol's returns against the index mean return."""
    m = index.select("week_start", F.col("mean_ret").alias("m"))
    j = returns.join(m, "week_start")
    out = j.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("ret", "m").alias("_cov"),
        F.var_samp("m").alias("_vm"),
        F.var_samp("ret").alias("_vr"),
        F.corr("ret", "m").alias("_corr"))
    out = out.where(F.col("n") >= min_weeks)
    return out.select(
        "symbol", "n",
        F.when(F.col("_vm") > 0, F.col("_cov") / F.col("_vm")).alias("beta"),
        F.when((F.col("_vm") > 0) & (F.col("_vr") > 0), F.col("_corr")).alias("corr"))


def relative_strength_rank(adjusted: DataFrame) -> DataFrame:
    """Percentile rank of each symbol's 52-week return within its week."""
    exact = (Window.partitionBy("symbol").orderBy(F.unix_date("week_start"))
             .rangeBetween(-364, -364))
    base = adjusted.select("symbol", "week_start", "adj_close",
                           F.first("adj_close").over(exact).alias("_base"),
                           F.count(F.lit(1)).over(exact).alias("_has"))
    r = base.where((F.col("_has") > 0) & (F.col("_base") > 0)).select(
        "symbol", "week_start", (F.col("adj_close") / F.col("_base") - 1).alias("r52"))
    return r.withColumn("pct_rank", F.percent_rank().over(
        Window.partitionBy("week_start").orderBy("r52")))


def bollinger_bands(clean: DataFrame, weeks: int = 20, width: float = 2.0) -> DataFrame:
    """Mean and population standard deviation of the last ``weeks`` closes."""
    w = _rows(-(weeks - 1), 0)
    b = clean.select("symbol", "week_start", "close",
                     F.count("close").over(w).alias("_n"),
                     F.avg("close").over(w).alias("mid"),
                     F.stddev_pop("close").over(w).alias("_sd"))
    b = b.where(F.col("_n") == weeks)
    upper = F.col("mid") + width * F.col("_sd")
    lower = F.col("mid") - width * F.col("_sd")
    return b.select("symbol", "week_start", "mid", upper.alias("upper"), lower.alias("lower"),
                    F.when(F.col("_sd") > 0, (F.col("close") - lower) / (upper - lower)).alias("pct_b"))


def return_outliers_mad(returns: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Returns whose robust z-score (median and MAD based) exceeds the threshold."""
    r = returns.where(F.col("ret").isNotNull()).select("symbol", "week_start", "ret")
    med = r.groupBy("symbol").agg(F.median("ret").alias("_m"))
    dev = r.join(med, "symbol").withColumn("_d", F.abs(F.col("ret") - F.col("_m")))
    mad = dev.groupBy("symbol").agg(F.median("_d").alias("_mad"))
    j = dev.join(mad, "symbol").where(F.col("_mad") > 0)
    z = (F.col("ret") - F.col("_m")) / (1.4826 * F.col("_mad"))
    return j.select("symbol", "week_start", "ret", z.alias("robust_z")).where(F.abs("robust_z") > threshold)


def volume_spikes(clean: DataFrame, base_rows: int = 26, threshold: float = 4.0) -> DataFrame:
    """Weeks whose log volume sits more than ``threshold`` deviations above the recent base."""
    v = clean.where(F.col("volume").isNotNull()).select(
        "symbol", "week_start", "volume", F.log(F.col("volume") + 1).alias("_lv"))
    w = _rows(-base_rows, -1)
    s = v.select("symbol", "week_start", "volume", "_lv",
                 F.count("_lv").over(w).alias("_n"),
                 F.avg("_lv").over(w).alias("_mean"),
                 F.stddev_samp("_lv").over(w).alias("_sd"))
    s = s.where((F.col("_n") == base_rows) & (F.col("_sd") > 0))
    z = (F.col("_lv") - F.col("_mean")) / F.col("_sd")
    return s.select("symbol", "week_start", "volume", z.alias("z")).where(F.col("z") > threshold)


def top_weekly_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best and worst returns of every week; ties go to the smaller symbol."""
    r = returns.where(F.col("ret").isNotNull()).select("week_start", "symbol", "ret")
    up = Window.partitionBy("week_start").orderBy(F.col("ret").desc(), F.col("symbol"))
    down = Window.partitionBy("week_start").orderBy(F.col("ret").asc(), F.col("symbol"))
    ups = r.select("week_start", F.lit("up").alias("direction"),
                   F.row_number().over(up).alias("rank"), "symbol", "ret")
    downs = r.select("week_start", F.lit("down").alias("direction"),
                     F.row_number().over(down).alias("rank"), "symbol", "ret")
    return ups.unionByName(downs).where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def max_drawdown(adjusted: DataFrame) -> DataFrame:
    """Largest fall from a running peak of the adjusted close, with its weeks.

    There is no fall from a peak of zero.
    """
    upto = _rows(Window.unboundedPreceding, 0)
    before = _rows(Window.unboundedPreceding, -1)
    d = adjusted.select("symbol", "week_start", "adj_close",
                        F.max("adj_close").over(upto).alias("_peak"),
                        F.max("adj_close").over(before).alias("_prev_peak"))
    new_peak = F.col("_prev_peak").isNull() | (F.col("adj_close") > F.col("_prev_peak"))
    d = d.withColumn("_peak_week", F.last(F.when(new_peak, F.col("week_start")), ignorenulls=True).over(upto))
    d = d.withColumn("_dd", F.coalesce(1 - F.try_divide("adj_close", "_peak"), F.lit(0.0)))
    best = d.groupBy("symbol").agg(F.min_by(
        F.struct(F.col("_dd").alias("max_drawdown"), F.col("_peak_week").alias("peak_week"),
                 F.col("week_start").alias("trough_week")),
        F.struct(F.negative("_dd"), "week_start")).alias("b"))
    return best.select("symbol", "b.max_drawdown", "b.peak_week", "b.trough_week")


def ema_crossover_signals(clean: DataFrame, fast: int = 12, slow: int = 26) -> DataFrame:
    """Weeks where the fast exponential average of the close crosses the slow one.

    The averages are a recursion over each symbol's rows, which a window
    frame cannot express; each symbol's clean series (at most one row per
    calendar week) is processed as one pandas group.
    """
    import pandas as pd

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        e_fast = pdf["close"].ewm(alpha=2 / (fast + 1), adjust=False).mean()
        e_slow = pdf["close"].ewm(alpha=2 / (slow + 1), adjust=False).mean()
        diff = e_fast - e_slow
        prev = diff.shift(1)
        t = pd.Series(range(1, len(pdf) + 1), index=pdf.index)
        bull = (t >= slow + 1) & (prev <= 0) & (diff > 0)
        bear = (t >= slow + 1) & (prev >= 0) & (diff < 0)
        sig = pd.Series(None, index=pdf.index, dtype=object)
        sig[bull] = "bullish"
        sig[bear] = "bearish"
        out = pd.DataFrame({"symbol": pdf["symbol"], "week_start": pdf["week_start"],
                            "signal": sig, "ema_12": e_fast, "ema_26": e_slow})
        return out[sig.notna()]

    schema = "symbol string, week_start date, signal string, ema_12 double, ema_26 double"
    return (clean.select("symbol", "week_start", "close")
            .groupBy("symbol").applyInPandas(per_symbol, schema))
