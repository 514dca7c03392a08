"""Analytics over loaded weekly bars (one job per report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import bars as B
from tickerflow.operators import companies as C
from tickerflow.plans.landing import clean_bars, landing_bars, latest_profiles, loaded_bars, rejected_files, returns
from tickerflow.session import durable, stored


def bulk_load_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Positional load of every accepted bar file (rejected files load nothing)."""
    return loaded_bars(spark, folder).drop("landed_at")


def clean_weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return clean_bars(spark, folder)


def weekly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns(spark, folder)


def yearly_company_summary(spark: SparkSession, folder: str) -> DataFrame:
    return B.yearly_company_summary(clean_bars(spark, folder))


def monthly_ohlc_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return B.monthly_ohlc_rollup(clean_bars(spark, folder))


def moving_average_close(spark: SparkSession, folder: str) -> DataFrame:
    return B.moving_average_close(clean_bars(spark, folder))


def rolling_52_week_range(spark: SparkSession, folder: str) -> DataFrame:
    return B.rolling_52_week_range(clean_bars(spark, folder))


def annual_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return B.annual_volatility(returns(spark, folder))


def longest_up_streak(spark: SparkSession, folder: str) -> DataFrame:
    return B.longest_up_streak(returns(spark, folder))


def yearly_vwap(spark: SparkSession, folder: str) -> DataFrame:
    return B.yearly_vwap(clean_bars(spark, folder))


def missing_week_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return B.missing_week_gaps(clean_bars(spark, folder))


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return B.stale_symbols(clean_bars(spark, folder))


def detect_stock_splits(spark: SparkSession, folder: str) -> DataFrame:
    return B.detect_stock_splits(clean_bars(spark, folder))


def _adjusted(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_bars(spark, folder)
    splits = B.detect_stock_splits(clean).transform(durable)
    return B.split_adjusted_prices(clean, splits).transform(stored)


def split_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _adjusted(spark, folder)


def adjusted_returns(spark: SparkSession, folder: str) -> DataFrame:
    return B.adjusted_returns(_adjusted(spark, folder))


def equal_weight_index(spark: SparkSession, folder: str) -> DataFrame:
    return B.equal_weight_index(adjusted_returns(spark, folder))


def beta_to_index(spark: SparkSession, folder: str) -> DataFrame:
    r = adjusted_returns(spark, folder).transform(durable)
    return B.beta_to_index(r, B.equal_weight_index(r))


def relative_strength_rank(spark: SparkSession, folder: str) -> DataFrame:
    return B.relative_strength_rank(_adjusted(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return B.max_drawdown(_adjusted(spark, folder))


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    return B.bollinger_bands(clean_bars(spark, folder))


def ema_crossover_signals(spark: SparkSession, folder: str) -> DataFrame:
    return B.ema_crossover_signals(clean_bars(spark, folder))


def return_outliers_mad(spark: SparkSession, folder: str) -> DataFrame:
    return B.return_outliers_mad(returns(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return B.volume_spikes(clean_bars(spark, folder))


def top_weekly_movers(spark: SparkSession, folder: str) -> DataFrame:
    return B.top_weekly_movers(returns(spark, folder))


def sector_weekly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return C.sector_weekly_performance(returns(spark, folder), latest_profiles(spark, folder))


def approx_return_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_return_percentiles(returns(spark, folder), latest_profiles(spark, folder))


def ohlc_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded bars whose prices and volume contradict each other."""
    b = loaded_bars(spark, folder)
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "stock_volume"))
    checks = [
        ("high_below_low", h < lo),
        ("open_outside", (o < lo) | (o > h)),
        ("close_outside", (c < lo) | (c > h)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("negative_volume", v < 0),
    ]
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    rules = F.filter(F.array(*names), lambda x: x.isNotNull())
    out = b.select("file_key", "line_no", "symbol", "date", rules.alias("rules"))
    return out.where(F.size("rules") > 0)


def sampled_bar_audit(spark: SparkSession, folder: str, seed: int = 42,
                      fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of loaded lines, decided by a hash of (file_key, line_no).

    The hash depends only on the row's key and the seed, so the sample does
    not change with partitioning or retries.
    """
    b = loaded_bars(spark, folder)
    h = F.xxhash64(F.lit(seed), F.col("file_key"), F.col("line_no"))
    u = (F.pmod(h, F.lit(1 << 40)).cast("double")) / float(1 << 40)
    return b.where(u < fraction).select("file_key", "line_no", "symbol", "date", "close")


def rejected_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_files(spark, folder, "stock_info")


def bar_landing(spark: SparkSession, folder: str) -> DataFrame:
    return landing_bars(spark, folder)


# ---- DuckDB statements of the same results, used as independent checks ----------------

# Positional load of the bar stage: split on commas, unquote, NULL tokens,
# strict typing and whole-file rejection.
LOADED_BARS_SQL = r"""
bar_split AS (
  SELECT file_key, line_no, landed_at, string_split(line, ',') AS f
  FROM bar_lines WHERE line_no > 1
), bar_vals AS (
  SELECT file_key, line_no, landed_at, len(f) AS width,
         list_transform(f, lambda x: CASE
           WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
             THEN replace(substr(x, 2, length(x) - 2), '""', '"')
           WHEN x IN ('', 'NULL', 'null') THEN NULL
           ELSE x END) AS v
  FROM bar_split
), bar_typed AS (
  SELECT file_key, line_no, landed_at, width, v,
         v[1] AS symbol,
         CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              THEN CAST(try_strptime(substr(v[2], 1, 10), '%Y-%m-%d') AS TIMESTAMP) END AS date,
         TRY_CAST(v[3] AS DOUBLE) AS open, TRY_CAST(v[4] AS DOUBLE) AS high,
         TRY_CAST(v[5] AS DOUBLE) AS low, TRY_CAST(v[6] AS DOUBLE) AS close,
         CASE WHEN regexp_full_match(v[7], '[+-]?[0-9]+') THEN TRY_CAST(v[7] AS BIGINT) END AS stock_volume
  FROM bar_vals
), bar_judged AS (
  SELECT *, (width <> 7
             OR (v[2] IS NOT NULL AND date IS NULL)
             OR (v[3] IS NOT NULL AND open IS NULL) OR (v[4] IS NOT NULL AND high IS NULL)
             OR (v[5] IS NOT NULL AND low IS NULL) OR (v[6] IS NOT NULL AND close IS NULL)
             OR (v[7] IS NOT NULL AND stock_volume IS NULL)) AS bad
  FROM bar_typed
), loaded_bars AS (
  SELECT file_key, line_no, landed_at, symbol, date, open, high, low, close, stock_volume
  FROM bar_judged
  WHERE file_key NOT IN (SELECT file_key FROM bar_judged WHERE bad)
)"""

# One bar per symbol and week: first-landed per date, then the week's latest date.
CLEAN_BARS_SQL = LOADED_BARS_SQL + r""",
bar_rows AS (
  SELECT upper(trim(symbol)) AS symbol, CAST(date AS DATE) AS date, open, high, low, close,
         stock_volume AS volume, landed_at, file_key, line_no
  FROM loaded_bars
  WHERE upper(trim(symbol)) <> '' AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL
), bar_firsts AS (
  SELECT * FROM bar_rows
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at, file_key, line_no) = 1
), clean_weekly_bars AS (
  SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week_start, date, open, high, low, close, volume
  FROM bar_firsts
  QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('week', date) ORDER BY date DESC) = 1
), weekly_returns AS (
  SELECT symbol, week_start, close, prev_close,
         CASE WHEN prev_close > 0 THEN close / prev_close - 1 END AS ret,
         CASE WHEN prev_close > 0 THEN ln(close / prev_close) END AS log_ret
  FROM (SELECT symbol, week_start, close,
               lag(close) OVER (PARTITION BY symbol ORDER BY week_start) AS prev_close
        FROM clean_weekly_bars)
)"""

BULK_LOAD_BARS_SQL = "WITH " + LOADED_BARS_SQL + """
SELECT file_key, line_no, symbol, date, open, high, low, close, stock_volume FROM loaded_bars"""

CLEAN_WEEKLY_BARS_SQL = "WITH " + CLEAN_BARS_SQL + "\nSELECT * FROM clean_weekly_bars"

WEEKLY_RETURNS_SQL = "WITH " + CLEAN_BARS_SQL + "\nSELECT * FROM weekly_returns"

YEARLY_COMPANY_SUMMARY_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, arg_min(open, date) AS first_open,
       arg_max(close, date) AS last_close, max(high) AS high, min(low) AS low,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS weeks,
       CASE WHEN arg_min(open, date) > 0 THEN arg_max(close, date) / arg_min(open, date) - 1 END AS year_return
FROM clean_weekly_bars GROUP BY symbol, year(date)"""

MONTHLY_OHLC_ROLLUP_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS weeks
FROM clean_weekly_bars GROUP BY symbol, date_trunc('month', date)"""

MOVING_AVERAGE_CLOSE_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, week_start, close, sma_10, CASE WHEN sma_10 IS NOT NULL THEN close > sma_10 END AS above
FROM (SELECT symbol, week_start, close,
             CASE WHEN count(*) OVER w = 10 THEN avg(close) OVER w END AS sma_10
      FROM clean_weekly_bars
      WINDOW w AS (PARTITION BY symbol ORDER BY week_start ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))"""

ROLLING_52_WEEK_RANGE_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT a.symbol, a.week_start, max(b.high) AS high_52w, min(b.low) AS low_52w,
       1 - any_value(a.close) / max(b.high) AS pct_below_high, count(*) AS weeks_in_window
FROM clean_weekly_bars a JOIN clean_weekly_bars b
  ON a.symbol = b.symbol AND b.week_start > a.week_start - INTERVAL 364 DAY AND b.week_start <= a.week_start
GROUP BY a.symbol, a.week_start"""

ANNUAL_VOLATILITY_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, CAST(year(week_start) AS INTEGER) AS year, count(*) AS n, stddev_samp(log_ret) * sqrt(52) AS volatility
FROM weekly_returns WHERE log_ret IS NOT NULL
GROUP BY symbol, year(week_start) HAVING count(*) >= 10"""

YEARLY_VWAP_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, sum(close * volume) / sum(volume) AS vwap,
       CAST(sum(volume) AS BIGINT) AS volume
FROM clean_weekly_bars WHERE volume > 0 GROUP BY symbol, year(date)"""

MISSING_WEEK_GAPS_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, CAST(week_start + INTERVAL 7 DAY AS DATE) AS first_missing,
       CAST((nxt - week_start) / 7 - 1 AS INTEGER) AS missing_weeks
FROM (SELECT symbol, week_start, lead(week_start) OVER (PARTITION BY symbol ORDER BY week_start) AS nxt
      FROM clean_weekly_bars) WHERE nxt - week_start > 7"""

STALE_SYMBOLS_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, last_week, CAST((latest - last_week) // 7 AS INTEGER) AS weeks_behind
FROM (SELECT symbol, max(week_start) AS last_week FROM clean_weekly_bars GROUP BY symbol),
     (SELECT max(week_start) AS latest FROM clean_weekly_bars)
WHERE latest - last_week > 28"""

DETECT_STOCK_SPLITS_SQL = "WITH " + CLEAN_BARS_SQL + """,
obs AS (SELECT symbol, week_start, prev / open AS observed
        FROM (SELECT symbol, week_start, open, lag(close) OVER (PARTITION BY symbol ORDER BY week_start) AS prev
              FROM clean_weekly_bars) WHERE open > 0 AND prev IS NOT NULL)
SELECT symbol, week_start, observed,
       CASE WHEN observed BETWEEN 3 * 0.9 AND 3 * 1.1 THEN 3.0
            WHEN observed BETWEEN 2 * 0.9 AND 2 * 1.1 THEN 2.0
            WHEN observed BETWEEN 1.5 * 0.9 AND 1.5 * 1.1 THEN 1.5 END AS ratio
FROM obs WHERE ratio IS NOT NULL"""

TOP_WEEKLY_MOVERS_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT week_start, direction, CAST(rank AS INTEGER) AS rank, symbol, ret FROM (
  SELECT week_start, 'up' AS direction, row_number() OVER (PARTITION BY week_start ORDER BY ret DESC, symbol) AS rank, symbol, ret
  FROM weekly_returns WHERE ret IS NOT NULL
  UNION ALL
  SELECT week_start, 'down', row_number() OVER (PARTITION BY week_start ORDER BY ret ASC, symbol), symbol, ret
  FROM weekly_returns WHERE ret IS NOT NULL) WHERE rank <= 5"""

BOLLINGER_BANDS_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, week_start, mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower,
       CASE WHEN sd > 0 THEN (close - (mid - 2 * sd)) / (4 * sd) END AS pct_b
FROM (SELECT symbol, week_start, close, count(*) OVER w AS n, avg(close) OVER w AS mid, stddev_pop(close) OVER w AS sd
      FROM clean_weekly_bars
      WINDOW w AS (PARTITION BY symbol ORDER BY week_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
WHERE n = 20"""

VOLUME_SPIKES_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, week_start, volume, (lv - m) / sd AS z
FROM (SELECT symbol, week_start, volume, ln(volume + 1) AS lv,
             count(*) OVER w AS n, avg(ln(volume + 1)) OVER w AS m, stddev_samp(ln(volume + 1)) OVER w AS sd
      FROM clean_weekly_bars WHERE volume IS NOT NULL
      WINDOW w AS (PARTITION BY symbol ORDER BY week_start ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING))
WHERE n = 26 AND sd > 0 AND (lv - m) / sd > 4"""

OHLC_SANITY_VIOLATIONS_SQL = "WITH " + LOADED_BARS_SQL + """
SELECT file_key, line_no, symbol, date, rules FROM (
  SELECT file_key, line_no, symbol, date, list_filter([
      CASE WHEN high < low THEN 'high_below_low' END,
      CASE WHEN open < low OR open > high THEN 'open_outside' END,
      CASE WHEN close < low OR close > high THEN 'close_outside' END,
      CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
      CASE WHEN stock_volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS rules
  FROM loaded_bars) WHERE len(rules) > 0"""

LONGEST_UP_STREAK_SQL = "WITH " + CLEAN_BARS_SQL + """,
tagged AS (SELECT symbol, week_start, coalesce(ret > 0, false) AS up,
                  sum(CASE WHEN coalesce(ret > 0, false) THEN 0 ELSE 1 END)
                    OVER (PARTITION BY symbol ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS grp
           FROM weekly_returns),
streaks AS (SELECT symbol, grp, count(*) AS weeks, min(week_start) AS start_week, max(week_start) AS end_week
            FROM tagged WHERE up GROUP BY symbol, grp)
SELECT symbol, CAST(weeks AS INTEGER) AS weeks, start_week, end_week FROM streaks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY weeks DESC, start_week) = 1"""

# Detected splits and split-adjusted bars, as a correlated product of later ratios.
ADJUSTED_SQL = CLEAN_BARS_SQL + r""",
splits AS (
  SELECT symbol, week_start, observed,
         CASE WHEN observed BETWEEN 2.7 AND 3.3 THEN 3.0
              WHEN observed BETWEEN 1.8 AND 2.2 THEN 2.0
              WHEN observed BETWEEN 1.35 AND 1.65 THEN 1.5 END AS ratio
  FROM (SELECT symbol, week_start, prev / open AS observed
        FROM (SELECT symbol, week_start, open, lag(close) OVER (PARTITION BY symbol ORDER BY week_start) AS prev
              FROM clean_weekly_bars) WHERE open > 0 AND prev IS NOT NULL)
  WHERE observed BETWEEN 1.35 AND 1.65 OR observed BETWEEN 1.8 AND 2.2 OR observed BETWEEN 2.7 AND 3.3
), adjusted AS (
  SELECT c.symbol, c.week_start, f.factor,
         c.open / f.factor AS adj_open, c.high / f.factor AS adj_high, c.low / f.factor AS adj_low,
         c.close / f.factor AS adj_close, c.volume * f.factor AS adj_volume
  FROM clean_weekly_bars c,
       LATERAL (SELECT coalesce(product(s.ratio), 1.0) AS factor FROM splits s
                WHERE s.symbol = c.symbol AND s.week_start > c.week_start) f
), adj_returns AS (
  SELECT symbol, week_start, adj_close / p - 1 AS ret
  FROM (SELECT symbol, week_start, adj_close,
               lag(adj_close) OVER (PARTITION BY symbol ORDER BY week_start) AS p,
               lag(week_start) OVER (PARTITION BY symbol ORDER BY week_start) AS pw
        FROM adjusted)
  WHERE week_start - pw = 7 AND p > 0
), ew_index AS (
  SELECT week_start, constituents, mean_ret,
         100 * exp(sum(ln(1 + mean_ret)) OVER (ORDER BY week_start ROWS UNBOUNDED PRECEDING)) AS level
  FROM (SELECT week_start, count(*) AS constituents, avg(ret) AS mean_ret FROM adj_returns GROUP BY week_start)
)"""

SPLIT_ADJUSTED_PRICES_SQL = "WITH " + ADJUSTED_SQL + "\nSELECT * FROM adjusted"

ADJUSTED_RETURNS_SQL = "WITH " + ADJUSTED_SQL + "\nSELECT * FROM adj_returns"

EQUAL_WEIGHT_INDEX_SQL = "WITH " + ADJUSTED_SQL + "\nSELECT * FROM ew_index"

BETA_TO_INDEX_SQL = "WITH " + ADJUSTED_SQL + """
SELECT symbol, count(*) AS n,
       CASE WHEN var_samp(m) > 0 THEN covar_samp(r, m) / var_samp(m) END AS beta,
       CASE WHEN var_samp(m) > 0 AND var_samp(r) > 0 THEN corr(r, m) END AS corr
FROM (SELECT a.symbol, a.ret AS r, i.mean_ret AS m FROM adj_returns a JOIN ew_index i USING (week_start))
GROUP BY symbol HAVING count(*) >= 26"""

RELATIVE_STRENGTH_RANK_SQL = "WITH " + ADJUSTED_SQL + """
SELECT symbol, week_start, r52, percent_rank() OVER (PARTITION BY week_start ORDER BY r52) AS pct_rank
FROM (SELECT a.symbol, a.week_start, a.adj_close / b.adj_close - 1 AS r52
      FROM adjusted a JOIN adjusted b ON a.symbol = b.symbol AND b.week_start = a.week_start - 364
      WHERE b.adj_close > 0)"""

MAX_DRAWDOWN_SQL = "WITH " + ADJUSTED_SQL + """,
dd AS (SELECT symbol, week_start, adj_close, peak, 1 - adj_close / peak AS d
       FROM (SELECT symbol, week_start, adj_close,
                    max(adj_close) OVER (PARTITION BY symbol ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS peak
             FROM adjusted)),
worst AS (SELECT symbol, max(d) AS max_drawdown FROM dd GROUP BY symbol),
trough AS (SELECT dd.symbol, w.max_drawdown, min(dd.week_start) AS trough_week
           FROM dd JOIN worst w ON dd.symbol = w.symbol AND dd.d = w.max_drawdown GROUP BY dd.symbol, w.max_drawdown)
SELECT t.symbol, t.max_drawdown,
       (SELECT min(x.week_start) FROM dd x, dd y
        WHERE x.symbol = t.symbol AND y.symbol = t.symbol AND y.week_start = t.trough_week
          AND x.week_start <= t.trough_week AND x.adj_close = y.peak) AS peak_week,
       t.trough_week
FROM trough t"""

RETURN_OUTLIERS_MAD_SQL = "WITH " + CLEAN_BARS_SQL + """,
r AS (SELECT symbol, week_start, ret FROM weekly_returns WHERE ret IS NOT NULL),
m AS (SELECT symbol, median(ret) AS med FROM r GROUP BY symbol),
d AS (SELECT r.symbol, r.week_start, r.ret, m.med FROM r JOIN m USING (symbol)),
mad AS (SELECT symbol, median(abs(ret - med)) AS mad FROM d GROUP BY symbol)
SELECT symbol, week_start, ret, (ret - med) / (1.4826 * mad) AS robust_z
FROM d JOIN mad USING (symbol) WHERE mad > 0 AND abs((ret - med) / (1.4826 * mad)) > 5"""
