"""Portfolio jobs over split-adjusted returns, with the same results stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import bars, portfolios
from tickerflow.plans.bar_jobs import ADJUSTED_SQL, RELATIVE_STRENGTH_RANK_SQL, adjusted_returns, split_adjusted_prices
from tickerflow.session import durable
from tickerflow.sources.tables import read_table


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly result of holding the strongest tenth of all symbols, against the market."""
    adjusted = split_adjusted_prices(spark, folder)
    returns = bars.adjusted_returns(adjusted)
    return portfolios.momentum_backtest(returns, bars.relative_strength_rank(adjusted), bars.equal_weight_index(returns))


def watchlist_performance(spark: SparkSession, folder: str) -> DataFrame:
    """What each watch-list earned week by week, against the market."""
    returns = adjusted_returns(spark, folder).transform(durable)
    index = bars.equal_weight_index(returns).transform(durable)
    return portfolios.watchlist_performance(read_table(spark, folder, "watchlist_entries"), returns, index)


def watchlist_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly value at risk and expected shortfall of each watch-list as it stands."""
    return portfolios.watchlist_value_at_risk(
        read_table(spark, folder, "watchlist_entries"), adjusted_returns(spark, folder))


ENTRIES_SQL = r"""entries AS (
  SELECT * FROM (SELECT list_name, added_at, removed_at,
         upper(regexp_replace(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '^\$', '')) AS symbol
  FROM watchlist_entries) WHERE symbol <> '')"""

MOMENTUM_BACKTEST_SQL = "WITH ranks AS (" + RELATIVE_STRENGTH_RANK_SQL + "),\n" + ADJUSTED_SQL.lstrip() + """,
held AS (SELECT a.symbol, a.week_start, a.ret FROM adj_returns a
         JOIN ranks r ON r.symbol = a.symbol AND r.week_start = a.week_start - 7 WHERE r.pct_rank >= 0.9),
weeks AS (SELECT week_start, lag(week_start) OVER (ORDER BY week_start) AS previous
          FROM (SELECT DISTINCT week_start FROM held)),
weekly AS (SELECT h.week_start, count(*) AS holdings, avg(h.ret) AS ret,
                  count(*) FILTER (b.symbol IS NULL) / count(*) AS turnover
           FROM held h JOIN weeks w USING (week_start)
           LEFT JOIN held b ON b.symbol = h.symbol AND b.week_start = w.previous GROUP BY h.week_start)
SELECT week_start, holdings, ret, mean_ret AS market_ret,
       100 * product(1 + ret) OVER (ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS level, turnover
FROM weekly JOIN ew_index USING (week_start)"""

WATCHLIST_PERFORMANCE_SQL = "WITH " + ENTRIES_SQL + ",\n" + ADJUSTED_SQL.lstrip() + """,
members AS (SELECT DISTINCT list_name, symbol, week_start, mean_ret FROM entries JOIN ew_index
            ON added_at <= week_start::TIMESTAMP AND (removed_at IS NULL OR removed_at > week_start::TIMESTAMP)),
weekly AS (SELECT list_name, m.week_start, count(*) AS members, count(a.ret) AS priced, avg(a.ret) AS ret,
                  any_value(mean_ret) AS market_ret
           FROM members m LEFT JOIN adj_returns a ON a.symbol = m.symbol AND a.week_start = m.week_start
           GROUP BY list_name, m.week_start HAVING count(a.ret) > 0)
SELECT *, 100 * product(1 + ret) OVER (PARTITION BY list_name ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS level
FROM weekly"""

WATCHLIST_VALUE_AT_RISK_SQL = "WITH " + ENTRIES_SQL + ",\n" + ADJUSTED_SQL.lstrip() + """,
priced AS (SELECT e.list_name, e.symbol, a.week_start, a.ret
           FROM (SELECT DISTINCT list_name, symbol FROM entries WHERE removed_at IS NULL) e JOIN adj_returns a USING (symbol)),
weekly AS (SELECT list_name, week_start, avg(ret) AS ret FROM priced GROUP BY ALL),
sorted AS (SELECT list_name, count(*) AS weeks, list(ret ORDER BY ret, week_start) AS rets,
                  first(week_start ORDER BY ret, week_start) AS worst_week FROM weekly GROUP BY list_name)
SELECT sorted.list_name, symbols, weeks, -rets[(weeks + 19) // 20] AS var_95,
       -list_avg(rets[1:(weeks + 19) // 20]) AS es_95, worst_week
FROM sorted JOIN (SELECT list_name, count(DISTINCT symbol) AS symbols FROM priced GROUP BY list_name) s
  ON sorted.list_name IS NOT DISTINCT FROM s.list_name"""
