"""tickerflow: a Spark-native weekly stock-price warehouse.

The package turns market-data feeds into a queryable star schema: it plans
API requests, validates and flattens raw JSON responses, writes and loads
CSV stage files, ingests them incrementally with Structured Streaming and
maintains date and company dimensions plus a weekly price fact table with
stable surrogate keys and insert-only merges.  Analytics over the loaded
bars (returns, rollups, rolling windows, splits, indices, correlations,
sketches and models) are built on the same typed rows.

Every operator is a function from DataFrames to DataFrames; file and table
writes live in thin I/O helpers, and paths always come from the caller.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
