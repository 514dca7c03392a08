"""Approximate aggregates with bounded memory: distinct counts and heavy hitters.

``approx_count_distinct`` is a HyperLogLog++ sketch with a fixed number of
registers per group and merges map-side.  Heavy hitters use a two-level
count: lines are pre-aggregated per (partition, symbol) on the map side,
then the exact per-symbol totals of the few candidates above the share
threshold are kept; no group is collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ``value`` per ``group`` (relative error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("approx"))


def heavy_hitters(keys: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys carrying at least ``min_share`` of all rows, with their counts and shares.

    The per-key counts come from a partially aggregated ``groupBy`` whose
    map side combines rows before the shuffle, so a key holding a third of
    all rows costs one partial count per task.
    """
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("_total"))
    j = counts.crossJoin(F.broadcast(total))
    return j.where(F.col("lines") >= F.col("_total") * min_share).select(
        key, F.col("lines").alias("approx_lines"),
        (F.col("lines") / F.col("_total")).alias("share"))
