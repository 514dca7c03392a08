"""Connected components of an edge list by alternating star contraction.

Each round rewires every node to the least node it can see: first to the
least neighbour among its larger neighbours, then among its smaller ones.
Long chains shrink by a constant factor a round, so the number of rounds
grows with the logarithm of the longest path, and rounds go on until the
edges no longer change.  Edges are checkpointed every round, which cuts the
lineage and lets a lost executor recompute one round instead of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import durable


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` where ``component`` is the least node of the node's component.

    Null ends and self-links are ignored; a node without any other link does
    not appear in the result.
    """
    links = durable(edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
                    .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("high") != F.col("low")))
                    .distinct())
    seen = _signature(links)
    while seen[0]:
        links = durable(_small_star(_large_star(links)))
        now = _signature(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("low").alias("node")).distinct()
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free hash of the links, to see whether a round changed them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of those neighbours."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
