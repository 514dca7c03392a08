"""Dense surrogate keys over a distributed, globally ordered DataFrame.

A single-partition ``row_number`` would send a whole dimension through one
task.  Instead the rows are range-partitioned and sorted by the key order,
materialized with a reliable checkpoint (so both passes see the same
partitions), counted per partition, and each row gets the count of all
earlier partitions plus its position inside its own.  Ties in the order
columns are broken by every other column, so the ids are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import durable


def _order_cols(df: DataFrame, order_by: list[str]) -> list:
    rest = [c for c in df.columns if c not in order_by]
    return [F.col(c).asc_nulls_last() for c in list(order_by) + rest]


def assign_surrogate_keys(df: DataFrame, id_col: str, order_by: list[str],
                          start: int | DataFrame = 1) -> DataFrame:
    """Add ``id_col`` = ``start``, ``start`` + 1, ... in ``order_by`` order.

    ``start`` may be a one-row, one-column DataFrame (for example the stored
    maximum id plus one), which keeps the whole computation on executors.
    """
    ordered = df.orderBy(*_order_cols(df, order_by))
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id())
    saved = tagged.transform(durable)
    counts = saved.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    if isinstance(start, DataFrame):
        base = start.select(F.col(start.columns[0]).cast("bigint").alias("_start"))
        offsets = offsets.crossJoin(base)
    else:
        offsets = offsets.withColumn("_start", F.lit(int(start)).cast("bigint"))
    joined = saved.join(F.broadcast(offsets.select("_pid", "_first", "_before", "_start")), "_pid")
    ids = F.col("_start") + F.col("_before") + (F.col("_mono") - F.col("_first"))
    return joined.withColumn(id_col, ids.cast("bigint")).drop("_pid", "_mono", "_first", "_before", "_start")
