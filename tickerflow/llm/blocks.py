"""Asking every row of one table about every row of another, a block of each at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
GROUP_ROWS = 2048


def meet_in_blocks(asking: DataFrame, held: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table],
                   schema: str, block_rows: int | None = None, group_rows: int | None = None) -> DataFrame:
    """Apply ``search`` to groups of ``asking`` and blocks of ``held`` so that all rows with equal ``keys`` meet once.

    Both tables have ``row``, a number that fills blocks evenly.  A task gets
    at most about ``group_rows`` rows of one and ``block_rows`` of the other,
    however many share their keys.
    """
    blocks = held.groupBy(*keys).agg(F.ceil(F.count("*") / (block_rows or BLOCK_ROWS)).cast("int").alias("_blocks"))
    groups = asking.groupBy(*keys).agg(F.ceil(F.count("*") / (group_rows or GROUP_ROWS)).cast("int").alias("_groups"))
    sizes = blocks.join(groups, keys)

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (rows.join(sizes, keys).withColumn(own, F.pmod("row", F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .drop("_blocks", "_groups").withColumn("_asks", F.lit(asks)))

    both = dealt(asking, "_group", "_block", True).unionByName(dealt(held, "_block", "_group", False), allowMissingColumns=True)

    def run(table: pa.Table) -> pa.Table:
        asks = table["_asks"]
        return search(table.filter(asks), table.filter(pc.invert(asks)))

    return both.groupBy(*keys, "_block", "_group").applyInArrow(run, schema)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of an array of doubles."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1)


def places_in_order(ids: pa.ChunkedArray) -> np.ndarray:
    """The place of each id among all of them in ascending order, nulls last."""
    places = np.empty(len(ids), int)
    places[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
    return places
