"""Joins against a side whose size is checked at run time before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import durable


def materialize_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and report whether it is small enough to broadcast.

    The reliable checkpoint goes to the session's checkpoint folder, so the
    small side is computed once and survives the loss of an executor.
    """
    saved = df.transform(durable)
    return saved, saved.count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = 2_000_000) -> DataFrame:
    """Join with a broadcast of ``small`` when it holds at most ``max_rows`` rows.

    Beyond the bound the join falls back to a shuffle join, which adaptive
    execution can still split for skewed keys.
    """
    saved, fits = materialize_small(small, max_rows)
    return big.join(F.broadcast(saved) if fits else saved, on, how)


def anti_join_small(big: DataFrame, small: DataFrame, on: list[str],
                    max_rows: int = 2_000_000) -> DataFrame:
    """Rows of ``big`` with no match in ``small``, broadcasting ``small`` if it fits."""
    return join_small(big, small, on, "left_anti", max_rows)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column position, keeping duplicates (an empty list is an error)."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out
