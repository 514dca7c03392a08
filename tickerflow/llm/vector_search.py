"""Exact top-k search by inner product with vector-approximation files.

Vectors are cut into blocks.  For each block a file of one-byte cells is
written once: every component is kept as the number of one of 256 equal
ranges of its dimension.  The scan reads only cells, which bound every score
from below and above.  A vector whose upper bound is below the k-th best lower
bound of a query cannot be among its best; exact vectors are fetched for the
few that remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.llm.blocks import matrix
from tickerflow.session import durable

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
QUERIES_AT_ONCE = 256
EXACT = 2.0 ** 52
LONGEST = 2 ** 63 - 1


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def top_k_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best other rows for each row that ``is_query`` picks.

    Components are ``floor(scale * x)`` and the score is their inner product,
    held at the limits of a long.  Ties go to the smaller id, nulls last.
    Vectors that are null or hold null or non-finite components take no part,
    and vectors meet only those of equal length.  A repeated id counts as
    another row.
    """
    rows = durable(vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"),
        F.size(vector_col).alias("dims")))
    queries = rows.where("asks")
    cells = durable(_packed(rows, BLOCK_VECTORS, lambda table: _cells(table, scale), "low binary, width binary, cells binary"))
    asked = durable(_packed(queries, BLOCK_QUERIES, lambda table: _floors(table, scale), "vectors binary"))
    # Every file of cells meets every group of queries of its length in a row of its own.
    groups = asked.select("dims", F.col("part").alias("group"))
    blocks = cells.select("dims", "part")
    met = (cells.join(groups, "dims")
           .join(asked.join(blocks.withColumnRenamed("part", "block"), "dims").select(
               "dims", F.col("part").alias("group"), F.col("block").alias("part"), F.col("rows").alias("asking"), "vectors"),
               ["dims", "part", "group"]))
    bounds = met.select("asking", "vectors", "rows", "low", "width", "cells").mapInArrow(
        lambda batches: _scan(batches, k), "query long, row long, least double, most double")
    best_least = Window.partitionBy("query").orderBy(F.desc("least")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    possible = (bounds.withColumn("certain", F.nth_value("least", k).over(best_least))
                .where("certain is null or most >= certain").select("query", "row"))
    scored = (possible.join(rows.select("row", "id", "vector"), "row")
              .join(queries.select(F.col("row").alias("query"), F.col("id").alias("query_id"),
                                   F.col("vector").alias("asked")), "query"))
    id_type = rows.schema["id"].dataType.simpleString()
    exact = scored.select("query_id", "id", "query", "row", "asked", "vector").mapInArrow(
        lambda batches: _scores(batches, scale), f"query_id {id_type}, id {id_type}, query long, row long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return (exact.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _packed(rows: DataFrame, size: int, pack, columns: str) -> DataFrame:
    """``dims, part, rows`` and ``columns``: one row for about ``size`` vectors of equal length."""
    parts = rows.groupBy("dims").agg(F.ceil(F.count("*") / size).cast("int").alias("parts"))
    dealt = rows.join(F.broadcast(parts), "dims").withColumn("part", F.pmod("row", "parts").cast("int"))

    def run(table: pa.Table) -> pa.Table:
        made = {"dims": table["dims"][:1], "part": table["part"][:1],
                "rows": pa.array([table["row"].to_numpy().astype("<i8").tobytes()], pa.binary())}
        return pa.table(made | {name: pa.array([value.tobytes()], pa.binary()) for name, value in pack(table).items()})

    return dealt.select("dims", "part", "row", "vector").groupBy("dims", "part").applyInArrow(
        run, f"dims int, part int, rows binary, {columns}")


def _floors(table: pa.Table, scale: float) -> dict:
    return {"vectors": np.floor(scale * matrix(table["vector"]))}


def _cells(table: pa.Table, scale: float) -> dict:
    values = np.floor(scale * matrix(table["vector"]))
    low = values.min(axis=0)
    width = np.maximum((values.max(axis=0) - low) / 256, 1e-9)
    return {"low": low, "width": width, "cells": np.minimum((values - low) / width, 255).astype(np.uint8)}


def _scan(batches, k: int):
    """Bounds of the scores that may be among the ``k`` best of a query in each file of cells."""
    for batch in batches:
        for asking, vectors, rows, low, width, cells in zip(*(column.to_pylist() for column in batch.columns)):
            asking, rows, low, width = (np.frombuffer(data, kind) for data, kind in
                                        ((asking, "<i8"), (rows, "<i8"), (low, "<f8"), (width, "<f8")))
            vectors = np.frombuffer(vectors, "<f8").reshape(len(asking), -1)
            cells = np.frombuffer(cells, np.uint8).reshape(len(rows), -1).T.astype(np.float32)
            for start in range(0, len(asking), QUERIES_AT_ONCE):
                some, own = vectors[start:start + QUERIES_AT_ONCE], asking[start:start + QUERIES_AT_ONCE]
                yield _bounds(some, own, rows, low, width, cells, k)


def _bounds(queries, own, rows, low, width, cells, k: int) -> pa.RecordBatch:
    steps = queries * width
    top = np.maximum(np.abs(steps).max(axis=1, keepdims=True), 1e-300)
    middle = ((steps / top).astype(np.float32) @ cells).astype(float) * top + (queries @ (low + width / 2))[:, None]
    # Half a cell either way, and room for the rounding of short floats.
    reach = np.abs(steps).sum(axis=1) * (0.5 + 256 * 1e-5) + 1e-9 * np.abs(queries) @ np.abs(low) + 1e-6
    middle[own[:, None] == rows[None, :]] = -np.inf
    if len(rows) > k:
        least = np.partition(middle, -k, axis=1)[:, -k] - 2 * reach
    else:
        least = np.full(len(own), -np.finfo(float).max)
    asks, at = np.nonzero((middle >= least[:, None]) & (middle > -np.inf))
    return pa.RecordBatch.from_arrays(
        [pa.array(own[asks]), pa.array(rows[at]), pa.array(middle[asks, at] - reach[asks]),
         pa.array(middle[asks, at] + reach[asks])], names=["query", "row", "least", "most"])


def _scores(batches, scale: float):
    """Exact scores of pairs of vectors, held at the limits of a long."""
    for batch in batches:
        pairs = zip(batch.column("asked"), batch.column("vector"))
        floors = ((np.floor(scale * a.values.to_numpy()), np.floor(scale * b.values.to_numpy())) for a, b in pairs)
        scores = [max(-LONGEST, min(LONGEST, int(exact_scores(b[None, :], a)[0]))) for a, b in floors]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(scores, pa.int64())],
                                         names=["query_id", "id", "query", "row", "score"])


def exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in Python integers where a double could round them."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query) < EXACT:
        return rows @ query
    whole = np.array([int(x) for x in query], object)
    return np.array([sum(int(x) * y for x, y in zip(row, whole)) for row in rows], object)
