"""Hard negatives for contrastive training, by a vertical scan over dimensions.

An anchor's positives are its best-scoring rows of the same label.  A hard
negative of a positive has another label and scores almost as well, within a
window below the positive's score.

Blocks of vectors are kept by dimension.  For each anchor the dimensions are
read in falling order of its own components, which decide most of the score
early.  What the unread dimensions can still add is bounded by the least and
greatest value of each in the block; vectors whose bounds miss the window, or
cannot reach the best scores, leave the candidates.  Those left at the end are
scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.llm.blocks import matrix, meet_in_blocks, places_in_order
from tickerflow.llm.vector_search import exact_scores, usable
from tickerflow.session import durable

DIMENSIONS_AT_ONCE = 8
FEW = 32
LONGEST = 2 ** 63 - 1


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: float = 256.0, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each row that ``is_anchor`` picks and each of its ``positives`` best
    other rows of the same label, the ``negatives`` best rows of other labels
    that score at least ``least_percent`` percent of the positive and not more
    than it.  A score is the inner product of ``floor(scale * x)``, held at
    the limits of a long; ties go to the smaller id, nulls last.

    Rows with a null label or vector, or with null or non-finite components,
    take no part, and vectors meet only those of equal length.  A repeated id
    counts as another row.  Other columns are ignored.
    """
    rows = durable(vectors.where(usable(F.col(vector_col)) & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("dims"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    anchors, held = rows.where("asks").drop("asks"), rows.drop("asks")
    id_type = rows.schema["id"].dataType.simpleString()

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        return _search(asking, block, scale, positives, negatives, least_percent)

    schema = f"anchor long, positive int, row long, id {id_type}, score long"
    near = meet_in_blocks(anchors, held, ["dims", "label"], search, schema)
    best = durable(_first(near, ["anchor"], positives).withColumn("positive", F.col("rank")))
    asked = anchors.join(best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("positive", "score"))).alias("wanted")),
                         F.col("row") == F.col("anchor")).drop("anchor")
    found = _first(meet_in_blocks(asked, held, ["dims"], search, schema), ["anchor", "positive"], negatives)
    return (found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).drop("row")
            .join(best.select("anchor", "positive", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                  ["anchor", "positive"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


class DimensionBlock:
    """Vectors kept by dimension, with the range of every dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.columns = vectors, np.ascontiguousarray(vectors.T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def candidates(self, query: np.ndarray, places: np.ndarray, least: float, most: float, count: int | None) -> np.ndarray:
        """The ``places`` that may score between ``least`` and ``most`` and, with ``count``, among that many best."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.sort(np.stack([query * self.low, query * self.high]), axis=0)[:, order]
        # What the dimensions after each one can still add, at least and at most.
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        room = 1e-12 * np.abs(ends).max(axis=0).sum()
        partial = np.zeros(len(places))
        for start in range(0, len(order), DIMENSIONS_AT_ONCE):
            if len(places) <= max(FEW, count or 0):
                break
            read = order[start:start + DIMENSIONS_AT_ONCE]
            partial += query[read] @ self.columns[read][:, places]
            lowest, highest = partial[None, :] + rest[:, start + len(read), None] + [[-room], [room]]
            if count:
                least = max(least, np.partition(lowest, -count)[-count])
            alive = (highest >= least) & (lowest <= most)
            places, partial = places[alive], partial[alive]
        return places


def _search(asking: pa.Table, block: pa.Table, scale: float, positives: int, negatives: int, least_percent: int) -> pa.Table:
    """Best rows of the anchor's label, or those of other labels within the windows that the anchor has in ``wanted``."""
    mining = "wanted" in asking.column_names
    found = []
    if len(asking) and len(block):
        held = DimensionBlock(np.floor(scale * matrix(block["vector"])))
        labels, rows, order = block["label"].to_numpy(), block["row"].to_numpy(), places_in_order(block["id"])
        queries, windows = np.floor(scale * matrix(asking["vector"])), asking["wanted"].to_pylist() if mining else None
        for i, (anchor, label) in enumerate(zip(asking["row"].to_pylist(), asking["label"].to_pylist())):
            if mining:
                wanted = [(w["positive"], w["score"]) for w in windows[i] if w["score"] >= 0]
                scores = [score for _, score in wanted]
                if not wanted:
                    continue
                places = held.candidates(queries[i], np.flatnonzero(labels != label), min(scores) * least_percent / 100,
                                         max(scores), None)
            else:
                wanted = [(0, None)]
                places = held.candidates(queries[i], np.flatnonzero(rows != anchor), -np.inf, np.inf, positives)
            exact = np.array([max(-LONGEST, min(LONGEST, int(s))) for s in exact_scores(held.vectors[places], queries[i])], object)
            best = np.lexsort((order[places], -exact)) if len(exact) else []
            for number, score in wanted:
                fits = best if score is None else [j for j in best if least_percent * score <= 100 * exact[j] <= 100 * score]
                found += [(anchor, number, places[j], exact[j]) for j in fits[:negatives if mining else positives]]
    anchors, numbers, places, scores = zip(*found) if found else ([],) * 4
    at = pa.array(places, pa.int64())
    return pa.table({"anchor": pa.array(anchors, pa.int64()), "positive": pa.array(numbers, pa.int32()),
                     "row": block["row"].take(at), "id": block["id"].take(at), "score": pa.array(scores, pa.int64())})
