"""Document quality by ridge regression on random Fourier features.

A document is described by statistics of its whole text.  Random Fourier
features turn them into coordinates whose inner products approximate a
Gaussian kernel.  Every partition sums its part of the normal equations, the
sums are added up, and the ridge solution gives a raw score, which isotonic
regression turns into the chance of a good document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ("log_length", "letters", "upper", "digits", "spaces", "newlines", "punctuation", "symbols",
              "non_ascii", "word_length", "distinct_words", "distinct_lines", "common_word", "marked_words",
              "sentence_length", "log_words")
SCORE_STEPS = 1000
#: Byte classes: letters, capitals, digits, blanks, line breaks, sentence marks, other symbols, non-ASCII.
_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
            b".,;:'\"?()-", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)))
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _k
_SYMBOLS = _CLASSES[6]


def text_statistics(text: bytes) -> list[float]:
    """The values named in ``STATISTICS`` for one UTF-8 text; zeros for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.zeros(len(_CLASSES) + 1)
    for start in range(0, len(text), 1 << 20):
        block = np.frombuffer(text, np.uint8, min(1 << 20, len(text) - start), start)
        counts += np.bincount(_CLASS_OF[block], minlength=len(counts))
    size = len(text)
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    lines = [line for line in text.split(b"\n") if line.strip()]
    marked = sum(n for word, n in seen.items() if word[-1] in _SYMBOLS)
    sentences = text.count(b".") + text.count(b"!") + text.count(b"?") + 1
    return [np.log1p(size) / 10, counts[0] / size, counts[1] / size, counts[2] / size, counts[3] / size,
            counts[4] / size, counts[5] / size, counts[6] / size, counts[7] / size,
            min(size / len(words), 50) / 10, len(seen) / len(words), len(set(lines)) / max(len(lines), 1),
            max(seen.values()) / len(words), marked / len(words), min(len(words) / sentences, 100) / 20,
            np.log1p(len(words)) / 10]


def document_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``statistics array<double>`` of its whole text."""
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text"))
    schema = rows.select(*keep, F.array(F.lit(0.0)).alias("statistics")).schema

    def run(batches):
        for batch in batches:
            found = [text_statistics(t or b"") for t in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(found, pa.list_(pa.float64()))], names=schema.names)

    return rows.mapInArrow(run, schema)


@dataclass
class QualityModel:
    """Scaling, random directions and phases, ridge weights and the calibration steps."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant in the last column."""
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated chance of label 1."""
        return np.interp(self.raw(statistics), *self.steps)


def fit_quality_model(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3,
                      seed: int = 11) -> QualityModel | None:
    """Fit on all rows of ``statistics, label`` (0 or 1); None when there are none.

    What reaches the driver has a fixed size: sums over the statistics, a few
    partial sums of the normal equations, and one row per rounded score.
    """
    labelled = labelled.where(F.col("label").isNotNull())
    sums = labelled.select(F.posexplode("statistics"), "label").groupBy("pos").agg(
        F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if not sums:
        return None
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array([r[1] for r in sums]), np.array([max(r[2], 1e-6) for r in sums]),
                         rng.normal(0, 1 / width, (len(sums), features)), rng.uniform(0, 2 * np.pi, features))

    def equations(batches):
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.hstack([x, batch.column(1).to_numpy(zero_copy_only=False)[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(features + 1), pa.int32()), pa.array(list(total))],
                                         names=["row", "sums"])

    partial = labelled.select("statistics", F.col("label").cast("double")).mapInArrow(
        equations, "row int, sums array<double>")
    rows = (partial.groupBy("row").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(features + 2)]).alias("sums"))
            .orderBy("row").collect())
    total = np.array([r["sums"] for r in rows])
    count = total[-1, -2]
    model.weights = np.linalg.solve(total[:, :-1] + ridge * count * np.eye(features + 1), total[:, -1])

    def rounded(batches):
        for batch in batches:
            raw = np.round(model.raw(_matrix(batch.column(0))) * SCORE_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], names=["step", "label"])

    steps = (labelled.select("statistics", F.col("label").cast("double")).mapInArrow(rounded, "step int, label double")
             .groupBy("step").agg(F.count("*").alias("n"), F.avg("label").alias("good")).orderBy("step").collect())
    model.steps = (np.array([r["step"] for r in steps]) / SCORE_STEPS,
                   isotonic(np.array([r["good"] for r in steps]), np.array([r["n"] for r in steps], float)))
    return model


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            high, low = pools.pop(), pools.pop()
            weight = high[1] + low[1]
            pools.append([(high[0] * high[1] + low[0] * low[1]) / weight, weight, high[2] + low[2]])
    return np.concatenate([np.full(int(n), value) for value, _, n in pools])


def score_quality(described: DataFrame, model: QualityModel | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``score``, the chance of a good document; 0.5 without a model."""
    rows = described.select(*keep, "statistics")
    schema = rows.select(*keep, F.lit(0.0).alias("score")).schema

    def run(batches):
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5) if model is None else model.score(_matrix(batch.column(len(keep))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(scores)], names=schema.names)

    return rows.mapInArrow(run, schema)


def score_texts(docs: DataFrame, model: QualityModel | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """As ``score_quality``, straight from the texts and in one pass through Python."""
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text"))
    schema = rows.select(*keep, F.lit(0.0).alias("score")).schema

    def run(batches):
        for batch in batches:
            found = [text_statistics(t.as_py() or b"") for t in batch.column(len(keep))]
            scores = np.full(len(found), 0.5) if model is None or not found else model.score(np.array(found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(scores)], names=schema.names)

    return rows.mapInArrow(run, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, len(STATISTICS)))
