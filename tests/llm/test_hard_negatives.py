"""Hard negatives against a full scan, on vectors made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm import blocks, hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def test_negatives_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 60)
    monkeypatch.setattr(blocks, "GROUP_ROWS", 9)
    made = np.random.default_rng(5)
    centres = made.normal(size=(6, 24))
    vectors = (centres[made.integers(0, 6, 300)] + 0.6 * made.normal(size=(300, 24))).astype(np.float32) / 5
    vectors[40:60] = vectors[39]
    ids = np.arange(300) + 2 ** 60
    labels = np.where(np.arange(300) < 150, 0, made.integers(0, 4, 300))
    rows = [(int(i), v.tolist(), int(label), "clash") for i, v, label in zip(ids, vectors, labels)]
    odd = [(2 ** 60 + 500, None, 1, ""), (2 ** 60 + 510, [float("nan")] * 24, 1, ""), (2 ** 60 + 520, [None] * 24, 1, ""),
           (2 ** 60 + 530, vectors[0].tolist(), None, ""), (2 ** 60 + 540, [0.5], 1, ""), (None, vectors[5].tolist(), 3, "")]
    frame = spark.createDataFrame(rows + odd, VECTORS).repartition(4)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    whole = np.floor(256 * np.vstack([vectors, vectors[5]]).astype(float)).astype(np.int64)
    names, labels = [*ids.tolist(), None], np.append(labels, 3)
    expected = set()
    for anchor in range(300):
        if names[anchor] % 10:
            continue
        scores = whole @ whole[anchor]
        order = [i for i in np.lexsort((np.arange(301), -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            fits = [i for i in order if labels[i] != labels[anchor]
                    and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            expected |= {(names[anchor], names[positive], rank + 1, names[i], int(scores[positive]), int(scores[i]))
                         for rank, i in enumerate(fits[:5])}
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected) > 100


def test_empty_table(spark):
    found = hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True))
    assert found.count() == 0
