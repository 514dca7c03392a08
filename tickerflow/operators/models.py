"""Learned models over weekly returns and profiles, trained with Spark ML or aggregates.

* Least squares is solved from the normal equations: the 3 x 3 moment
  matrix is one distributed aggregate, so training data never leaves the
  executors; only nine sums reach the driver.
* Clustering, the regime mixture and the text classifier use ``pyspark.ml``
  estimators, which train on distributed data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lagged_examples(returns: DataFrame) -> DataFrame:
    """(symbol, week_start, r, r1, r2) where the returns 7 and 14 days earlier exist."""
    w = Window.partitionBy("symbol").orderBy(F.unix_date("week_start"))
    ex = returns.select("symbol", "week_start", F.col("ret").alias("r"),
                        F.first("ret").over(w.rangeBetween(-7, -7)).alias("r1"),
                        F.first("ret").over(w.rangeBetween(-14, -14)).alias("r2"))
    return ex.where(F.col("r").isNotNull() & F.col("r1").isNotNull() & F.col("r2").isNotNull())


def fit_least_squares(examples: DataFrame, target: str, features: list[str]) -> np.ndarray:
    """OLS coefficients (intercept first) from one aggregate of the moment matrix."""
    cols = [F.lit(1.0)] + [F.col(f) for f in features]
    y = F.col(target)
    sums = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                sums.append(F.sum(a * b).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(a * y).alias(f"xy_{i}"))
    row = examples.agg(*sums).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
        xty[i] = row[f"xy_{i}"]
    return np.linalg.solve(xtx, xty)


def predict_linear(examples: DataFrame, coef: np.ndarray, features: list[str]) -> Column:
    expr = F.lit(float(coef[0]))
    for c, f in zip(coef[1:], features):
        expr = expr + F.lit(float(c)) * F.col(f)
    return expr


def kmeans_profiles(features: DataFrame, cols: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """Standardize the feature columns and cluster rows with k-means."""
    assembled = VectorAssembler(inputCols=cols, outputCol="_raw").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(
        assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).drop("_raw", "features")


def two_state_regimes(weekly: DataFrame, feature: str, seed: int = 7) -> DataFrame:
    """Fit a two-component Gaussian mixture on ``feature``; the wider component is turbulent."""
    assembled = VectorAssembler(inputCols=[feature], outputCol="features").transform(weekly)
    model = GaussianMixture(k=2, seed=seed, featuresCol="features", probabilityCol="_prob").fit(assembled)
    sigmas = [float(np.asarray(g.cov.toArray())[0, 0]) for g in model.gaussians]
    turbulent = int(np.argmax(sigmas))
    out = model.transform(assembled)
    p = vector_to_array("_prob")[turbulent]
    return out.select(*weekly.columns, p.alias("p_turbulent"),
                      F.when(p >= 0.5, "turbulent").otherwise("calm").alias("regime"))


def sector_text_classifier(train: DataFrame, text_col: str = "description", label_col: str = "sector",
                           features: int = 1 << 16):
    """TF-IDF over description words feeding a multinomial logistic regression."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    stop = StopWordsRemover(inputCol="_tok", outputCol="_words")
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features)
    idf = IDF(inputCol="_tf", outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")
    model = Pipeline(stages=[indexer, tokens, stop, tf, idf, lr]).fit(train)
    return model, list(model.stages[0].labels)

