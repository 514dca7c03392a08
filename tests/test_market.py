"""Sketches, sampling, correlation, components and regression against exact versions."""

import numpy as np
import pandas as pd

from tickerflow.functions.dates import week_start
from tickerflow.operators.graph import connected_components
from tickerflow.plans import bar_jobs
from tickerflow.plans.landing import loaded_bars


def test_sample_is_reproducible(spark, medium):
    a = bar_jobs.sampled_bar_audit(spark, medium, seed=3)
    keys = sorted((r["file_key"], r["line_no"]) for r in a.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = sorted((r["file_key"], r["line_no"]) for r in bar_jobs.sampled_bar_audit(spark, medium, seed=3).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert keys == b
    n = loaded_bars(spark, medium).count()
    assert abs(len(keys) - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5


def test_connected_components(spark):
    # Made-up graph: two components and an isolated edge.
    edges = spark.createDataFrame([("B", "C"), ("C", "D"), ("A", "D"), ("X", "Y"), ("P", "Q"), ("Q", "R")],
                                  "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "X": "X", "Y": "X", "P": "P", "Q": "P", "R": "P"}


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id src", "id + 1 dst")
    rows = connected_components(edges).collect()
    assert len(rows) == 301 and {r["component"] for r in rows} == {0}
