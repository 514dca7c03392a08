"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned and filters pushed by Spark.

    With ``spread`` a scan that yields fewer splits than the cluster has
    cores (a file written as a single row group) is spread round-robin over
    the cores; a scan that already has enough splits is left alone.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
