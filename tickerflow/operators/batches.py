"""Tagging landed rows with the incremental load that takes them, or with the run that they came from.

A load batch is identified by the ``load_at`` of a successful run.  A file
landed at ``t`` is taken by the first successful load at or after ``t``.
Arrival times and load times are sorted together within each day; a day
without a later load takes the first load of the days after it, which is one
row per day.  The latest run before an arrival is found the same way, in the
days before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.operators.joins import materialize_small


def successful_loads(run_log: DataFrame) -> DataFrame:
    """Distinct ``load_at`` of runs whose load succeeded."""
    return (run_log.where((F.col("load_state") == "success") & F.col("load_at").isNotNull())
            .select(F.col("load_at").cast("timestamp_ntz").alias("load_at")).distinct())


def next_loads(stamps: DataFrame, loads: DataFrame, out_col: str) -> DataFrame:
    """``_ts, out_col``: the first ``load_at`` at or after each distinct ``_ts``; NULL without one."""
    times = (stamps.select("_ts", F.lit(None).cast("timestamp_ntz").alias("load_at"), F.lit(True).alias("_asks"))
             .unionByName(loads.select(F.col("load_at").alias("_ts"), "load_at", F.lit(False).alias("_asks")))
             .withColumn("_day", F.col("_ts").cast("date")))
    # Latest first, so that each frame only grows and is summed up once.
    later_today = Window.partitionBy("_day").orderBy(F.desc("_ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days_after = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (times.where("_day is not null").groupBy("_day").agg(F.min("load_at").alias("_first"))
               .select("_day", F.min("_first").over(days_after).alias("_carried")))
    return (times.withColumn("_today", F.min("load_at").over(later_today)).where("_asks")
            .join(carried, "_day", "left").select("_ts", F.coalesce("_today", "_carried").alias(out_col)))


def assign_batch(df: DataFrame, run_log: DataFrame, ts_col: str = "landed_at",
                 out_col: str = "batch_at", max_stamps: int = 5_000_000, times: DataFrame | None = None,
                 derived: dict[str, Column] | None = None) -> DataFrame:
    """Add ``out_col``: the first successful ``load_at`` at or after ``ts_col``.

    NULL when no later load succeeded (the rows still wait in landing) or the
    time is NULL.  The times are looked up once per distinct value; the
    lookup is broadcast when it has at most ``max_stamps`` rows.  ``times``
    may give a frame that has all of them and is cheaper to read than ``df``.
    Columns ``derived`` from ``out_col`` are computed once per time as well.
    """
    stamps = (df if times is None else times).select(F.col(ts_col).cast("timestamp_ntz").alias("_ts")).distinct()
    found = next_loads(stamps, successful_loads(run_log), out_col).withColumns(derived or {})
    return _looked_up(df, found, ts_col, max_stamps)


def latest_runs(stamps: DataFrame, run_log: DataFrame, out_col: str) -> DataFrame:
    """``_ts, out_col``: the ``run_id`` last triggered at or before each distinct ``_ts``; NULL without one."""
    runs = run_log.select(F.col("triggered_at").cast("timestamp_ntz").alias("_ts"), "run_id").where("_ts is not null")
    runs = runs.select("_ts", F.struct("_ts", "run_id").alias("_run"), F.lit(False).alias("_asks"))
    times = (stamps.select("_ts", F.lit(None).cast(runs.schema["_run"].dataType).alias("_run"), F.lit(True).alias("_asks"))
             .unionByName(runs).withColumn("_day", F.col("_ts").cast("date")))
    earlier_today = Window.partitionBy("_day").orderBy("_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (times.where("_day is not null").groupBy("_day").agg(F.max("_run").alias("_last"))
               .select("_day", F.max("_last").over(days_before).alias("_carried")))
    return (times.withColumn("_today", F.max("_run").over(earlier_today)).where("_asks")
            .join(carried, "_day", "left").select("_ts", F.coalesce("_today", "_carried")["run_id"].alias(out_col)))


def assign_run(df: DataFrame, run_log: DataFrame, ts_col: str = "landed_at",
               out_col: str = "run_id", max_stamps: int = 5_000_000) -> DataFrame:
    """Add ``out_col``: the run last triggered at or before ``ts_col``; NULL without one."""
    stamps = df.select(F.col(ts_col).cast("timestamp_ntz").alias("_ts")).distinct()
    return _looked_up(df, latest_runs(stamps, run_log, out_col), ts_col, max_stamps)


def _looked_up(df: DataFrame, found: DataFrame, ts_col: str, max_stamps: int) -> DataFrame:
    saved, fits = materialize_small(found, max_stamps)
    lookup = F.broadcast(saved) if fits else saved
    return df.join(lookup, df[ts_col].cast("timestamp_ntz").eqNullSafe(lookup["_ts"]), "left").drop("_ts")
