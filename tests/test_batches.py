"""The load that takes a landed file, against a plain search; times are made up for the test."""

from datetime import datetime, timedelta

from tickerflow.operators.batches import assign_batch, assign_run


def test_first_load_at_or_after_arrival(spark):
    start = datetime(2024, 1, 1)
    loads = [start + timedelta(hours=h) for h in (5, 9, 60, 61, 200)]
    log = spark.createDataFrame([("success", t) for t in loads] + [("failed", start), ("success", None)],
                                "load_state string, load_at timestamp_ntz")
    times = [start + timedelta(hours=h) for h in range(0, 220, 3)] + [loads[0], loads[-1]]
    rows = spark.createDataFrame([(t,) for t in [*times, None]], "landed_at timestamp_ntz")
    got = assign_batch(rows, log).collect()
    assert len(got) == len(times) + 1
    assert all(r["batch_at"] == (min((x for x in loads if x >= r["landed_at"]), default=None) if r["landed_at"] else None)
               for r in got)


def test_latest_run_at_or_before_arrival(spark):
    start = datetime(2024, 1, 1)
    runs = [(start + timedelta(hours=h), f"run-{n}") for n, h in enumerate((5, 9, 9, 60, 61, 200))]
    log = spark.createDataFrame([*runs, (None, "never")], "triggered_at timestamp_ntz, run_id string")
    times = [start + timedelta(hours=h) for h in range(0, 220, 3)] + [runs[0][0], None]
    rows = spark.createDataFrame([(t,) for t in times], "landed_at timestamp_ntz")
    for max_stamps in (0, 1000):
        got = assign_run(rows, log, max_stamps=max_stamps).collect()
        assert len(got) == len(times)
        assert all(r["run_id"] == max((x for x in runs if r["landed_at"] and x[0] <= r["landed_at"]), default=[None])[-1]
                   for r in got)
