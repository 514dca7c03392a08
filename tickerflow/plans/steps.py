"""A ledger of the steps that a run has completed, so that a run which failed goes on at the failed step."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from tickerflow.sources.stored_tables import StoredTable


class StepLedger:
    """The completed steps of one run, kept under ``root`` with those of all others.

    A step writes to a folder of its own and counts once the ledger names
    that folder.  What an interrupted step left behind is never read, and
    the step begins again in a new folder.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark, self.root, self.run_id = spark, root.rstrip("/"), run_id
        self.table = StoredTable(spark, f"{self.root}/steps", "run_id string, step string, folder string, done_at timestamp_ntz")

    def done(self) -> dict[str, tuple[str, datetime]]:
        """Folder and time of every completed step."""
        rows = self.table.read()
        return {r["step"]: (r["folder"], r["done_at"]) for r in rows.where(rows["run_id"] == self.run_id).collect()}

    def once(self, step: str, work: Callable[[str], object] = lambda folder: None, at: datetime | None = None) -> tuple[str, datetime]:
        """Folder and time of a step; ``work`` is given a new folder to fill unless the step was completed before."""
        known = self.done().get(step)
        if known:
            return known
        folder = f"{self.root}/{step}/{self.run_id}-{uuid.uuid4().hex}"
        work(folder)
        row = (self.run_id, step, folder, at or datetime.now().replace(microsecond=0))
        self.table.append(self.spark.createDataFrame([row], self.table.schema).coalesce(1))
        return row[2:]
