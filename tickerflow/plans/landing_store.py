"""Landing tables that take every stage file once and keep its typed rows.

``stock_info`` and ``company_info`` are partitioned by the load that takes the
rows, so a job that needs one batch reads only its folder.  A ledger lists the
files of every landing, the rejected ones with their reason.  A landing counts
once its line in ``landings`` is written, which is its last step: rows of a
landing that was interrupted are never read, and the next run lands those
files again.

Rows that no load takes yet wait.  Each new landing takes them over, so that a
load that has happened since then gets them.

Retiring a batch lists it in ``retired_batches``, and readers of live rows skip
it.  Nothing is deleted, and rows of the same batch that land later stay live.
One process at a time may land into a store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.dates import run_stamp
from tickerflow.operators.batches import assign_batch, successful_loads
from tickerflow.operators.joins import anti_join_small
from tickerflow.schemas import COMPANY_COLUMNS
from tickerflow.session import durable, ensure_checkpoint_dir
from tickerflow.sources.stage import load_bar_files, load_company_files
from tickerflow.sources.stored_tables import StoredTable

#: What tells the rows of one landing for one batch from all others.
LANDING_KEYS = ["batch_at", "landing_id"]
BAR_COLUMNS = ("file_key string, line_no int, symbol string, date timestamp_ntz, open double, high double, low double, "
               "close double, stock_volume bigint")
COMPANY_LANDING = "file_key string, record_no int, " + ", ".join(f"{c} string" for c in COMPANY_COLUMNS[:-1]) + \
    ", market_capitalization bigint"
LANDED = ", batch_at timestamp_ntz, landed_at timestamp_ntz, landing_id string, batch string"


class LandingStore:
    """The landing tables under ``root``; batches retired under ``retired_root`` are not live."""

    def __init__(self, spark: SparkSession, root: str, retired_root: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        parts = ("landing_id", "batch")
        self.tables = {"stock_info": self._table("stock_info", BAR_COLUMNS + LANDED, parts),
                       "company_info": self._table("company_info", COMPANY_LANDING + LANDED, parts)}
        self.files = self._table("files", "table_name string, file_key string, landed_at timestamp_ntz, first_bad int, "
                                          "reason string, landing_id string", ("landing_id",))
        self.landings = self._table("landings", "table_name string, landing_id string, number bigint, takes_over boolean")
        self.retired = StoredTable(spark, f"{(retired_root or self.root).rstrip('/')}/retired_batches",
                                   "batch_at timestamp_ntz, landing_id string, retired_at timestamp_ntz")

    def _table(self, name: str, columns: str, partition_by: tuple[str, ...] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", columns, partition_by)

    # ---- landing ---------------------------------------------------------------------

    def land_bars(self, lines: DataFrame, run_log: DataFrame) -> int:
        """Land the bar files that the store lacks; returns the number of landings written, 0 or 1."""
        return self._land("stock_info", lines, run_log, load_bar_files)

    def land_companies(self, files: DataFrame, run_log: DataFrame) -> int:
        """Land the company files that the store lacks; returns the number of landings written, 0 or 1."""
        return self._land("company_info", files, run_log, load_company_files)

    def _land(self, name: str, stage: DataFrame, run_log: DataFrame, load: Callable) -> int:
        first = not self._landings(name)
        if not first:
            stage = anti_join_small(stage, self.landed_files(name).select("file_key"), ["file_key"])
            if stage.isEmpty() and not self._taken_since(name, run_log):
                return 0
        accepted, rejected = load(stage)
        rows, times = accepted, stage.select("landed_at")
        if not first:
            waiting = self._waiting(name).select(*accepted.columns)
            rows, times = rows.unionByName(waiting), times.unionByName(waiting.select("landed_at"))
        landing = f"landing-{uuid.uuid4().hex}"
        self.tables[name].append(assign_batch(rows, run_log, times=times, derived={"batch": run_stamp(F.col("batch_at"))}), landing)
        files = stage.groupBy("file_key").agg(F.min("landed_at").alias("landed_at")).join(rejected, "file_key", "left")
        self.files.append(files.withColumns({"table_name": F.lit(name), "landing_id": F.lit(landing)}))
        self._commit(name, landing, True)
        return 1

    def _commit(self, name: str, landing: str, takes_over: bool) -> None:
        number = len(self._landings(name)) + 1
        self.landings.append(self.spark.createDataFrame([(name, landing, number, takes_over)], self.landings.schema).coalesce(1))

    def append_bars(self, rows: DataFrame) -> None:
        """Add rows that already carry their ``batch_at``, as a landing of their own."""
        self._append("stock_info", rows)

    def append_companies(self, rows: DataFrame) -> None:
        self._append("company_info", rows)

    def _append(self, name: str, rows: DataFrame) -> None:
        landing = f"landing-{uuid.uuid4().hex}"
        self.tables[name].append(rows.withColumn("batch", run_stamp(F.col("batch_at"))), landing)
        self._commit(name, landing, False)

    # ---- reading ---------------------------------------------------------------------

    def _landings(self, name: str) -> list[tuple[str, bool]]:
        """Every committed landing of a table in order, one per run, and whether it took waiting rows over."""
        found = self.landings.read().where(F.col("table_name") == name).orderBy("number").collect()
        return [(row["landing_id"], row["takes_over"]) for row in found]

    def has(self, name: str) -> bool:
        """Whether a landing of the table was completed."""
        return bool(self._landings(name))

    def history(self, name: str) -> DataFrame:
        """All rows of committed landings, retired or not."""
        landings = self._landings(name)
        last = max((i for i, (_, takes_over) in enumerate(landings) if takes_over), default=0)
        known, waiting = [landing for landing, _ in landings], [landing for landing, _ in landings[last:]]
        rows = self.tables[name].read().where(F.col("landing_id").isin(known))
        if last:
            rows = rows.where(F.col("batch").isNotNull() | F.col("landing_id").isin(waiting))
        return rows

    def _waiting(self, name: str) -> DataFrame:
        return self.history(name).where("batch is null")

    def _taken_since(self, name: str, run_log: DataFrame) -> bool:
        """Whether a load has happened that takes rows which still wait."""
        last = successful_loads(run_log).agg(F.max("load_at")).first()[0]
        return last is not None and not self._waiting(name).where(F.col("landed_at") <= F.lit(last)).isEmpty()

    def landed_files(self, name: str) -> DataFrame:
        """``file_key, landed_at, first_bad, reason`` of every file taken; the last two are null for accepted ones."""
        known = [landing for landing, _ in self._landings(name)]
        return self.files.read().where((F.col("table_name") == name) & F.col("landing_id").isin(known)).select(
            "file_key", "landed_at", "first_bad", "reason")

    def _live(self, name: str) -> DataFrame:
        rows = self.history(name)
        if self.retired.exists():
            rows = rows.join(self.retired.read().select(*LANDING_KEYS), LANDING_KEYS, "left_anti")
        return rows.drop("batch")

    def bars(self) -> DataFrame:
        return self._live("stock_info")

    def companies(self) -> DataFrame:
        return self._live("company_info")

    def batch(self, name: str, batch_at) -> DataFrame:
        """Live rows of one batch; only its folders are read."""
        at = F.lit(batch_at).cast("timestamp_ntz")
        rows = self.history(name).where((F.col("batch") == batch_at.strftime("%Y-%m-%d_%H-%M-%S-%f")) & (F.col("batch_at") == at))
        if self.retired.exists():
            gone = self.retired.read().where(F.col("batch_at") == at).select("landing_id").distinct()
            rows = rows.join(gone, "landing_id", "left_anti")
        return rows.drop("batch")

    def waiting_batches(self) -> list:
        """Batches with live rows in order: one value per load, found in the partitions alone."""
        keys = [self._live(name).select("batch_at") for name in self.tables]
        found = keys[0].unionByName(keys[1]).where("batch_at is not null").distinct().orderBy("batch_at").collect()
        return [row["batch_at"] for row in found]

    # ---- retiring --------------------------------------------------------------------

    def retire(self, batches: DataFrame) -> None:
        """List the rows' ``batch_at, landing_id`` as merged; listing them again changes nothing."""
        new = batches.select(*LANDING_KEYS).where("batch_at is not null").distinct()
        if self.retired.exists():
            new = new.join(self.retired.read().select(*LANDING_KEYS), LANDING_KEYS, "left_anti")
        self.retired.append(durable(new.withColumn("retired_at", F.localtimestamp())).coalesce(1))

    def retire_through(self, cutoff) -> None:
        """Retire every landed batch at or before ``cutoff``."""
        keys = self.bars().select(*LANDING_KEYS).unionByName(self.companies().select(*LANDING_KEYS))
        self.retire(keys.where(F.col("batch_at") <= F.lit(cutoff).cast("timestamp_ntz")))


def stage_store(spark: SparkSession, folder: str, retired_root: str | None = None) -> LandingStore:
    """The store that the session's jobs share for the stage tables in ``folder``.

    It lies under the checkpoint folder and is named for the tables' paths,
    sizes and times of change, so tables that change get another store.
    """
    state = []
    for name in ("bar_lines", "company_files", "run_log"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        held = files.getContentSummary(path)
        state.append((path.toString(), held.getLength(), held.getFileCount(), files.getFileStatus(path).getModificationTime()))
    name = hashlib.sha256(repr(state).encode()).hexdigest()[:32]
    return LandingStore(spark, f"{ensure_checkpoint_dir(spark).rstrip('/')}/tickerflow/landing/{name}", retired_root)
