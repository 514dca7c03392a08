"""The weekly incremental load against stored star tables.

``IncrementalLoader.merge`` runs one batch: dates, then companies, then
facts resolved against the updated dimensions.  Each step materializes its
new rows before appending them, because the anti-join reads the same table
it appends to.  Each step is idempotent: rerunning a merged batch adds
nothing, so a load interrupted between steps completes on rerun.

The fact is partitioned by year, and a merge reads only the years of its batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import star as S
from tickerflow.operators.keys import assign_surrogate_keys
from tickerflow.operators.restatement import CHANGE_COLUMNS, find_restatements, repaired_fact
from tickerflow.plans.landing_store import LANDING_KEYS, LandingStore
from tickerflow.schemas import COMPANY_COLUMNS
from tickerflow.session import durable
from tickerflow.sources.stored_tables import StoredTable

STAR_TABLES = {
    "dim_date": ("date_id bigint, date timestamp_ntz, year bigint, month bigint, day bigint, day_of_week bigint, "
                 "first_batch_at timestamp_ntz", ()),
    "dim_company": ("company_id bigint, " + ", ".join(f"{c} string" for c in COMPANY_COLUMNS[:-1])
                    + ", market_capitalization bigint, first_batch_at timestamp_ntz", ()),
    "fact_weekly_stock_price": ("company_id bigint, date_id bigint, open double, high double, low double, close double, "
                                "stock_volume bigint, batch_at timestamp_ntz, year int", ("year",)),
}


def star_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    columns, partition_by = STAR_TABLES[name]
    return StoredTable(spark, f"{root.rstrip('/')}/{name}", columns, partition_by)


def write_star(star: S.Star, root: str) -> S.Star:
    """Write the three tables under ``root``, which holds none yet, and return them read back."""
    tables = [star_table(star.fact.sparkSession, root, name) for name in STAR_TABLES]
    for table, rows in zip(tables, (star.dim_date, star.dim_company, star.fact)):
        table.append(rows)
    return S.Star(*[table.read() for table in tables])


class IncrementalLoader:
    """Insert-only merges of one batch into stored ``dim_date``, ``dim_company`` and fact."""

    def __init__(self, spark: SparkSession, root: str, dedupe: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dedupe = dedupe

    def _table(self, name: str) -> StoredTable:
        return star_table(self.spark, self.root, name)

    def dim_date(self) -> DataFrame:
        return self._table("dim_date").read()

    def dim_company(self) -> DataFrame:
        return self._table("dim_company").read()

    def fact(self) -> DataFrame:
        return self._table("fact_weekly_stock_price").read()

    def star(self) -> S.Star:
        return S.Star(self.dim_date(), self.dim_company(), self.fact())

    def _append(self, df: DataFrame, name: str) -> int:
        saved = df.transform(durable)
        n = saved.count()
        if n:
            self._table(name).append(saved)
        return n

    def merge(self, bars: DataFrame, companies: DataFrame, batch_at) -> dict[str, int]:
        """Merge one batch; returns the number of rows added to each table."""
        b = F.lit(batch_at).cast("timestamp_ntz")
        dim_date = self.dim_date()
        dates = S.new_dates(bars, dim_date)
        # The all-NULL date row of this batch may exist from an interrupted run.
        if dim_date.where(F.col("date").isNull() & (F.col("first_batch_at") == b)).limit(1).count():
            dates = dates.where(F.col("date").isNotNull())
        dates = assign_surrogate_keys(dates, "date_id", ["date"], S.next_id(dim_date, "date_id"))
        added_dates = self._append(dates.select(*S.DIM_DATE_COLUMNS, b.alias("first_batch_at")), "dim_date")

        dim_company = self.dim_company()
        comps = S.new_companies(companies, dim_company, self.dedupe)
        if dim_company.where(F.col("symbol").isNull() & (F.col("first_batch_at") == b)).limit(1).count():
            comps = comps.where(F.col("symbol").isNotNull())
        comps = assign_surrogate_keys(comps, "company_id", ["symbol"], S.next_id(dim_company, "company_id"))
        added_companies = self._append(comps.select(*S.DIM_COMPANY_COLUMNS, b.alias("first_batch_at")),
                                       "dim_company")

        facts = S.new_facts(bars, self.dim_company(), self.dim_date(), self.fact(), self.dedupe)
        added_facts = self._append(facts.select(*S.FACT_COLUMNS, "year", b.alias("batch_at")),
                                   "fact_weekly_stock_price")
        return {"dim_date": added_dates, "dim_company": added_companies, "fact": added_facts}


def dropped_bars(spark: SparkSession, root: str) -> StoredTable:
    """The report of bars that merges dropped for lack of a company, kept beside the star."""
    return StoredTable(spark, f"{root}/dropped_bars", "batch_at timestamp_ntz, symbol string, bars bigint, dates_added bigint")


def merge_landed_batch(loader: IncrementalLoader, store: LandingStore, batch) -> dict[str, int]:
    """Merge the waiting landing rows of one batch, then retire exactly those; returns the rows added per table.

    Rows that land during the merge wait for the next one.
    """
    bars, companies = store.batch("stock_info", batch), store.batch("company_info", batch)
    added = loader.merge(bars.drop(*LANDING_KEYS), companies.drop(*LANDING_KEYS), batch)
    report = dropped_bars(store.spark, loader.root)
    known = report.read().select("batch_at", "symbol")
    report.append(durable(S.bars_without_company(bars, loader.star()).join(known, ["batch_at", "symbol"], "left_anti")))
    store.retire(bars.select(*LANDING_KEYS).unionByName(companies.select(*LANDING_KEYS)))
    return added


class Warehouse:
    """A landing store and the star schema merged from it, under one root that every weekly run is given.

    The first run builds the star from all batches at once; later runs merge
    only batches with rows that wait.  A star is written to a folder of its
    own with the list of batches it holds, and counts once ``stars`` names
    it, so a first run that was interrupted is begun again.
    """

    def __init__(self, spark: SparkSession, root: str, store: LandingStore | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.stars = StoredTable(spark, f"{self.root}/stars", "folder string, number bigint")
        self.landing = store or LandingStore(spark, f"{self.root}/landing")
        found = self.stars.read().orderBy(F.desc("number")).first()
        self._open(found["folder"] if found else None)

    def _open(self, folder: str | None) -> None:
        self._folder = folder
        self.loader = IncrementalLoader(self.spark, f"{self.root}/{folder}") if folder else None
        self.store = LandingStore(self.spark, self.landing.root, f"{self.root}/{folder}") if folder else self.landing

    def merge_waiting(self, through=None) -> list:
        """Bring the star up to date with the landed batches, up to ``through`` if given; returns those merged one by one."""
        merged = []
        if self.loader is None:
            self._build(through)
        else:
            for batch in self.store.waiting_batches():
                if through is None or batch <= through:
                    merge_landed_batch(self.loader, self.store, batch)
                    merged.append(batch)
        return merged

    def _build(self, through) -> None:
        folder = f"star-{uuid.uuid4().hex}"
        store = LandingStore(self.spark, self.landing.root, f"{self.root}/{folder}")
        due = F.lit(True) if through is None else F.col("batch_at") <= F.lit(through).cast("timestamp_ntz")
        bars, companies = store.bars().where(due), store.companies().where(due)
        star = write_star(S.replay_star(bars, companies), f"{self.root}/{folder}")
        dropped_bars(self.spark, f"{self.root}/{folder}").append(S.bars_without_company(bars, star))
        store.retire(bars.select(*LANDING_KEYS).unionByName(companies.select(*LANDING_KEYS)))
        self._publish(folder)

    def _publish(self, folder: str) -> None:
        """Make a complete star the one that readers and later runs open."""
        row = self.spark.createDataFrame([(folder, self.stars.read().count() + 1)], self.stars.schema)
        self.stars.append(row.coalesce(1))
        self._open(folder)

    def restate(self) -> DataFrame:
        """Repair the stored facts from the landed bars; returns the changes.  A second repair finds none.

        The repaired star is written beside the old one and then takes its
        place, so a repair that was interrupted leaves the old one as it was.
        """
        star = self.loader.star()
        changes = durable(find_restatements(star, self.landing.history("stock_info")))
        if not changes.isEmpty():
            folder = f"star-{uuid.uuid4().hex}"
            write_star(S.Star(star.dim_date, star.dim_company, repaired_fact(star, changes)), f"{self.root}/{folder}")
            for table in (dropped_bars(self.spark, f"{self.root}/{folder}"), LandingStore(self.spark, self.landing.root, f"{self.root}/{folder}").retired):
                table.append(StoredTable(self.spark, table.path.replace(folder, self._folder), table.columns).read())
            self._publish(folder)
        return changes.select(*CHANGE_COLUMNS)
