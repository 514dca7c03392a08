"""The star schema: date and company dimensions and the weekly price fact.

Landing rows carry ``batch_at``, the load that takes them.  Loads are
insert-only merges: a date, a symbol or a (company, date) pair is stored by
the first batch that brings it and never changed afterwards.

``replay_star`` computes the state after merging every batch in order
without looping over batches.  Because a key is owned by its first batch,
the sequential result is a set computation:

* a date belongs to the least batch that has it (a NULL date adds an
  all-NULL row in every batch that has one, since NULL never matches);
* a symbol's dimension rows are the distinct profiles of its least batch;
* a bar can join only once its symbol is stored, and a (symbol, date) pair
  is owned by the least batch holding an eligible bar for it; all joined
  rows of that batch are inserted, repeats included.

Surrogate ids are dense and ordered by (first batch, natural key, other
columns), so ids given by earlier batches never change when later batches
arrive.  ``merge_batch`` is the same merge for one batch against stored
tables, the form a weekly job runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import day_of_week_sunday0
from tickerflow.operators.joins import materialize_small
from tickerflow.operators.keys import assign_surrogate_keys
from tickerflow.schemas import BAR_MEASURES, COMPANY_COLUMNS
from tickerflow.session import durable

DIM_DATE_COLUMNS = ("date_id", "date", "year", "month", "day", "day_of_week")
DIM_COMPANY_COLUMNS = ("company_id",) + COMPANY_COLUMNS
FACT_COLUMNS = ("company_id", "date_id") + BAR_MEASURES

SMALL_DIMENSION_ROWS = 5_000_000


@dataclass
class Star:
    """The three star tables; dimensions carry ``first_batch_at``, facts ``batch_at``."""

    dim_date: DataFrame
    dim_company: DataFrame
    fact: DataFrame


def date_parts(date: Column) -> list[Column]:
    """Calendar parts of a midnight timestamp; weekday counts Sunday as 0."""
    return [F.year(date).cast("bigint").alias("year"),
            F.month(date).cast("bigint").alias("month"),
            F.dayofmonth(date).cast("bigint").alias("day"),
            day_of_week_sunday0(date).alias("day_of_week")]


def _nulls_last_key(cols: list[str]) -> Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    return F.struct(*parts)


def broadcast_checked(df: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS) -> DataFrame:
    saved, fits = materialize_small(df, max_rows)
    return F.broadcast(saved) if fits else saved


def landed(df: DataFrame) -> DataFrame:
    """Rows that some load takes (``batch_at`` not NULL)."""
    return df.where(F.col("batch_at").isNotNull())


def replay_dim_date(bars: DataFrame) -> DataFrame:
    """``dim_date`` after all batches, with ``first_batch_at``."""
    b = landed(bars)
    real = (b.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.min("batch_at").alias("first_batch_at")))
    nulls = (b.where(F.col("date").isNull()).select(F.col("batch_at").alias("first_batch_at"))
             .distinct().withColumn("date", F.lit(None).cast("timestamp_ntz")))
    rows = real.unionByName(nulls)
    rows = rows.select("first_batch_at", "date", *date_parts(F.col("date")))
    keyed = assign_surrogate_keys(rows, "date_id", ["first_batch_at", "date"])
    return keyed.select(*DIM_DATE_COLUMNS, "first_batch_at")


def _lowest_profile(rows: DataFrame, group: list[str]) -> DataFrame:
    others = [c for c in COMPANY_COLUMNS if c != "symbol"]
    row = F.struct(*[F.col(c) for c in COMPANY_COLUMNS])
    best = rows.groupBy(*group).agg(F.min_by(row, _nulls_last_key(others)).alias("_r"))
    return best.select(*group, *[F.col("_r")[c].alias(c) for c in COMPANY_COLUMNS if c not in group])


def replay_dim_company(companies: DataFrame, dedupe: bool = False) -> DataFrame:
    """``dim_company`` after all batches, with ``first_batch_at``.

    With ``dedupe`` a new symbol gets only its lowest profile (the other nine
    columns compared in order, NULLs last).
    """
    c = landed(companies).select(*COMPANY_COLUMNS, "batch_at")
    first = c.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.min("batch_at").alias("first_batch_at"))
    own = (c.join(broadcast_checked(first), "symbol")
           .where(F.col("batch_at") == F.col("first_batch_at"))
           .select(*COMPANY_COLUMNS, "first_batch_at"))
    nulls = (c.where(F.col("symbol").isNull())
             .select(*COMPANY_COLUMNS, F.col("batch_at").alias("first_batch_at")))
    rows = own.unionByName(nulls)
    if dedupe:
        rows = _lowest_profile(rows.withColumn("_sym", F.coalesce(F.concat(F.lit("="), "symbol"), F.lit(""))),
                               ["first_batch_at", "_sym"]).drop("_sym")
        rows = rows.select(*COMPANY_COLUMNS, "first_batch_at")
    else:
        rows = rows.distinct()
    keyed = assign_surrogate_keys(rows, "company_id", ["first_batch_at", "symbol"])
    return keyed.select(*DIM_COMPANY_COLUMNS, "first_batch_at")


def _dedupe_fact(joined: DataFrame) -> DataFrame:
    measures = list(BAR_MEASURES)
    keep = [c for c in joined.columns if c not in ("company_id", "date_id")]
    row = F.struct(*[F.col(c) for c in keep])
    best = joined.groupBy("company_id", "date_id").agg(
        F.min_by(row, _nulls_last_key(measures)).alias("_r"))
    return best.select("company_id", "date_id", *[F.col("_r")[c].alias(c) for c in keep])


def replay_fact(bars: DataFrame, dim_company: DataFrame, dim_date: DataFrame,
                dedupe: bool = False) -> DataFrame:
    """Fact rows after all batches: ``company_id, date_id``, measures, ``batch_at, year``.

    Bars take the first batch and the least id of their symbol and the id of
    their date from size-checked broadcasts.  Both ids make one number for
    the (symbol, date) pair, by which the bars are dealt once to find the
    owning batch and keep only its bars.
    """
    b = landed(bars).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    named = dim_company.where(F.col("symbol").isNotNull())
    own = Window.partitionBy("symbol")
    companies = broadcast_checked(named.select("company_id", "symbol", F.min("company_id").over(own).alias("_symbol_id"),
                                               F.min("first_batch_at").over(own).alias("_sym_batch")))
    symbols = companies.where(F.col("company_id") == F.col("_symbol_id")).select("symbol", "_symbol_id", "_sym_batch")
    dates = broadcast_checked(dim_date.where(F.col("date").isNotNull()).select("date_id", "date", F.col("year").cast("int")))
    eligible = (b.join(symbols, "symbol").where(F.col("batch_at") >= F.col("_sym_batch")).join(dates, "date")
                .select((F.shiftleft("_symbol_id", 32) + F.col("date_id")).alias("_pair"), *BAR_MEASURES, "batch_at", "year"))
    owner = F.min("batch_at").over(Window.partitionBy("_pair"))
    owned = eligible.withColumn("_owner", owner).where(F.col("batch_at") == F.col("_owner")).select(
        F.shiftright("_pair", 32).alias("_symbol_id"), F.col("_pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("date_id"),
        *BAR_MEASURES, "batch_at", "year")
    joined = owned.join(companies.select("company_id", "_symbol_id"), "_symbol_id").select(
        "company_id", "date_id", *BAR_MEASURES, "batch_at", "year")
    return _dedupe_fact(joined) if dedupe else joined


def replay_star(bars: DataFrame, companies: DataFrame, dedupe: bool = False) -> Star:
    """Merge every batch in order (set-based; see the module docstring)."""
    dim_date = replay_dim_date(bars).transform(durable)
    dim_company = replay_dim_company(companies, dedupe).transform(durable)
    fact = replay_fact(bars, dim_company, dim_date, dedupe)
    return Star(dim_date, dim_company, fact)


def first_batch(bars: DataFrame, companies: DataFrame) -> Column | None:
    """The earliest non-NULL ``batch_at`` of either landing table, as a literal."""
    row = (landed(bars).select("batch_at").unionByName(landed(companies).select("batch_at"))
           .agg(F.min("batch_at").alias("b")).first())
    return None if row is None or row["b"] is None else F.lit(row["b"]).cast("timestamp_ntz")


def only_batch(df: DataFrame, batch: Column) -> DataFrame:
    return df.where(F.col("batch_at") == batch)


def fact_with_dimensions(star: Star) -> DataFrame:
    """Fact rows with symbol, name, capitalization and date from the dimensions."""
    comp = star.dim_company.select("company_id", "symbol", "name", "market_capitalization")
    dates = star.dim_date.select("date_id", "date", "day_of_week")
    return star.fact.join(broadcast_checked(comp), "company_id").join(broadcast_checked(dates), "date_id")


def initial_load(bars: DataFrame, companies: DataFrame) -> Star:
    """Build the three tables from scratch out of the earliest batch only."""
    batch = first_batch(bars, companies)
    if batch is None:
        batch = F.lit(None).cast("timestamp_ntz")
    return replay_star(only_batch(bars, batch), only_batch(companies, batch))


def table_counts(star: Star) -> DataFrame:
    """Row counts of the two dimensions and the fact."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")

    return (count(star.dim_date, "dim_date")
            .unionByName(count(star.dim_company, "dim_company"))
            .unionByName(count(star.fact, "fact_weekly_stock_price")))


# ---- one batch against stored tables ---------------------------------------------------

def new_dates(batch_bars: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct dates of the batch that ``dim_date`` lacks (a NULL date is always new)."""
    d = batch_bars.select("date").distinct()
    return d.join(dim_date.select("date"), "date", "left_anti").select("date", *date_parts(F.col("date")))


def new_companies(batch_companies: DataFrame, dim_company: DataFrame, dedupe: bool = False) -> DataFrame:
    """Distinct profiles of the batch whose symbol is not stored yet."""
    rows = batch_companies.select(*COMPANY_COLUMNS).distinct()
    rows = rows.join(dim_company.select("symbol").distinct(), "symbol", "left_anti")
    if dedupe:
        rows = _lowest_profile(rows.withColumn("_sym", F.coalesce(F.concat(F.lit("="), "symbol"), F.lit(""))), ["_sym"]).drop("_sym")
        rows = rows.select(*COMPANY_COLUMNS)
    return rows


def next_id(dim: DataFrame, id_col: str) -> DataFrame:
    """One-row frame holding the stored maximum id plus one (1 for an empty table)."""
    return dim.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).alias("_start"))


def new_facts(batch_bars: DataFrame, dim_company: DataFrame, dim_date: DataFrame,
              fact: DataFrame, dedupe: bool = False) -> DataFrame:
    """Joined bars of the batch whose (company_id, date_id) the fact lacks."""
    companies = broadcast_checked(dim_company.where(F.col("symbol").isNotNull()).select("company_id", "symbol"))
    dates = broadcast_checked(dim_date.where(F.col("date").isNotNull()).select("date_id", "date", F.col("year").cast("int")))
    joined = (batch_bars.join(companies, "symbol").join(dates, "date")
              .select("company_id", "date_id", *BAR_MEASURES, "year")).transform(durable)
    # Only stored keys of the batch's years can collide; there are as many years as the calendar has.
    years = [row["year"] for row in joined.select("year").distinct().collect()]
    stored = fact.where(F.col("year").isin(years)).select("company_id", "date_id").distinct()
    fresh = joined.join(stored, ["company_id", "date_id"], "left_anti")
    return _dedupe_fact(fresh) if dedupe else fresh


def bars_without_company(bars: DataFrame, star: Star) -> DataFrame:
    """``batch_at, symbol, bars, dates_added``: landed bars whose symbol no company row carried when they were merged."""
    companies = star.dim_company.groupBy("symbol").agg(F.min("first_batch_at").alias("_company_at"))
    dates = star.dim_date.where("date is not null").select("date", F.col("first_batch_at").alias("_date_at"))
    gone = (landed(bars).join(companies, "symbol", "left").join(dates, "date", "left")
            .where(F.col("_company_at").isNull() | (F.col("_company_at") > F.col("batch_at"))))
    return gone.groupBy("batch_at", "symbol").agg(
        F.count("*").alias("bars"), F.count(F.when(F.col("_date_at") == F.col("batch_at"), 1)).alias("dates_added"))
