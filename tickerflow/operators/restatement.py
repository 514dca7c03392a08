"""Finding and repairing what insert-only merges leave wrong in the stored price facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.text import normalize_symbol
from tickerflow.operators.keys import assign_surrogate_keys
from tickerflow.operators.star import Star, broadcast_checked, fact_with_dimensions, landed
from tickerflow.schemas import BAR_MEASURES
from tickerflow.session import stored

CHANGE_COLUMNS = ("symbol", "date", "change", "stored_rows", *BAR_MEASURES)


def _stored_pairs(star: Star) -> DataFrame:
    """Stored facts by normalized symbol and date: how many, and per measure the least, the greatest and how many are known."""
    rows = fact_with_dimensions(star).withColumn("symbol", normalize_symbol(F.col("symbol"))).where("symbol is not null")
    # Plain numbers are summed up in a hash table; structs of them would have to be sorted.
    bounds = [end(name).alias(f"_{prefix}_{name}") for name in BAR_MEASURES
              for prefix, end in (("least", F.min), ("most", F.max), ("known", F.count))]
    return rows.groupBy("symbol", "date").agg(F.count("*").alias("stored_rows"), *bounds)


def _differs(measures: dict[str, Column]) -> Column:
    """Whether any stored row of the pair has other measures; a null is equal to nulls only."""
    same = F.lit(True)
    for name, value in measures.items():
        known = F.col(f"_known_{name}")
        same = same & F.when(value.isNull(), known == 0).otherwise(
            (known == F.col("stored_rows")) & (F.col(f"_least_{name}") == value) & (F.col(f"_most_{name}") == value))
    return ~same


def find_restatements(star: Star, bars: DataFrame) -> DataFrame:
    """One row per (symbol, date) that a repair would change, with the measures it should have.

    The last landed complete bar of a pair counts: ``add`` where no fact is
    stored, ``update`` where one differs, ``dedupe`` where several are equal.
    """
    symbols = star.dim_company.select(normalize_symbol(F.col("symbol")).alias("symbol")).where("symbol is not null").distinct()
    complete = landed(bars).withColumn("symbol", normalize_symbol(F.col("symbol"))).dropna(
        subset=["symbol", "date", *BAR_MEASURES])
    last = (complete.groupBy("symbol", "date")
            .agg(F.max_by(F.struct(*BAR_MEASURES), F.struct("landed_at", "file_key", "line_no")).alias("bar"))
            .join(symbols, "symbol", "left_semi"))
    change = (F.when(F.col("stored_rows").isNull(), "add").when(_differs({name: F.col("bar")[name] for name in BAR_MEASURES}), "update")
              .when(F.col("stored_rows") > 1, "dedupe"))
    return (last.join(_stored_pairs(star), ["symbol", "date"], "left").withColumn("change", change)
            .where("change is not null")
            .select("symbol", "date", "change", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "bar.*"))


def repaired_fact(star: Star, changes: DataFrame) -> DataFrame:
    """The fact after the repair: each changed pair has one row, under the least id of its symbol; others stay."""
    ids = (star.dim_company.select("company_id", normalize_symbol(F.col("symbol")).alias("symbol")).where("symbol is not null"))
    dates = star.dim_date.where("date is not null").select("date_id", "date", F.col("year").cast("int"))
    gone = changes.select("symbol", "date").join(ids, "symbol").join(dates, "date").select("company_id", "date_id")
    kept = star.fact.join(gone, ["company_id", "date_id"], "left_anti")
    added = (changes.join(ids.groupBy("symbol").agg(F.min("company_id").alias("company_id")), "symbol").join(dates, "date")
             .select("company_id", "date_id", *BAR_MEASURES, F.lit(None).cast("timestamp_ntz").alias("batch_at"), "year"))
    return kept.select(*added.columns).unionByName(added)


def audit_against_source(star: Star, reported: DataFrame, documents: DataFrame) -> DataFrame:
    """Each (symbol, date) where the stored facts and the newest report that covers the day disagree.

    ``reported`` has the bars of every document and ``documents`` its
    ``landed_at``.  A document covers the days from its first to its last bar.

    Documents are numbered by age.  The newest bar of a day counts if its
    document is also the newest that covers the day; otherwise that one has none.
    """
    ages = documents.groupBy("doc_id").agg(F.max("landed_at").alias("_at")).select(F.struct("_at", "doc_id").alias("_document"))
    ages = broadcast_checked(assign_surrogate_keys(ages, "_age", ["_document"]).select("_document.doc_id", "_age"))
    bars = reported.where("date is not null").withColumn("symbol", normalize_symbol(F.col("symbol"))).where("symbol is not null")
    values = F.struct("open", "high", "low", "close", F.col("volume").alias("stock_volume"))
    bars = stored(bars.groupBy("doc_id", "symbol", F.col("date").cast("date").alias("date")).agg(F.max_by(values, "date_key").alias("bar"))
                  .join(ages, "doc_id").select("_age", "symbol", "date", "bar.*"))
    newest = bars.groupBy("symbol", "date").agg(F.max("_age").alias("_age"), *[F.max_by(name, "_age").alias(name) for name in BAR_MEASURES])
    facts = _stored_pairs(star).withColumn("date", F.col("date").cast("date"))
    days = newest.join(facts, ["symbol", "date"], "full").withColumn("year", F.year("date"))
    # Cut at the ends of each year, most documents of a symbol cover the same days, and only the newest of those counts.
    spans = (bars.groupBy("_age", "symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
             .withColumn("year", F.explode(F.sequence(F.year("_first"), F.year("_last"))))
             .groupBy("symbol", "year", F.greatest("_first", F.make_date("year", F.lit(1), F.lit(1))).alias("_first"),
                      F.least("_last", F.make_date("year", F.lit(12), F.lit(31))).alias("_last")).agg(F.max("_age").alias("_age"))
             .groupBy("symbol", "year").agg(F.collect_list(F.struct("_first", "_last", "_age")).alias("_spans")))
    covering = F.filter("_spans", lambda span: F.col("date").between(span["_first"], span["_last"]))
    compared = (days.join(spans, ["symbol", "year"])
                .withColumn("_covers", F.array_max(F.transform(covering, lambda span: span["_age"]))).where("_covers is not null"))
    has_bar = F.col("_age").eqNullSafe(F.col("_covers"))
    finding = (F.when(F.col("stored_rows").isNull() & has_bar, "missing")
               .when(~has_bar & F.col("stored_rows").isNotNull(), "unknown")
               .when(has_bar & _differs({name: F.col(name) for name in BAR_MEASURES}), "different")
               .when(has_bar & (F.col("stored_rows") > 1), "repeated"))
    measures = [F.when(has_bar, F.col(name)).alias("volume" if name == "stock_volume" else name) for name in BAR_MEASURES]
    return (compared.withColumn("finding", finding).where("finding is not null")
            .join(ages.withColumnRenamed("_age", "_covers"), "_covers")
            .select("symbol", "date", "finding", "doc_id", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), *measures))
