"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept,
and the folder of the input tables.  Its result is written as Parquet and
read again as the next stage's documents.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import jobs, language, packing, personal_data, quality, simhash
from tickerflow.session import durable, scratch_path
from tickerflow.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that no learned language fits."""
    model = language.fit_language_model(docs.where(~jobs.held_out(F.col("doc_id"))), "text", "lang")
    judged = language.identify_languages(docs, model, docs.columns)
    fits = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return judged.where(fits).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad than the quality threshold allows."""
    narrow = durable(quality.document_statistics(docs, ["doc_id"]))
    model = jobs.fit_quality(narrow, read_table(spark, folder, "labels"))
    scored = quality.score_texts(docs, model, docs.columns)
    return scored.where(F.col("score") >= jobs.GOOD_SCORE).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the least id."""
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("row"))
    placed = docs.withColumn("_place", place)
    found = simhash.near_duplicate_components(placed, "_place", "text", shingle=4, max_bits=4)
    kept = found.where(F.col("id") == F.col("component_id")).select(F.col("id")["row"].alias("_row"))
    return placed.join(kept, placed["_place"]["row"] == kept["_row"], "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of at most 2048 ids."""
    return packing.pack_documents(docs, capacity=2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
