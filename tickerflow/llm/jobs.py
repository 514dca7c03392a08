"""The operators applied to whole tables: each job takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import (byte_pairs, language, packing, personal_data, quality, repeated_passages, simhash, url_filter,
                            vector_graph, vector_search, warc)
from tickerflow.session import durable, scratch_path
from tickerflow.sources.tables import read_table

BASE_KINDS = [kind.name for kind in personal_data.KINDS if kind.base]
RULES = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
         url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]
GOOD_SCORE = 0.3


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles and report what the archives hold, read back from them."""
    pages = read_table(spark, folder, "pages")
    path = scratch_path(spark, "warc")
    warc.write_archives(pages, path)
    page_id = F.nullif(F.regexp_replace("record_id", "^urn:page:", ""), F.lit(""))
    return warc.read_archives(spark, path, payloads=False).select(
        page_id.cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.nullif(F.regexp_replace("refers_to", "^urn:page:", ""), F.lit("")).cast("long").alias("refers_to"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicate_components(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs.where(~held_out(F.col("doc_id"))), "text", "lang")
    return language.identify_languages(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings with the same label."""
    found = vector_graph.near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of documents that are not held out."""
    described = durable(quality.document_statistics(read_table(spark, folder, "documents"), ["doc_id"]))
    model = fit_quality(described, read_table(spark, folder, "labels"))
    return quality.score_quality(described, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def fit_quality(described: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    """Learn from one label per document id; ids whose labels disagree are left out."""
    agreed = (labels.where("quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("_other")).where("label = _other"))
    return quality.fit_quality_model(durable(
        described.where(~held_out(F.col("doc_id"))).join(agreed, "doc_id").select("statistics", "label")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), RULES, ["page_id"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-scoring other vectors for every hundredth embedding."""
    found = vector_search.top_k_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 2048 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), capacity=2048).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts and digest of the base kinds, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*BASE_KINDS)
    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    return byte_pairs.round_trip_digests(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes or more that an earlier one holds."""
    found = repeated_passages.without_repeated_passages(read_table(spark, folder, "documents"), width=50)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
