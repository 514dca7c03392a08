"""Validating and flattening raw API responses, one JSON document per object.

Documents are parsed with explicit schemas (never inferred: every date of
a series would become a column).  Validation and flattening are per-row
column expressions, so a document is never moved between tasks.

* A body counts as an object when it still parses inside an enclosing one,
  which text after its end or a second object would break.
* Types come from the parsed values, so a number is not mistaken for a
  string, nor a string that holds JSON for an object.
* A series is read as a map; when a date key repeats inside one document
  the last entry counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.casts import to_double_strict, to_long_truncating
from tickerflow.functions.dates import parse_iso_date
from tickerflow.functions.text import file_suffix_is
from tickerflow.schemas import API_MESSAGE_KEYS, PROFILE_DOC_SCHEMA, PROFILE_KEYS, SERIES_DOC_SCHEMA

SERIES_FEED = "weekly_series"
OVERVIEW_FEED = "company_overview"

_STRICT = {"allowSingleQuotes": "false"}
_SERIES_PARTS = "`Meta Data` struct<`2. Symbol`: variant>, `Weekly Time Series` map<string, string>"


def _complete_object_keys(body: Column) -> Column:
    """Top-level keys of a complete JSON object, NULL if the body is anything else."""
    enclosed = F.concat(F.lit('[{"body":'), body, F.lit("}]"))
    parsed = F.from_json(enclosed, "array<map<string, map<string, string>>>", _STRICT)
    return F.when((F.size(parsed) == 1) & (F.size(F.get(parsed, 0)) == 1), F.map_keys(F.get(parsed, 0)["body"]))


def _is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _message(body: Column) -> Column:
    msg = F.from_json(body, ", ".join(f"`{k}` string" for k in API_MESSAGE_KEYS))
    return F.coalesce(*[msg[k] for k in API_MESSAGE_KEYS])


def _has_any(keys: Column, names) -> Column:
    cond = F.lit(False)
    for n in names:
        cond = cond | F.array_contains(keys, n)
    return cond


def series_checks(docs: DataFrame) -> DataFrame:
    """Add ``_keys``, ``_symbol`` (string or NULL), ``_is_series`` and the verdict columns."""
    d = docs.withColumn("_keys", _complete_object_keys(F.col("body")))
    d = d.withColumn("_parts", F.from_json("body", _SERIES_PARTS, _STRICT))
    symbol = F.col("_parts")["Meta Data"]["2. Symbol"]
    d = d.withColumn("_symbol", F.when(_is_string(symbol), F.try_variant_get(symbol, "$", "string")))
    d = d.withColumn("_is_series", F.col("_parts")["Weekly Time Series"].isNotNull()).drop("_parts")
    has_parts = F.array_contains("_keys", "Meta Data") | F.array_contains("_keys", "Weekly Time Series")
    d = d.withColumn("_message", ~has_parts & _has_any(F.col("_keys"), API_MESSAGE_KEYS))
    reason = (F.when(~file_suffix_is(F.col("object_key")), "not_json_object_key")
              .when(F.col("_keys").isNull(), "unparsable")
              .when(F.col("_message"), "api_message")
              .when(F.col("_symbol").isNull(), "missing_symbol")
              .when(~F.col("_is_series"), "missing_series"))
    d = d.withColumn("reason", reason)
    return d.withColumn("message", F.when(F.col("reason") == "api_message", _message(F.col("body"))))


def validate_series_documents(docs: DataFrame) -> DataFrame:
    """One verdict per raw series object: accepted, first failing reason, API message."""
    d = series_checks(docs)
    return d.select("doc_id", F.col("reason").isNull().alias("accepted"), "reason", "message")


def _last_entry_per_key(entries: Column) -> Column:
    """Keep the last entry of every repeated key (documents without repeats pass unchanged)."""
    keys = F.transform(entries, lambda e: e["key"])
    indexed = F.transform(entries, lambda e, i: F.struct(e.alias("e"), i.alias("i")))
    dedup = F.transform(
        F.filter(indexed, lambda x: ~F.exists(
            F.slice(keys, x["i"] + 2, F.greatest(F.size(keys) - x["i"] - 1, F.lit(1))),
            lambda k: (k == x["e"]["key"]) & (x["i"] + 1 < F.size(keys)))),
        lambda x: x["e"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(dedup)


def flatten_weekly_series(docs: DataFrame) -> DataFrame:
    """Typed bars, one per series entry of every accepted document."""
    d = series_checks(docs).where(F.col("reason").isNull())
    parsed = d.select("doc_id", F.col("_symbol").alias("symbol"),
                      F.from_json("body", SERIES_DOC_SCHEMA)["Weekly Time Series"].alias("_series"))
    entries = _last_entry_per_key(F.map_entries("_series"))
    # A plain explode would make Spark parse each series once more, to leave out the empty ones beforehand.
    rows = parsed.select("doc_id", "symbol", F.explode_outer(entries).alias("_e")).where("_e is not null")
    v = F.col("_e.value")
    return rows.select(
        "doc_id", "symbol",
        F.col("_e.key").alias("date_key"),
        parse_iso_date(F.col("_e.key")).alias("date"),
        to_double_strict(v["1. open"]).alias("open"),
        to_double_strict(v["2. high"]).alias("high"),
        to_double_strict(v["3. low"]).alias("low"),
        to_double_strict(v["4. close"]).alias("close"),
        to_long_truncating(v["5. volume"]).alias("volume"),
    )


def series_row_counts(docs: DataFrame) -> DataFrame:
    """Per document: the verdict and the number of bars it yields."""
    d = series_checks(docs)
    n = F.size(F.array_distinct(F.map_keys(
        F.from_json("body", SERIES_DOC_SCHEMA)["Weekly Time Series"])))
    return d.select("doc_id", "object_key", "reason",
                    F.when(F.col("reason").isNull(), F.coalesce(n, F.lit(0))).otherwise(0).cast("bigint").alias("rows_out"))


def overview_checks(docs: DataFrame) -> DataFrame:
    """Add ``_keys``, ``_p`` (the ten keys as strings), ``missing`` and ``reason``."""
    d = docs.withColumn("_keys", _complete_object_keys(F.col("body")))
    d = d.withColumn("_p", F.from_json("body", PROFILE_DOC_SCHEMA))
    absent = [F.when(~F.array_contains("_keys", k), F.lit(k)) for k in PROFILE_KEYS]
    nulls = [F.when(F.array_contains("_keys", k) & F.col("_p")[k].isNull(), F.lit(k)) for k in PROFILE_KEYS]
    either = [F.coalesce(a, n) for a, n in zip(absent, nulls)]
    d = d.withColumn("missing", F.filter(F.array(*either), lambda x: x.isNotNull()))
    any_absent = F.exists(F.array(*absent), lambda x: x.isNotNull())
    d = d.withColumn("_message", _has_any(F.col("_keys"), API_MESSAGE_KEYS) & ~F.array_contains("_keys", "Symbol"))
    reason = (F.when(~file_suffix_is(F.col("object_key")), "not_json_object_key")
              .when(F.col("_keys").isNull(), "unparsable")
              .when(F.size("_keys") == 0, "empty")
              .when(F.col("_message"), "api_message")
              .when(any_absent, "missing_field")
              .when(F.size("missing") > 0, "null_field"))
    d = d.withColumn("reason", reason)
    missing = F.when(F.col("_keys").isNull() | ~file_suffix_is(F.col("object_key")),
                     F.array().cast("array<string>")).otherwise(F.col("missing"))
    return d.withColumn("missing", missing)


def validate_overview_documents(docs: DataFrame) -> DataFrame:
    """One verdict per raw profile object: accepted, first failing reason, absent or null keys."""
    d = overview_checks(docs)
    return d.select("doc_id", F.col("reason").isNull().alias("accepted"), "reason", "missing")


def flatten_company_overviews(docs: DataFrame) -> DataFrame:
    """One typed company row per accepted profile document whose ten values are all strings."""
    d = overview_checks(docs).where(F.col("reason").isNull())
    d = d.withColumn("_typed", F.from_json("body", ", ".join(f"`{k}` variant" for k in PROFILE_KEYS), _STRICT))
    for k in PROFILE_KEYS:
        d = d.where(_is_string(F.col("_typed")[k]))
    p = F.col("_p")
    return d.select(
        "doc_id",
        p["Symbol"].alias("symbol"), p["AssetType"].alias("asset_type"), p["Name"].alias("name"),
        p["Description"].alias("description"), p["Exchange"].alias("exchange"),
        p["Currency"].alias("currency"), p["Country"].alias("country"), p["Sector"].alias("sector"),
        p["Industry"].alias("industry"),
        to_long_truncating(p["MarketCapitalization"]).alias("market_capitalization"),
    )


def read_raw_objects(spark, path: str, glob: str = "*.json", one_per_line: bool = False):
    """Raw objects under a prefix as ``object_key, landed_at, body`` rows.

    Files are listed recursively and filtered by ``glob`` (for example
    ``*.json``; the filter is case-sensitive, like the key test).  Each file
    is one document, or one document per line with ``one_per_line``.  The
    object key is the file path and ``landed_at`` its modification time.
    """
    reader = (spark.read.format("text").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob).option("wholetext", str(not one_per_line).lower()))
    df = reader.load(path)
    return df.select(F.col("_metadata.file_path").alias("object_key"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                     F.col("value").alias("body"))
