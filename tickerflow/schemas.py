"""Schemas and column lists of the feeds, stage files and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Price fields of one weekly entry, in document order.
SERIES_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

# The ten profile keys the company feed must carry, in load order.
PROFILE_KEYS = ("Symbol", "AssetType", "Name", "Description", "Exchange",
                "Currency", "Country", "Sector", "Industry", "MarketCapitalization")

# Keys under which the API answers with a message instead of data.
API_MESSAGE_KEYS = ("Information", "Note", "Error Message")

# Company columns, in the order of the stage CSV and the landing table.
COMPANY_COLUMNS = ("symbol", "asset_type", "name", "description", "exchange",
                   "currency", "country", "sector", "industry", "market_capitalization")

# Text length limits the company landing table enforces.
COMPANY_LENGTH_LIMITS = {"symbol": 50, "asset_type": 50, "exchange": 50,
                         "currency": 50, "country": 70, "name": 100}

BAR_MEASURES = ("open", "high", "low", "close", "stock_volume")

SERIES_DOC_SCHEMA = T.StructType([
    T.StructField("Meta Data", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Weekly Time Series", T.MapType(
        T.StringType(),
        T.StructType([T.StructField(f, T.StringType()) for f in SERIES_FIELDS]))),
])

PROFILE_DOC_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PROFILE_KEYS])

RAW_DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("requested_symbol", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STAGE_LINE_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

STAGE_FILE_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

BAR_CSV_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

COMPANY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in COMPANY_COLUMNS[:-1]]
    + [T.StructField("market_capitalization", T.LongType())])

LANDING_BAR_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("stock_volume", T.LongType()),
])
