"""The keys and value types that raw JSON documents hold, counted per document.

The shape of a document is not known beforehand, so each body is parsed and
walked once; only its distinct paths leave the task.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_KEY = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")
VALUE_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def document_shape(body: str | None) -> list[dict]:
    """``path, value_type, found`` of a complete JSON object; nothing for any other text.

    Keys are joined by a slash, a date as key becomes ``*`` and an array
    element ``[]``.  Of a repeated key only the last value counts.  Text
    nested deeper than the parser goes counts as no object.
    """
    try:
        document = json.loads(body or "", parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return []
    found, waiting = Counter(), [("", document)] if isinstance(document, dict) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [("*" if DATE_KEY.fullmatch(key) else key, held) for key, held in value.items()]
        else:
            inner = [("[]", held) for held in value]
        for key, held in inner:
            # Half of a surrogate pair, which no UTF-8 text can hold, becomes a question mark.
            place = path + key.encode(errors="replace").decode()
            found[place, VALUE_TYPES[type(held)]] += 1
            if isinstance(held, (dict, list)):
                waiting.append((place + "/", held))
    return [{"path": path, "value_type": kind, "found": count} for (path, kind), count in found.items()]


SHAPE = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("value_type", T.StringType()),
                                  T.StructField("found", T.LongType())]))


@F.pandas_udf(SHAPE)
def _shapes(bodies: pd.Series) -> pd.Series:
    return bodies.map(document_shape)


def profile_documents(docs: DataFrame) -> DataFrame:
    """Documents and values per path and value type, with the first and last arrival of such a document."""
    values = docs.select("landed_at", F.explode(_shapes("body")).alias("value")).select("landed_at", "value.*")
    return values.groupBy("path", "value_type").agg(
        F.count("*").alias("documents"), F.sum("found").alias("value_count"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
