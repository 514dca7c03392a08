"""Symbol normalization, key suffix tests and URL templating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(_SPACE))


def normalize_symbol(c: Column) -> Column:
    """Trimmed, upper-cased symbol; NULL when nothing is left."""
    s = F.upper(strip_space(c))
    return F.when(F.length(s) > 0, s)


def normalize_watch_symbol(c: Column) -> Column:
    """Watch-list symbol: trimmed, one leading ``$`` dropped, upper-cased."""
    s = F.regexp_replace(strip_space(c), r"^\$", "")
    s = F.upper(s)
    return F.when(F.length(s) > 0, s)


def file_suffix_is(key: Column, suffix: str = ".json") -> Column:
    """Case-sensitive test that an object key ends with the suffix."""
    return key.endswith(suffix)


def fill_url(template: Column, function: Column, symbol: Column) -> Column:
    """Fill ``{function}`` and ``{symbol}``; ``{apikey}`` stays for the fetcher."""
    url = F.replace(template, F.lit("{function}"), function)
    return F.replace(url, F.lit("{symbol}"), symbol)
