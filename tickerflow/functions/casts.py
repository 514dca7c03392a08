"""Text-to-number conversions with explicit, session-independent rules.

Spark 4 runs with ANSI casts by default, where a bad value raises; the
feeds are dirty, so every conversion here is a ``try_`` variant guarded by
a pattern.  None of them changes session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unenclosed CSV tokens that the stage loads read as NULL (besides the empty field).
NULL_TOKENS = ("NULL", "null")

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Optional sign, digits, optional fraction: the form a legacy integer cast accepts.
_TRUNCATABLE = r"^\s*([+-]?)([0-9]*)(\.[0-9]*)?\s*$"


def to_double_lenient(c: Column) -> Column:
    """Any text Spark reads as a double, else NULL (``'None'`` gives NULL)."""
    return c.try_cast("double")


def to_double_strict(c: Column) -> Column:
    """A number as a double, NULL when the text is not a number.

    A sign, a fraction and an exponent are accepted; words such as ``'None'``
    and type suffixes as in ``'1.5d'`` fail.
    """
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def to_bigint_strict(c: Column) -> Column:
    """An optionally signed integer literal as a 64-bit integer, else NULL.

    Out-of-range values give NULL as well.
    """
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def to_long_truncating(c: Column) -> Column:
    """Legacy integer cast: sign, digits and a fraction that is truncated.

    ``'12.7'`` gives 12, ``'-12.7'`` gives -12, ``'.5'`` gives 0 and ``'+3'``
    gives 3; ``'None'``, ``'-'``, ``''``, ``'1e3'``, ``'1,000'`` and values out
    of the 64-bit range give NULL.
    """
    sign = F.regexp_extract(c, _TRUNCATABLE, 1)
    digits = F.regexp_extract(c, _TRUNCATABLE, 2)
    frac = F.regexp_extract(c, _TRUNCATABLE, 3)
    ok = c.rlike(_TRUNCATABLE) & ((F.length(digits) > 0) | (F.length(frac) > 1))
    whole = F.when(F.length(digits) == 0, F.lit("0")).otherwise(digits)
    return F.when(ok, F.concat(sign, whole).try_cast("bigint"))


def unquote_field(raw: Column) -> tuple[Column, Column]:
    """Split a raw CSV field into (value, enclosed).

    A field wholly enclosed in double quotes loses the quotes and has doubled
    inner quotes collapsed; the flag tells an enclosed empty string from an
    empty field.
    """
    enclosed = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    value = F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)
    return value, enclosed


def is_null_token(raw: Column, enclosed: Column) -> Column:
    """True for an unenclosed empty field or an unenclosed NULL token."""
    return (~enclosed) & ((raw == "") | raw.isin(*NULL_TOKENS))
