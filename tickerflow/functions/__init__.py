"""Column functions shared by the operators; all are built-in Spark expressions."""

from tickerflow.functions.casts import (
    NULL_TOKENS,
    is_null_token,
    to_bigint_strict,
    to_double_lenient,
    to_double_strict,
    to_long_truncating,
    unquote_field,
)
from tickerflow.functions.dates import (
    day_of_week_sunday0,
    month_start,
    parse_iso_date,
    parse_stage_date,
    run_stamp,
    week_start,
)
from tickerflow.functions.text import (
    file_suffix_is,
    fill_url,
    normalize_symbol,
    normalize_watch_symbol,
)

__all__ = [
    "NULL_TOKENS", "is_null_token", "to_bigint_strict", "to_double_lenient",
    "to_double_strict", "to_long_truncating", "unquote_field",
    "day_of_week_sunday0", "month_start", "parse_iso_date", "parse_stage_date", "run_stamp", "week_start",
    "file_suffix_is", "fill_url", "normalize_symbol", "normalize_watch_symbol",
]
