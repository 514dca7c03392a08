"""Calendar helpers: weeks start on Monday, weekdays count Sunday as 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder stamp written by the transform job, e.g. 2024-01-05_21-30-00-123456.
RUN_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss-SSSSSS"


def week_start(d: Column) -> Column:
    """The Monday on or before a date (or timestamp), as a date."""
    d = d.cast("date")
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(d: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(d.cast("date"), "month")


def day_of_week_sunday0(d: Column) -> Column:
    """Weekday numbered Sunday 0, Monday 1, ..., Saturday 6, as bigint."""
    return (F.dayofweek(d) - 1).cast("bigint")


def parse_stage_date(text: Column) -> Column:
    """``yyyy-MM-dd`` with an optional `` 00:00:00`` as a midnight timestamp_ntz.

    Impossible calendar dates (``2025-02-30``) and any other form give NULL.
    """
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$")
    return F.when(shaped, F.substring(text, 1, 10).try_cast("date").cast("timestamp_ntz"))


def parse_iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` key as a date, NULL if malformed or impossible."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, text.try_cast("date"))


def run_stamp(ts: Column) -> Column:
    """Format a timestamp as a run folder stamp, to the microsecond."""
    return F.date_format(ts, RUN_STAMP_FORMAT)
