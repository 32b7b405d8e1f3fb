"""Calendar features of event timestamps (no time-zone conversion)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day bucket names in code order 0-4.
TIME_OF_DAY = ["morning", "lunch", "evening", "night", "late_night"]
# Day names in code order 0-6 (Monday first).
DAY_OF_WEEK = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def time_of_day(ts) -> Column:
    """Hour 5-10 morning (0), 11-14 lunch (1), 15-19 evening (2), 20-23 night (3), else late night (4)."""
    h = F.hour(_c(ts))
    return (F.when((h >= 5) & (h <= 10), 0).when((h >= 11) & (h <= 14), 1)
            .when((h >= 15) & (h <= 19), 2).when((h >= 20) & (h <= 23), 3).otherwise(4)).cast("int")


def day_of_week(ts) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_c(ts)).cast("int")


def is_weekend(ts) -> Column:
    return (day_of_week(ts) >= 5).cast("int")


def parse_datetime(col) -> Column:
    """'yyyy-MM-dd HH:mm:ss' into a timestamp without zone; null when it does not parse."""
    return F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def parse_datetime_or_date(col) -> Column:
    """A full timestamp or a plain 'yyyy-MM-dd' date; null otherwise."""
    c = _c(col)
    return F.coalesce(parse_datetime(c), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("timestamp_ntz"))
