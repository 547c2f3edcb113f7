"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Most Spark datetime functions first cast to the session time zone, which shifts values around daylight saving
transitions. These helpers use only interval arithmetic, so results do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    struct,
    trunc,
    unix_micros,
)

# Offsets from 0001-01-01 are never negative, so truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def parse_run_date(run_timestamp: str | date) -> date:
    """Parse the run date from the first ten characters of an ISO timestamp, ignoring any UTC offset."""
    return date.fromisoformat(str(run_timestamp)[:10])


def date_literal(day: date | str) -> Column:
    """Return ``day`` as a date literal, avoiding the system time zone conversion that ``lit`` applies to dates."""
    return lit(str(day)).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight at the start of ``day``."""
    return timestamp_literal(datetime(day.year, day.month, day.day))


def listen_date() -> Column:
    return col("listen_time").cast("date").alias("listen_date")


def arrival_date() -> Column:
    return col("arrived_at").cast("date").alias("arrival_date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def seconds_since_origin(time_col: str) -> Column:
    """Return the number of whole seconds since 0001-01-01 00:00:00."""
    return (col(time_col) - expr(_ORIGIN)).cast("long")


def time_bucket_index(
    time_col: str, bucket_size: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the index of the fixed-size time bucket that contains ``time_col`` minus ``offset``."""
    seconds = seconds_since_origin(time_col) - int(offset.total_seconds())
    return floor(seconds / int(bucket_size.total_seconds()))


def time_bucket_start(time_col: str, bucket_size: timedelta) -> Column:
    """Round ``time_col`` down to a multiple of ``bucket_size``."""
    return expr(_ORIGIN) + lit(bucket_size) * time_bucket_index(time_col, bucket_size)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in seconds, as an exact signed decimal."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return start_of_day(date(1970, 1, 1)) + lit(
        timedelta(microseconds=1)
    ) * unix_micros(timestamp)


def explode_periods(day: str, all_time: bool = False) -> Column:
    """Explode ``day`` into one (grain, period_start) row per grain: day, week, month and optionally all time."""
    starts = {"day": col(day), "week": week_start(day), "month": trunc(day, "month")}
    if all_time:
        starts["all"] = lit(None).cast("date")
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return inline(array(*periods))
