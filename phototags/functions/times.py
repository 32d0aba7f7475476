"""Time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post creation times look like "Mon Mar 02 10:00:07 +0000 2026".  Spark's
# parser rejects the day-name field, so it is cut off before parsing.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(c: Column) -> Column:
    return F.try_to_timestamp(F.substring(c, 5, 64), F.lit(CREATED_AT_PATTERN))


def floor_to(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def hour_of(ts: Column) -> Column:
    return floor_to(ts, 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")
