"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone, which shifts values
at daylight saving time (DST) transitions. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last night-time hours, inclusive.
NIGHT_FIRST_HOUR = 22
NIGHT_LAST_HOUR = 5


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a date or timestamp string."""
    return F.lit(text).cast("timestamp_ntz")


def hour_of_day(timestamp: Column) -> Column:
    """Return the hour (0 to 23), or null for a null timestamp."""
    return F.hour(timestamp)


def is_night(timestamp: Column) -> Column:
    """Return whether the timestamp falls between 22:00 and 05:59 inclusive; false for null."""
    return F.coalesce(
        ~hour_of_day(timestamp).between(NIGHT_LAST_HOUR + 1, NIGHT_FIRST_HOUR - 1),
        F.lit(False),
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), hour_of_day(timestamp))


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 0001-01-01 00:00:00, counting 86,400 per day. The result is never negative."""
    return (timestamp - timestamp_ntz_literal("0001-01-01 00:00:00")).cast("long")
