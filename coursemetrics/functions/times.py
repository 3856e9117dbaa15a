"""Convert epoch seconds to days, weeks and local times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# The years 1 to 9999 in epoch seconds; times outside this range cannot be formatted as dates.
_EPOCH_BOUNDS = (-62_135_596_800, 253_402_300_799)
# 1970-01-01 was a Thursday.
_EPOCH_WEEKDAY = 3


def period_index(epoch: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods since the Unix epoch, for a non-negative ``epoch``."""
    return F.call_function("div", epoch, F.lit(period_seconds))


def utc_date(epoch: Column) -> Column:
    return epoch_day_to_date(F.floor(epoch / DAY))


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def week_start(epoch: Column) -> Column:
    """Return the date of the Monday that starts the UTC week containing ``epoch``."""
    epoch_day = period_index(epoch, DAY)
    return epoch_day_to_date(epoch_day - F.pmod(epoch_day + _EPOCH_WEEKDAY, F.lit(7)))


def local_time(epoch: Column, time_zone: str) -> Column:
    """Return the wall-clock time in ``time_zone`` as a ``TIMESTAMP_NTZ``."""
    seconds = F.when(epoch.between(*_EPOCH_BOUNDS), epoch)
    utc = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)


def local_text(epoch: Column, time_zone: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``; null for 0, the platform's "not set" sentinel."""
    return local_time(F.nullifzero(epoch), time_zone).cast("string")
