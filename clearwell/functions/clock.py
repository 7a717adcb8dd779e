"""Calendar arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clearwell.functions.literals import constant
from clearwell.schema import SEASONS

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def season_of(time: Column) -> Column:
    """Return the meteorological season, with winter running from December to February."""
    return F.get(constant(SEASONS), (F.month(time) % 12 / 3).cast("int"))


def month_start(time: Column) -> Column:
    """Truncate ``time`` to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def microseconds(time: Column) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds, treating every day as 24 hours."""
    elapsed = time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18, 6)") * 1_000_000).cast("long")
