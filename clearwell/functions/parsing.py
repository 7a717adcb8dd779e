"""Parse numbers and timestamps from raw text. Malformed values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))\s*+\z"
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_LOCAL_TIMESTAMP_PATTERN = rf"\A\s*+({_DATE_PATTERN}(?:{_TIME_PATTERN}(?={_TIMEZONE_PATTERN}?\s*+\z)|(?=\s*+\z)))"


def parse_number(text: Column) -> Column:
    """Parse a decimal number or infinity as a double.

    The syntax is validated first, since a plain cast also accepts ``1d``, ``0x1p3`` and ``NaN``.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a wall-clock ``timestamp_ntz``.

    Any time zone offset is ignored, so daylight saving conversion can never merge two samples.
    """
    timestamp_text = F.regexp_extract(text, _LOCAL_TIMESTAMP_PATTERN, 1)
    return timestamp_text.try_cast("timestamp_ntz")
