"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_GUARD_DIGITS = 4

# Relative tolerance within which a difference is treated as floating-point error.
_EQUALITY_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. NaN is excluded because Spark sorts it above infinity."""
    return F.abs(value) < math.inf


def is_close(left: Column, right: Column) -> Column:
    """Check equality within a relative tolerance. Null and infinities equal only themselves."""
    within_tolerance = F.abs(left - right) <= _EQUALITY_TOLERANCE * F.least(
        F.abs(left), F.abs(right)
    )
    return left.eqNullSafe(right) | (
        is_finite(left - right) & within_tolerance
    ).eqNullSafe(True)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for any ``bigint``."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def stable_round(value: Column, digits: int) -> Column:
    """Round half to even, independently of summation order.

    Rounding first with extra guard digits removes floating-point error that would break ties.
    """
    return F.bround(F.bround(value, digits + _GUARD_DIGITS), digits)


def percent(part: Column, total: Column, digits: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even; null for a zero total."""
    return F.bround(F.try_divide(part * 100.0, total), digits)
