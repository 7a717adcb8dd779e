"""Flag physically implausible results.

Outliers are never removed, because an extreme value may be a real pollution incident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import look_up
from clearwell.rules import DEFAULT_RULES, Rules


def crossed_bound(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the bound of the test's plausible range that ``result`` violates, or null if none."""
    bounds = look_up(rules.plausible_ranges, F.col("test")).cast("array<double>")
    low = F.get(bounds, 0)
    high = F.get(bounds, 1)
    result = F.col("result")
    return F.when(result < low, low).when(result > high, high)


def flag_outliers(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``outlier_flag``, preserving any flags that are already set."""
    is_outlier = F.isnotnull(crossed_bound(rules))
    if "outlier_flag" in df.columns:
        is_outlier = is_outlier | F.col("outlier_flag").eqNullSafe(True)
    return df.withColumn("outlier_flag", is_outlier)
