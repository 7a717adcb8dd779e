"""Detect statistical outliers that the fixed plausible ranges do not catch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.analysis.readings import is_measured
from clearwell.scale.groups import Groups, apply_per_group
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored
from clearwell.schema import SERIES_KEY

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745

# A spread below this fraction of the mean or median is treated as floating-point noise.
_EPSILON = 1e-9


def robust_outliers(
    readings: DataFrame, min_rows: int = 10, limit: float = 3.5
) -> DataFrame:
    """Return readings that are outliers within their series, using the modified z-score."""
    score = F.expr(
        f"try_divide({_MAD_PER_SIGMA}D * (result - series_median), series_mad)"
    )
    return (
        _with_median_and_mad(readings, "result", min_rows)
        .select(
            "record_id",
            "test",
            "result",
            "series_median",
            "series_mad",
            score.alias("score"),
        )
        .filter(
            f"series_mad > {_EPSILON} * abs(series_median) AND abs(score) > {limit}"
        )
    )


def detect_scale_errors(
    readings: DataFrame,
    min_rows: int = 10,
    outlier_sigmas: float = 6.0,
    inlier_sigmas: float = 3.0,
) -> DataFrame:
    """Find results that appear off by a power of ten, e.g. from a unit or decimal point error.

    On the log scale, such a result is more than ``outlier_sigmas`` robust standard deviations
    from its series' median, and within ``inlier_sigmas`` of it after rescaling.
    """
    log_readings = readings.filter("result > 0").withColumn("log", F.log10("result"))
    sigma_sql = f"(series_mad / {_MAD_PER_SIGMA}D)"
    return (
        _with_median_and_mad(log_readings, "log", min_rows)
        .withColumn("decades", F.expr("log - series_median"))
        .withColumn("power_of_ten", F.round("decades").cast("int"))
        .filter(is_measured())
        .filter(f"power_of_ten != 0 AND abs(decades) > {outlier_sigmas} * {sigma_sql}")
        .filter(
            f"abs(decades - power_of_ten) <= {inlier_sigmas} * {sigma_sql} + {_EPSILON}"
        )
        .select("record_id", "test", "result", "power_of_ten")
        .withColumn("likely_result", F.expr("result / pow(10, power_of_ten)"))
    )


def clipped_ranges(
    readings: DataFrame, min_rows: int = 30, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Estimate a plausible range for each test and sample type by iterative sigma clipping.

    The retained results always form an interval, so the state between passes is one row per group.
    Each pass aggregates distinct results and their counts, which are far fewer than the readings.
    """
    keys = ["test", "sample_type"]
    value_counts = stored(
        readings.groupBy(*keys, "result").agg(F.count("*").alias("ties"))
    )
    # Centre the sums on the median, which is never clipped, to avoid catastrophic cancellation.
    initial_state = readings.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("result", 0.5, 100).alias("centre"),
    )
    initial_state = initial_state.filter(F.col("row_count") >= min_rows).selectExpr(
        "*",
        "-1 AS rounds",
        "true AS clips",
        "DOUBLE('-inf') AS bottom",
        "DOUBLE('inf') AS top",
    )

    mean_offset_sql = "sum(ties * (result - centre)) / sum(ties)"
    sum_squares_sql = (
        f"sum(ties * pow(result - centre, 2)) - sum(ties) * pow({mean_offset_sql}, 2)"
    )
    has_outliers_sql = "(lowest < low OR highest > high)"
    state_updates = {
        "clips": f"rounds < {max_passes} AND std > {_EPSILON} * abs(mean) AND {has_outliers_sql}",
        "bottom": "greatest(low, lowest)",
        "top": "least(high, highest)",
    }
    state = Lookup(initial_state, keys)
    finished_groups = []
    for _ in range(max_passes + 1):
        group_stats = (
            state.join(value_counts)
            .filter("clips AND result BETWEEN bottom AND top")
            .groupBy(*keys, "row_count", "centre", F.expr("rounds + 1").alias("rounds"))
            .agg(
                F.sum("ties").alias("kept_count"),
                F.expr(f"centre + {mean_offset_sql}").alias("mean"),
                F.expr(
                    f"sqrt(greatest(try_divide({sum_squares_sql}, sum(ties) - 1), 0))"
                ).alias("std"),
                F.min("result").alias("lowest"),
                F.max("result").alias("highest"),
            )
            .selectExpr(
                "*", f"mean - {sigmas} * std AS low", f"mean + {sigmas} * std AS high"
            )
            .withColumns({name: F.expr(sql) for name, sql in state_updates.items()})
        )
        state = Lookup(group_stats, keys)
        finished_groups.append(state.table.filter("NOT clips"))
        if state.row_count == 0:
            break
    output_columns = ("row_count", "kept_count", "rounds", "mean", "low", "high")
    return reduce(DataFrame.unionByName, finished_groups).select(*keys, *output_columns)


def _with_median_and_mad(
    readings: DataFrame, value_column: str, min_rows: int
) -> DataFrame:
    """Add each series' median and MAD of ``value_column``, dropping series under ``min_rows``."""

    def add_series_stats(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.attach(df, size=F.count("*")).filter(F.col("size") >= min_rows)
        df = groups.attach_median(df, value_column, "series_median")
        df = df.withColumn("deviation", F.expr(f"abs({value_column} - series_median)"))
        return groups.attach_median(df, "deviation", "series_mad")

    return apply_per_group(readings, SERIES_KEY, add_series_stats)
