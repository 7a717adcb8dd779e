"""Detect trends, change points and distribution shifts with outlier-robust rank statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.scale.groups import (
    Groups,
    RunningAggregate,
    exact_quantiles,
    apply_per_group,
)
from clearwell.scale.scratch import stored
from clearwell.schema import SERIES_KEY

# Relative tolerance below which a difference is treated as floating-point noise.
_EPSILON = 1e-9


def estimate_trends(readings: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute Sen's slope and Kendall's S over the yearly medians of each series.

    Each series is aggregated to one array of yearly medians, so its pairwise slopes are computed
    within a single row.
    """
    medians = exact_quantiles(
        readings, [*SERIES_KEY, "source_year"], "result", {"level": 0.5}
    )
    slopes_sql = f"""
        sort_array(flatten(transform(years, (later, i) -> transform(slice(years, 1, i), earlier ->
            if(abs(later.level - earlier.level)
                   <= {_EPSILON} * greatest(abs(later.level), abs(earlier.level)),
               0,
               (later.level - earlier.level) / (later.source_year - earlier.source_year))))))"""
    return (
        medians.groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("source_year", "level"))).alias(
                "years"
            )
        )
        .filter(F.size("years") >= min_years)
        .withColumn("slopes", F.expr(slopes_sql))
        .selectExpr(
            *SERIES_KEY,
            "size(years) AS year_count",
            "array_min(years.source_year) AS first_year",
            "array_max(years.source_year) AS last_year",
            "(get(slopes, int((size(slopes) - 1) / 2)) + get(slopes, int(size(slopes) / 2))) / 2"
            " AS slope_per_year",
            "aggregate(slopes, 0L, (total, slope) -> total + bigint(signum(slope))) AS kendall_s",
        )
    )


def find_change_points(
    readings: DataFrame, min_rows: int = 20, alpha: float = 0.05
) -> DataFrame:
    """Find the most likely change point in each series using Pettitt's test.

    The statistic is defined over all pairs of readings, but equals a running sum of the number of
    greater results minus the number of smaller ones, so three sorts suffice.
    """
    preceding_count = RunningAggregate("sum", F.lit(1))

    def compute_pettitt_statistic(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.attach(df, row_count=F.count("*")).filter(
            F.col("row_count") >= min_rows
        )
        # Earlier tied results sort first in both orderings, so they cancel in the difference.
        df = groups.scan(
            df, F.expr("struct(result, sampled_at)"), smaller=preceding_count
        )
        df = groups.scan(
            df, F.expr("struct(-result, sampled_at)"), greater=preceding_count
        )
        score = F.expr("coalesce(greater, 0) - coalesce(smaller, 0)")
        change_point_sql = (
            "min_by(struct(sampled_at, statistic), (-abs(statistic), sampled_at))"
        )
        return (
            groups.scan(
                df, F.col("sampled_at"), statistic=RunningAggregate("sum", score)
            )
            .filter("statistic IS NOT NULL")
            .groupBy(*SERIES_KEY, "row_count")
            .agg(F.expr(change_point_sql).alias("step"))
        )

    p_value_sql = (
        "2 * exp(-6 * pow(step.statistic, 2) / (pow(row_count, 3) + pow(row_count, 2)))"
    )
    return apply_per_group(readings, SERIES_KEY, compute_pettitt_statistic).selectExpr(
        *SERIES_KEY,
        "row_count",
        "step.sampled_at AS changed_at",
        "step.statistic",
        f"{p_value_sql} < {alpha} AS is_significant",
    )


def compare_years(readings: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive years of each test."""
    keys = ["test", "source_year"]
    # Each distinct result counts towards its own year's comparison and the next one's.
    value_counts = (
        readings.withColumn("lag", F.expr("explode(array(0, 1))"))
        .groupBy("test", F.expr("source_year + lag").alias("source_year"), "result")
        .agg(F.count_if(F.col("lag") == 0).alias("now"), F.sum("lag").alias("then"))
    )

    def compute_ks_distance(df: DataFrame, groups: Groups) -> DataFrame:
        with_totals = groups.attach(
            df, row_count=F.sum("now"), previous_count=F.sum("then")
        )
        running_counts = {
            f"{name}_below": RunningAggregate("sum", F.col(name))
            for name in ("now", "then")
        }
        cdf_diff_sql = "abs(now_below / row_count - then_below / previous_count)"
        comparable = with_totals.filter("row_count > 0 AND previous_count > 0")
        return (
            groups.scan(comparable, F.col("result"), **running_counts)
            .groupBy(*keys, "row_count", "previous_count")
            .agg(F.expr(f"coalesce(max({cdf_diff_sql}), 0)").alias("distance"))
        )

    return apply_per_group(stored(value_counts), keys, compute_ks_distance)
