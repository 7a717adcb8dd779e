"""Approximate statistics with stated error bounds, using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.literals import constant
from clearwell.reports.statistics import QUANTILES
from clearwell.scale.scratch import stored
from clearwell.schema import SAMPLE_KEY, SERIES_KEY

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000

# A distinct count has a standard error of 1.04 / sqrt(2 ** SKETCH_BITS), here 0.6 percent.
SKETCH_BITS = 15

# At most 1 / _BUCKETS_PER_HEAVY_HITTER of the hash buckets can exceed the heavy-hitter threshold.
_BUCKETS_PER_HEAVY_HITTER = 32

_DISTINCT_COUNT_KEYS = {"site": ("site",), "sample": SAMPLE_KEY, "series": SERIES_KEY}


def estimate_percentiles(
    clean_df: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate percentiles by test and unit in a single pass, without sorting."""
    percentiles = F.percentile_approx(
        "result", constant(list(QUANTILES.values())), accuracy
    )
    estimates = (percentiles[index].alias(name) for index, name in enumerate(QUANTILES))
    return (
        clean_df.dropna(subset=["test", "unit"])
        .groupBy("test", "unit")
        .agg(F.count("*").alias("row_count"), *estimates)
    )


def build_yearly_sketches(df: DataFrame) -> DataFrame:
    """Return each year's row count and HyperLogLog sketches of its sites, samples and series."""

    def build_sketch(columns: tuple[str, ...]) -> Column:
        all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), SKETCH_BITS)

    sketches = (
        build_sketch(columns).alias(f"{name}_sketch")
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    )
    return df.groupBy("source_year").agg(F.count("*").alias("row_count"), *sketches)


def coverage_by_year(sketches_df: DataFrame) -> DataFrame:
    """Estimate yearly distinct counts and cumulative sites from :func:`build_yearly_sketches`."""
    # There is only one row per year, so the unpartitioned window fits in a single task.
    cumulative_sketch = F.hll_union_agg("site_sketch").over(
        Window.orderBy("source_year")
    )
    counts = (
        _estimate_cardinality(F.col(f"{name}_sketch")).alias(f"{name}_count")
        for name in _DISTINCT_COUNT_KEYS
    )
    return sketches_df.withColumn("to_date", cumulative_sketch).select(
        "source_year",
        "row_count",
        *counts,
        _estimate_cardinality(F.col("to_date")).alias("sites_to_date"),
    )


def coverage_between(
    sketches_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct counts for an inclusive year range from :func:`build_yearly_sketches`."""
    counts = (
        _estimate_cardinality(F.hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
        for name in _DISTINCT_COUNT_KEYS
    )
    in_range_df = sketches_df.filter(
        F.col("source_year").between(first_year, last_year)
    )
    return in_range_df.agg(
        F.expr("coalesce(sum(row_count), 0)").alias("row_count"), *counts
    )


def find_heavy_hitter_series(
    raw_df: DataFrame, threshold_divisor: int = 1000
) -> DataFrame:
    """Find (site, test) pairs with over ``1 / threshold_divisor`` of the rows having both codes.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    exceed the threshold, and fewer than ``threshold_divisor`` buckets can. The second pass counts
    only the pairs in those buckets, which avoids keeping counts for the long tail.
    """
    keys = ["site_code", "test_code"]
    bucket = F.pmod(
        F.xxhash64(*keys), F.lit(_BUCKETS_PER_HEAVY_HITTER * threshold_divisor)
    )
    bucketed_df = raw_df.select(*keys).dropna().withColumn("bucket", bucket)
    bucket_counts_df = stored(bucketed_df.groupBy("bucket").count())
    total_rows = bucket_counts_df.agg(F.sum("count")).scalar()
    heavy_buckets_df = bucket_counts_df.filter(
        F.col("count") * threshold_divisor > total_rows
    )
    return (
        bucketed_df.join(F.broadcast(heavy_buckets_df), "bucket", "left_semi")
        .groupBy(*keys)
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", total_rows)
        .filter(f"estimated_rows * {threshold_divisor} > total_rows")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality. The self-union forces a register-only, order-independent estimate."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
