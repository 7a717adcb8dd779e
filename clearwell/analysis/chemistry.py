"""Analyse relationships between tests on the same sample, and the effect of detection limits."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.analysis import kernels
from clearwell.analysis.readings import analysis_value
from clearwell.functions.literals import constant, is_in
from clearwell.rules import DISSOLVED_SUFFIX, PANEL_ELEMENTS, PANEL_TESTS
from clearwell.scale.groups import exact_quantiles
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored
from clearwell.schema import SAMPLE_KEY

# Tolerance for floating-point comparisons.
_EPSILON = 1e-9


def column_name(test: str) -> str:
    """Return a test's column name in the sample matrix, such as ``nitrate_as_n``."""
    return re.sub(r"[^a-z0-9]+", "_", test.lower()).strip("_")


def build_sample_matrix(
    readings: DataFrame, tests: Sequence[str] = PANEL_TESTS, value: Column | None = None
) -> DataFrame:
    """Pivot readings to one column per test and one row per sample that has any of ``tests``."""
    cells = readings.filter(is_in("test", tests)).select(
        *SAMPLE_KEY,
        F.array_position(constant(tests), F.col("test")).alias("column"),
        (F.col("result") if value is None else value).alias("value"),
    )
    pivot_columns = (
        F.expr(f"max(value) FILTER (WHERE column = {index}) AS `{column_name(test)}`")
        for index, test in enumerate(tests, start=1)
    )
    # Repartition first: a sample spans partitions, so partial aggregation would widen every row.
    return cells.repartition(*SAMPLE_KEY).groupBy(*SAMPLE_KEY).agg(*pivot_columns)


def correlate_tests(
    readings: DataFrame, tests: Sequence[str] = PANEL_TESTS, min_pairs: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of each pair of ``tests`` by sample type.

    Each correlation uses all samples that have both tests. The required sums are cross products
    of the sample matrix, which avoids materialising a row for each pair of readings.
    """
    test_names = constant(sorted(tests))
    keys = ["sample_type", "test"]
    values = (
        readings.filter(is_in("test", tests))
        .withColumn("value", analysis_value())
        .filter("value IS NOT NULL")
    )
    # Centre on the mean to avoid catastrophic cancellation in the sums of squares.
    means = Lookup(values.groupBy(*keys).agg(F.avg("value").alias("centre")), keys)
    cell = F.struct(
        F.array_position(test_names, F.col("test")).alias("column"),
        F.expr("value - centre").alias("value"),
    )
    samples = (
        means.join(values).groupBy(*SAMPLE_KEY).agg(F.collect_list(cell).alias("cells"))
    )
    partial_sums = samples.selectExpr("sample_type AS group", "cells").mapInArrow(
        kernels.cross_products, kernels.CROSS_PRODUCTS_SCHEMA
    )

    has_variance_sql = " AND ".join(
        f"max(max_{side}) - min(min_{side}) >= {_EPSILON}" for side in "ab"
    )
    sum_squares_product_sql = " * ".join(
        f"(sum(squares_{s}) - pow(sum(sum_{s}), 2) / sum(n))" for s in "ab"
    )
    corr_sql = f"try_divide(sum(sum_ab) - sum(sum_a) * sum(sum_b) / sum(n), sqrt({sum_squares_product_sql}))"
    return (
        partial_sums.groupBy(
            F.col("group").alias("sample_type"),
            *(
                F.element_at(test_names, F.col(s).cast("int")).alias(f"test_{s}")
                for s in "ab"
            ),
        )
        .agg(
            F.sum("n").cast("long").alias("pair_count"),
            F.expr(
                f"if({has_variance_sql}, greatest(-1, least(1, {corr_sql})), NULL)"
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def dissolved_fractions(
    readings: DataFrame, elements: Sequence[str] = PANEL_ELEMENTS
) -> DataFrame:
    """Compute the median dissolved fraction of each element by sample type.

    Also counts samples whose dissolved result exceeds the total, which is physically impossible.
    """
    is_dissolved = F.col("test").endswith(DISSOLVED_SUFFIX)
    reading = F.struct("result", "unit")
    fractions = (
        readings.filter(is_in("test", get_metal_tests(elements)))
        .groupBy(
            *SAMPLE_KEY, F.replace("test", F.lit(DISSOLVED_SUFFIX)).alias("element")
        )
        .agg(
            F.max(F.when(is_dissolved, reading)).alias("dissolved"),
            F.max(F.when(~is_dissolved, reading)).alias("total"),
        )
        .filter(
            "dissolved.unit = total.unit AND total.result > 0 AND dissolved.result >= 0"
        )
        .selectExpr(
            "element", "sample_type", "dissolved.result / total.result AS fraction"
        )
    )
    summary = exact_quantiles(
        stored(fractions),
        ["element", "sample_type"],
        "fraction",
        {"median_fraction": 0.5},
        pair_count=F.count("*"),
        exceeding_count=F.count_if(F.col("fraction") > 1 + _EPSILON),
    )
    return summary.select(
        "element", "sample_type", "pair_count", "median_fraction", "exceeding_count"
    )


def get_metal_tests(elements: Sequence[str] = PANEL_ELEMENTS) -> list[str]:
    """Return the total and dissolved test names for each element."""
    return [
        element + suffix for element in elements for suffix in ("", DISSOLVED_SUFFIX)
    ]


def compute_censoring_effects(readings: DataFrame) -> DataFrame:
    """Compute yearly means with non-detects set to the detection limit, half the limit and zero."""
    below_limit_sql = "qualifier = '<'"
    return readings.groupBy("test", "source_year", "unit").agg(
        F.count("*").alias("row_count"),
        F.expr(f"count_if({below_limit_sql})").alias("below_count"),
        F.expr("count_if(qualifier = '>')").alias("above_count"),
        F.avg("result").alias("mean_reported"),
        F.expr(f"avg(if({below_limit_sql}, result / 2, result))").alias(
            "mean_half_limit"
        ),
        F.expr(f"avg(if({below_limit_sql}, 0, result))").alias("mean_zero_limit"),
        F.expr(f"max(result) FILTER (WHERE {below_limit_sql})").alias("highest_limit"),
    )
