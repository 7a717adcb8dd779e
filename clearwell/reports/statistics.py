"""Descriptive statistics of a clean dataset.

Reports that compute percentiles scan their input more than once, so pass a materialised table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import constant
from clearwell.functions.numbers import stable_round
from clearwell.reports.overview import count_rows
from clearwell.scale.groups import exact_quantiles, with_global_row_number
from clearwell.schema import SEASONS

DIGITS = 4
QUANTILES = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}
MEDIAN = {"median": 0.5}


def describe_tests(clean_df: DataFrame, digits: int = DIGITS) -> DataFrame:
    """Return distribution statistics by test and unit, including exact percentiles."""
    stats_df = exact_quantiles(
        clean_df.dropna(subset=["test", "unit"]),
        ["test", "unit"],
        "result",
        QUANTILES,
        row_count=F.count("*"),
        min_value=F.min("result"),
        max_value=F.max("result"),
        mean=F.avg("result"),
        std=F.stddev_samp("result"),
    )
    measures = [
        "min_value",
        "max_value",
        "mean",
        "median",
        "std",
        "p10",
        "p25",
        "p75",
        "p90",
    ]
    return _format_statistics(stats_df, ["test", "unit"], measures, digits)


def describe_types(clean_df: DataFrame, digits: int = DIGITS) -> DataFrame:
    """Return the mean, median and standard deviation by sample type and test, across all units."""
    stats_df = exact_quantiles(
        clean_df.dropna(subset=["sample_type", "test"]),
        ["sample_type", "test"],
        "result",
        MEDIAN,
        row_count=F.count("*"),
        mean=F.avg("result"),
        std=F.stddev_samp("result"),
    )
    return _format_statistics(
        stats_df, ["sample_type", "test"], ["mean", "median", "std"], digits
    )


def describe_seasons(clean_df: DataFrame, digits: int = DIGITS) -> DataFrame:
    """Return each test's mean and median for all four seasons, including those with no data."""
    stats_df = exact_quantiles(
        clean_df.dropna(subset=["test"]),
        ["test", "season"],
        "result",
        MEDIAN,
        row_count=F.count("*"),
        mean=F.avg("result"),
    )
    # Explode each group (even a null season) to all four seasons; only the match gets its values.
    exploded_df = stats_df.select(
        "*", F.posexplode(constant(SEASONS)).alias("index", "slot")
    )
    measures = ("row_count", "mean", "median")
    all_seasons_df = (
        exploded_df.groupBy(
            "slot", (F.col("index") + 1).alias("season_position"), "test"
        )
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE season = slot) {name}")
                for name in measures
            )
        )
        .withColumnRenamed("slot", "season")
        .fillna(0, "row_count")
    )
    return _format_statistics(
        all_seasons_df,
        ["season", "season_position", "test"],
        ["mean", "median"],
        digits,
    )


def summarise_coverage(totals_df: DataFrame, mode: str) -> DataFrame:
    """Summarise the dataset's coverage as nine named metrics."""
    metrics = {
        "Total Rows": F.col("row_count"),
        "Unique Sampling Points": F.col("site_count"),
        "Unique Tests": F.col("test_count"),
        "Unique Types": F.col("type_count"),
        "Unique Units": F.col("unit_count"),
        "Date Range Start": F.col("first_time").cast("date"),
        "Date Range End": F.col("last_time").cast("date"),
        "Years Covered": F.col("year_count"),
        "Mode": F.lit(mode.upper()),
    }
    values = F.array(*(value.cast("string") for value in metrics.values()))
    unpivoted_df = totals_df.select(
        F.posexplode(F.map_from_arrays(constant(list(metrics)), values))
    )
    return unpivoted_df.selectExpr(
        "key AS metric", "pos + 1 AS position", "value AS metric_value"
    )


def summarise_outliers(clean_df: DataFrame) -> DataFrame:
    """Return the count and range of flagged outliers by test and sample type."""
    return (
        clean_df.filter("outlier_flag")
        .groupBy("test", "sample_type")
        .agg(
            F.count("*").alias("row_count"),
            F.min("result").alias("min_value"),
            F.max("result").alias("max_value"),
        )
    )


def count_by_year(clean_df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count rows by sampling year, which differs from the file year for late-arriving results."""
    return clean_df.groupBy("source_year").agg(
        count_rows(weight_col).alias("row_count")
    )


def rank_mixed_units(clean_df: DataFrame) -> DataFrame:
    """Rank tests that still have multiple units by descending unit count."""
    multi_unit_df = (
        clean_df.select("test", "unit")
        .dropna()
        .distinct()
        .groupBy("test")
        .agg(
            F.array_join(F.sort_array(F.collect_list("unit")), ", ").alias("units"),
            F.count("*").alias("unit_count"),
        )
        .filter("unit_count > 1")
    )
    return with_global_row_number(
        multi_unit_df, F.expr("struct(-unit_count, test)"), "position"
    )


def _format_statistics(
    stats_df: DataFrame, keys: list[str], measures: list[str], digits: int
) -> DataFrame:
    rounded_cols = (stable_round(F.col(name), digits).alias(name) for name in measures)
    return stats_df.select(*keys, "row_count", *rounded_cols)
