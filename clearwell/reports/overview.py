"""Aggregates of a clean dataset that are shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_flagged(df: DataFrame) -> Column:
    """Count rows flagged as outliers. The count is zero if the dataset was built without flags."""
    return F.count_if("outlier_flag" if "outlier_flag" in df.columns else F.lit(False))


def pre_aggregate(df: DataFrame) -> DataFrame:
    """Build a small summary from which the totals, top values and yearly counts are derived.

    It has one row per site, and one per combination of sample type, test, unit and year.
    Only the latter have a ``weight``, which is the group's row count.
    """
    latitude = "latitude" if "latitude" in df.columns else F.lit(None)
    dimensions = ["sample_type", "test", "unit", "source_year"]
    counts = {
        "weight": F.count("*"),
        "flagged": count_flagged(df),
        "located": F.count(latitude),
    }
    return df.groupingSets([["site"], dimensions], "site", *dimensions).agg(
        *(
            F.when(F.grouping("site") == 1, count).alias(name)
            for name, count in counts.items()
        ),
        F.min("sampled_at").alias("first_time"),
        F.max("sampled_at").alias("last_time"),
    )


def compute_totals(aggregated_df: DataFrame) -> DataFrame:
    """Reduce :func:`pre_aggregate` output to one row of counts, distinct counts and time ranges."""
    return aggregated_df.agg(
        F.zeroifnull(F.sum("weight")).alias("row_count"),
        F.count("site").alias("site_count"),
        F.count_distinct("test").alias("test_count"),
        F.count_distinct("sample_type").alias("type_count"),
        F.count_distinct("unit").alias("unit_count"),
        F.count_distinct("source_year").alias("year_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min("source_year").alias("first_year"),
        F.max("source_year").alias("last_year"),
        F.zeroifnull(F.sum("flagged")).alias("flagged_count"),
        F.zeroifnull(F.sum("located")).alias("with_coordinates"),
    )


def dataset_totals(df: DataFrame) -> DataFrame:
    """Pre-aggregate a dataset and apply :func:`compute_totals`. Spark prunes unselected totals."""
    return compute_totals(pre_aggregate(df))


def count_rows(weight_column: str | None) -> Column:
    """Count rows, or sum ``weight_column`` if the rows are pre-aggregated."""
    return F.count("*") if weight_column is None else F.sum(weight_column)
