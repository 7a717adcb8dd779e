"""Publish the statistics and quality reports, and summarise the published outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.plans.options import MODES
from clearwell.reports import quality, statistics
from clearwell.reports.overview import count_flagged, pre_aggregate, compute_totals
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.scratch import stored
from clearwell.sinks.dataset import FILE_FORMATS, read_dataset
from clearwell.sinks.layout import OutputLayout
from clearwell.sinks.tables import write_report

STATISTICS_TABLES = (
    "Test_Statistics",
    "Type_Test_Stats",
    "Seasonal_Stats",
    "Coverage",
    "Outliers",
    "Rows_Per_Year",
    "Multi_Unit_Tests",
)
QUALITY_TABLES = (
    "qa_overview",
    "qa_checks",
    "unit_conversion_report",
    "top_types",
    "top_tests",
    "top_units",
    "unit_consistency_check",
)


class DatasetSummary:
    """The materialised ``rows`` of a dataset and the aggregates shared by its reports.

    The aggregates are computed lazily in one pass. Reports that do not use them are not blocked.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._lock, self._tables = Lock(), None

    @property
    def groups(self) -> DataFrame:
        """The row count (``weight``) of each combination of sample type, test, unit and year."""
        return self._summarised()[0]

    @property
    def totals(self) -> DataFrame:
        """A single row of row counts, distinct counts and time ranges."""
        return self._summarised()[1]

    def _summarised(self) -> tuple[DataFrame, DataFrame]:
        with self._lock:
            if self._tables is None:
                aggregated_df = stored(pre_aggregate(self.rows))
                totals = compute_totals(aggregated_df)
                local_totals = self.rows.sparkSession.createDataFrame(
                    totals.toArrow(), totals.schema
                )
                self._tables = aggregated_df.filter("weight IS NOT NULL"), local_totals
        return self._tables


def publish_statistics(
    summary: DatasetSummary, layout: OutputLayout
) -> dict[str, DataFrame]:
    """Write a stored dataset's statistics, omitting the outlier table if no rows are flagged."""
    df = summary.rows
    season_order = ("season_position", "test")

    def count_rows_per_year() -> DataFrame:
        counts = statistics.count_by_year(summary.groups, "weight")
        return counts.coalesce(1).sortWithinPartitions("source_year")

    tables = {
        "Test_Statistics": lambda: statistics.describe_tests(df).sort("test", "unit"),
        "Type_Test_Stats": lambda: statistics.describe_types(df).sort(
            "sample_type", "test"
        ),
        "Seasonal_Stats": lambda: statistics.describe_seasons(df).sort(*season_order),
        "Coverage": lambda: statistics.summarise_coverage(summary.totals, layout.mode),
        "Outliers": lambda: statistics.summarise_outliers(df).sort(
            "test", "sample_type"
        ),
        "Rows_Per_Year": count_rows_per_year,
        "Multi_Unit_Tests": lambda: statistics.rank_mixed_units(summary.groups).sort(
            "position"
        ),
    }
    if "outlier_flag" not in df.columns or df.filter("outlier_flag").isEmpty():
        del tables["Outliers"]
    return write_report(df.sparkSession, layout.statistics, layout.mode, tables)


def publish_quality(
    summary: DatasetSummary,
    unit_usage: DataFrame,
    layout: OutputLayout,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Write the quality report from a stored dataset and its ``UnitUsage`` table."""

    def get_top_values(column: str) -> DataFrame:
        return quality.top_values(summary.groups, column, weight="weight")

    tables = {
        "qa_overview": lambda: quality.build_overview(summary.totals),
        "qa_checks": lambda: quality.run_checks(summary.rows),
        "unit_conversion_report": lambda: quality.count_conversions(
            unit_usage, rules, "weight"
        ),
        "top_types": lambda: get_top_values("sample_type"),
        "top_tests": lambda: get_top_values("test"),
        "top_units": lambda: get_top_values("unit"),
        "unit_consistency_check": lambda: quality.find_inconsistent_units(
            unit_usage
        ).sort("test"),
    }
    return write_report(unit_usage.sparkSession, layout.qa_report, layout.mode, tables)


def list_tables(
    tables: Mapping[str, DataFrame], order: Sequence[str], mode: str
) -> DataFrame:
    """Return one row per report table, with its position in ``order`` and its row count."""
    entries = (
        table.agg(
            F.lit(name).alias("report"),
            F.lit(order.index(name) + 1).alias("position"),
            F.lit(mode).alias("mode"),
            F.count("*").alias("row_count"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, entries)


def summarise_published_datasets(
    spark: SparkSession, output_dir: str, modes: Sequence[str] = MODES
) -> DataFrame:
    """Count rows, outliers and sites by mode, file format and year, to reconcile the outputs."""

    def summarise_output(mode: str, file_format: str) -> DataFrame:
        df = read_dataset(spark, output_dir, mode, file_format)
        label_columns = [
            F.lit(mode).alias("mode"),
            F.lit(file_format).alias("file_format"),
        ]
        return df.groupBy(*label_columns, "source_year").agg(
            F.count("*").alias("row_count"),
            count_flagged(df).alias("flagged_count"),
            F.count_distinct("site").alias("site_count"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarise_output(m, f) for m in modes for f in FILE_FORMATS),
    )
