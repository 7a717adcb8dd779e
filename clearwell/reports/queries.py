"""Standalone reports on a data folder's measurements, using the same cleaning as a full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwell.files import join_path
from clearwell.operators.cleaning import clean_table
from clearwell.operators.selection import count_raw_tests
from clearwell.plans.dataset import (
    final_rows,
    clean_and_filter_rows,
    select_tests,
    build_deduplicated_rows,
)
from clearwell.plans.options import FULL
from clearwell.reports import profiling, quality, sketches, statistics
from clearwell.reports.overview import dataset_totals
from clearwell.scale.scratch import resolve_output_folder, stored
from clearwell.sinks.tables import write_table
from clearwell.sources.tables import read_measurements, read_table


def test_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distribution statistics for each test in its standard units."""
    return statistics.describe_tests(
        _materialise_results(spark, data_dir, "test", "unit")
    )


def type_test_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and standard deviation by sample type and test."""
    return statistics.describe_types(
        _materialise_results(spark, data_dir, "sample_type", "test")
    )


def seasonal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median by season and test."""
    return statistics.describe_seasons(
        _materialise_results(spark, data_dir, "season", "test")
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the clean dataset's coverage as nine named metrics."""
    return statistics.summarise_coverage(
        dataset_totals(_load_clean_rows(spark, data_dir)), FULL
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise flagged outliers by test and sample type."""
    return statistics.summarise_outliers(_load_clean_rows(spark, data_dir))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean dataset's rows by sampling year."""
    return statistics.count_by_year(_load_clean_rows(spark, data_dir))


def multi_unit_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tests that still have multiple units by descending unit count."""
    return statistics.rank_mixed_units(_load_clean_rows(spark, data_dir))


def qa_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean dataset's size, distinct counts, date range and coordinate coverage."""
    return quality.build_overview(
        dataset_totals(final_rows(read_measurements(spark, data_dir)))
    )


def qa_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data-quality checks and return the status of each."""
    return quality.run_checks(_load_clean_rows(spark, data_dir))


def unit_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unit conversion rules with the number of final rows each one converted."""
    return quality.count_conversions(_load_clean_rows(spark, data_dir))


def top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent sample types."""
    return quality.top_values(_load_clean_rows(spark, data_dir), "sample_type")


def top_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent tests."""
    return quality.top_values(_load_clean_rows(spark, data_dir), "test")


def top_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent units."""
    return quality.top_values(_load_clean_rows(spark, data_dir), "unit")


def unit_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tests with more than one unit. An empty result means the check passes."""
    return quality.find_inconsistent_units(_load_clean_rows(spark, data_dir))


def test_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a test name that the filters would treat as different tests."""
    return profiling.find_spelling_variants(
        count_raw_tests(read_measurements(spark, data_dir))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column by yearly file to reveal missing data and format changes."""
    return profiling.profile_fields(read_measurements(spark, data_dir))


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site and test codes that do not match the site register or the test dictionary."""
    return profiling.compare_with_registers(
        read_measurements(spark, data_dir),
        read_table(spark, data_dir, "sampling_points"),
        read_table(spark, data_dir, "determinands"),
    )


def approx_test_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles for each test, at a fraction of the cost of exact ones."""
    return sketches.estimate_percentiles(_load_clean_rows(spark, data_dir))


def approx_coverage_counts(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write yearly sketches and estimate the distinct sites, samples and series per year."""
    sketches_df = sketches.build_yearly_sketches(
        clean_table(read_measurements(spark, data_dir))
    )
    path = join_path(
        resolve_output_folder(spark, output_dir), "coverage_sketches.parquet"
    )
    return sketches.coverage_by_year(write_table(sketches_df, path))


def approx_busiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter (site, test) pairs in the raw data, such as automated loggers."""
    return sketches.find_heavy_hitter_series(read_measurements(spark, data_dir))


def _load_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_deduplicated_rows(read_measurements(spark, data_dir))


def _materialise_results(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return stored(_load_clean_rows(spark, data_dir).select(*keys, "result"))
