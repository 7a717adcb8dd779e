"""Standalone queries that apply each cleaning step to the measurements in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwell.operators import columns, filters, geodesy, outliers, units
from clearwell.operators.cleaning import clean_rows, extract_sample_keys
from clearwell.operators.dedup import deduplicate
from clearwell.operators.selection import FrequentTests, ListedTests, count_raw_tests
from clearwell.rules import PANEL_TESTS
from clearwell.schema import CLEAN_COLUMNS, MEASURED_FIELDS, SHORT_NAMES
from clearwell.sources.tables import read_measurements


def project_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight measured fields under short names, with nulls for missing-value tokens."""
    df = columns.with_short_names(
        columns.drop_metadata(read_measurements(spark, data_dir))
    )
    col_names = [SHORT_NAMES.get(name, name) for name in MEASURED_FIELDS]
    return columns.nullify_missing_tokens(df, col_names).select(
        "record_id", "file_year", *col_names
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse results and grid coordinates as numbers, and flag placeholder coordinates."""
    is_placeholder = filters.is_placeholder().alias("is_placeholder")
    df = _load_with_numbers(spark, data_dir)
    return df.select("record_id", "result", "easting", "northing", is_placeholder)


def parse_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sample times as wall-clock timestamps and derive the season and year."""
    df = columns.parse_times(_load_with_labels(spark, data_dir))
    return df.select("record_id", "sampled_at", "season", "source_year")


def standardise_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise test and unit labels, and convert results to the standard units."""
    df = units.standardise_units(_load_with_numbers(spark, data_dir))
    return df.select("record_id", "test", "result", "unit")


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag standardised results that are physically implausible for their test."""
    return outliers.flag_outliers(standardise_units(spark, data_dir)).drop("unit")


def grid_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latitude and longitude of each distinct pair of grid coordinates."""
    return geodesy.with_wgs84(
        geodesy.distinct_positions(_load_with_numbers(spark, data_dir))
    )


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's latitude and longitude, or nulls if a grid coordinate is missing."""
    return geodesy.convert_grid_to_wgs84(
        _load_with_numbers(spark, data_dir).select("record_id", "easting", "northing")
    )


def drop_placeholder_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with placeholder coordinates. Records with null coordinates are kept."""
    df = filters.drop_placeholders(_load_with_numbers(spark, data_dir))
    return df.select("record_id", "easting", "northing")


def drop_non_water_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records of non-water materials such as sediment, tissue, gas or waste."""
    df = filters.drop_non_water(_load_with_labels(spark, data_dir))
    return df.select("record_id", "sample_type")


def keep_water_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose sample type is in the water type allowlist."""
    df = filters.keep_listed_types(
        columns.with_short_names(read_measurements(spark, data_dir))
    )
    return df.select("record_id", "sample_type")


def drop_non_quantitative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records that hold a code, observation or administrative entry instead of a quantity."""
    df = filters.drop_non_quantitative(_load_with_labels(spark, data_dir))
    return df.select("record_id", "test", "unit")


def drop_missing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records without a numeric result."""
    df = filters.drop_missing_results(_load_with_numbers(spark, data_dir))
    return df.select("record_id", "result")


def keep_electrochemistry_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records of tests in the electrochemical sensing panel."""
    return ListedTests(PANEL_TESTS).keep(
        _select_test_names(read_measurements(spark, data_dir))
    )


def keep_frequent_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records of tests with at least 50 raw rows, and add each test's row count."""
    raw = read_measurements(spark, data_dir)
    frequent_df = FrequentTests(count_raw_tests(raw)).keep_with_counts(
        _select_test_names(raw)
    )
    return frequent_df.select("record_id", "test", "raw_count")


def raw_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per test, to help choose the rare-test threshold."""
    return count_raw_tests(read_measurements(spark, data_dir))


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all row-level cleaning steps, without removing duplicates or rare tests."""
    df = clean_rows(read_measurements(spark, data_dir))
    return df.select("record_id", "file_year", *CLEAN_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cleaned record for each site, sample type, time and test."""
    sample_keys_df = extract_sample_keys(read_measurements(spark, data_dir))
    return deduplicate(clean_measurements(spark, data_dir), source=sample_keys_df)


def _load_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.with_labels(read_measurements(spark, data_dir))


def _load_with_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.parse_numbers(_load_with_labels(spark, data_dir))


def _select_test_names(raw: DataFrame) -> DataFrame:
    return columns.with_short_names(raw).select("record_id", "test")
