"""Analysis queries over a data directory's measurements, cleaned as in a full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwell.analysis import (
    changes,
    chemistry,
    consistency,
    extremes,
    network,
    series,
)
from clearwell.analysis.readings import READING_COLUMNS, load_readings
from clearwell.plans.dataset import build_deduplicated_rows
from clearwell.plans.options import FULL
from clearwell.rules import PANEL_TESTS
from clearwell.scale.scratch import resolve_output_folder
from clearwell.schema import RESULT_KEY, SERIES_KEY
from clearwell.sinks.tables import write_table
from clearwell.sources.tables import read_measurements, read_table


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to monthly means, filling gaps of up to two months."""
    return series.resample_monthly(
        load_readings(spark, data_dir, *RESULT_KEY, "result")
    )


def rolling_annual_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the series' trailing one-year mean and maximum at each reading."""
    readings = load_readings(spark, data_dir, "record_id", *RESULT_KEY, "result")
    return series.trailing_statistics(readings)


def temperature_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest water temperature to each panel reading, for sensor compensation."""
    readings = load_readings(
        spark, data_dir, "record_id", *RESULT_KEY, "result", tests=PANEL_TESTS
    )
    return series.with_latest_temperature(readings)


def outlier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive flagged results in each series."""
    return series.find_episodes(
        build_deduplicated_rows(read_measurements(spark, data_dir))
    )


def robust_series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are plausible overall but are outliers for their own site."""
    return extremes.robust_outliers(
        load_readings(spark, data_dir, "record_id", *SERIES_KEY, "result")
    )


def scale_slip_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that are probably off by a power of ten, and suggest corrected values."""
    readings = load_readings(
        spark, data_dir, "record_id", *SERIES_KEY, "result", "qualifier"
    )
    return extremes.detect_scale_errors(readings)


def sigma_clipped_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a plausible range for each test and sample type by sigma clipping."""
    return extremes.clipped_ranges(
        load_readings(spark, data_dir, "test", "sample_type", "result")
    )


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-term trend of each series with at least five years of readings."""
    return changes.estimate_trends(
        load_readings(spark, data_dir, *SERIES_KEY, "source_year", "result")
    )


def series_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' most likely change point, e.g. a treatment works upgrade or new method."""
    return changes.find_change_points(
        load_readings(spark, data_dir, *RESULT_KEY, "result")
    )


def yearly_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year distribution shift of each test."""
    return changes.compare_years(
        load_readings(spark, data_dir, "test", "source_year", "result")
    )


def panel_sample_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the electrochemistry panel to one row per sample and one column per test."""
    return chemistry.build_sample_matrix(_load_panel_readings(spark, data_dir))


def panel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the panel tests by sample type."""
    return chemistry.correlate_tests(_load_panel_readings(spark, data_dir))


def dissolved_total_metals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dissolved and total metal concentrations from the same sample."""
    tests = chemistry.get_metal_tests()
    readings = load_readings(
        spark, data_dir, *RESULT_KEY, "result", "unit", tests=tests
    )
    return chemistry.dissolved_fractions(readings)


def sample_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sample's ion, hardness, nitrogen and oxygen results for consistency."""
    columns = (*RESULT_KEY, "result", "unit", "qualifier")
    readings = load_readings(
        spark, data_dir, *columns, tests=list(consistency.RELATED_TESTS)
    )
    return consistency.check_relations(readings)


def censored_result_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of detection limits on each test's yearly mean."""
    readings = load_readings(
        spark, data_dir, "test", "source_year", "unit", "qualifier", "result"
    )
    return chemistry.compute_censoring_effects(readings)


def site_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each site's name and position."""
    columns = ("record_id", "site_code", "sampled_at", "site", "easting", "northing")
    return network.position_periods(load_readings(spark, data_dir, *columns))


def grid_square_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each test on a 10 km grid, weighting sites equally."""
    columns = ("site", "test", "unit", "result", "easting", "northing")
    return network.summarise_squares(load_readings(spark, data_dir, *columns))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings, flagged results and sites by area, test group and year, with subtotals."""
    return network.roll_up_areas(
        build_deduplicated_rows(read_measurements(spark, data_dir)),
        read_table(spark, data_dir, "sampling_points"),
        read_table(spark, data_dir, "determinands"),
    )


def nearest_river_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest river site within 5 km of each discharge site."""
    return network.find_nearest_sites(read_table(spark, data_dir, "sampling_points"))


def site_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registered sites that share a name or location and may therefore be duplicates."""
    return network.cluster_sites(read_table(spark, data_dir, "sampling_points"))


def _load_panel_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_readings(spark, data_dir, *RESULT_KEY, "result", tests=PANEL_TESTS)
