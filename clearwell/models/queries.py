"""Queries that fit models to a data directory's measurements, cleaned as in a full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwell.analysis.readings import load_readings
from clearwell.models import interpolation, levels, prediction, structure
from clearwell.models.features import CORE_TESTS, build_core_features
from clearwell.rules import WATER_TEMPERATURE
from clearwell.schema import RESULT_KEY, SERIES_KEY
from clearwell.sources.tables import read_table


def site_adjusted_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly index for each test, adjusted for sites joining and leaving the network."""
    return levels.fit_year_effects(
        load_readings(spark, data_dir, *SERIES_KEY, "source_year", "result")
    )


def censored_lognormal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's geometric mean and SD, accounting for censoring at detection limits."""
    readings = load_readings(spark, data_dir, "test", "qualifier", "result")
    return levels.fit_censored_lognormal(readings)


def seasonal_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the water temperature for each site and month."""
    readings = load_readings(
        spark, data_dir, *RESULT_KEY, "result", tests=[WATER_TEMPERATURE]
    )
    return levels.forecast_temperatures(readings)


def soft_sensor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laboratory chloride and its prediction from probe readings, from 2020 onwards."""
    return prediction.predict_chloride(_load_sample_features(spark, data_dir))


def water_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the water type of each sample from 2020 onwards, to detect mislabelled samples."""
    return prediction.classify_water(_load_sample_features(spark, data_dir))


def impute_core_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each core test value of a sample from its other core tests."""
    return prediction.impute_features(_load_sample_features(spark, data_dir))


def panel_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the core water chemistry features."""
    return structure.compute_principal_components(
        _load_sample_features(spark, data_dir)
    )


def sample_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each sample, relative to its water type."""
    return structure.score_anomalies(_load_sample_features(spark, data_dir))


def site_chemistry_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into six chemical profiles, to help select locations for sensor trials."""
    readings = load_readings(spark, data_dir, *SERIES_KEY, "result", tests=CORE_TESTS)
    return structure.cluster_profiles(structure.build_station_profiles(readings))


def interpolate_concentration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a gridded map for each concentration and water type, with 90 percent intervals."""
    columns = ("sample_type", "test", "unit", "result", "easting", "northing")
    return interpolation.interpolate_map(load_readings(spark, data_dir, *columns))


def survey_concentration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate concentration maps from the regional survey, which is denser than the network."""
    return interpolation.interpolate_map(read_table(spark, data_dir, "survey_readings"))


def _load_sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_core_features(
        load_readings(spark, data_dir, *RESULT_KEY, "result", tests=CORE_TESTS)
    )
