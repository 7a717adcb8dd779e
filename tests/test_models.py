"""Test models against brute-force fits and held-out data. Generated rows are synthetic."""

import math
from datetime import datetime, timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clearwell.analysis.readings import load_readings
from clearwell.models import censored, interpolation, levels, prediction, structure
from clearwell.models.features import CORE_TESTS, FEATURES, build_core_features
from clearwell.schema import RESULT_KEY, SAMPLE_KEY, STATION_KEY
from clearwell.sources.tables import read_table
from tests.support import assert_tables_equal, make_readings

FEATURE_NAMES = list(FEATURES)


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return load_readings(
        spark, str(data_root / "sf0.1"), *RESULT_KEY, "result", tests=CORE_TESTS
    )


@pytest.fixture(scope="module")
def samples(readings):
    return build_core_features(readings)


@pytest.fixture(scope="module")
def table(readings):
    """Compute reference features independently with pandas."""
    wide = readings.toPandas().pivot(
        index=list(SAMPLE_KEY), columns="test", values="result"
    )
    wide = wide[list(CORE_TESTS)].set_axis(FEATURE_NAMES, axis=1)
    wide[FEATURE_NAMES[2:]] = np.log10(wide[FEATURE_NAMES[2:]].where(wide > 0))
    return wide.reset_index()


def is_before_cutoff(pdf):
    return pdf.sampled_at < datetime(2020, 1, 1)


def test_chloride_model_beats_mean_baseline_on_held_out_years(samples, table):
    complete = table.dropna(subset=[*prediction.PROBE_FEATURES, "chloride"])
    predictions = prediction.predict_chloride(samples).toPandas()

    assert len(predictions) == (~is_before_cutoff(complete)).sum() > 1000
    baseline = (
        (predictions.actual - complete[is_before_cutoff(complete)].chloride.mean())
        .abs()
        .mean()
    )
    assert (predictions.actual - predictions.predicted).abs().mean() < 0.3 * baseline

    perturbed_df = samples.withColumn(
        "chloride", F.expr("chloride + int(year(sampled_at) >= 2020)")
    )
    comparison = (
        prediction.predict_chloride(perturbed_df)
        .toPandas()
        .merge(predictions, on=list(SAMPLE_KEY))
    )
    assert comparison.predicted_x.values == pytest.approx(comparison.predicted_y.values)


def test_classifier_beats_majority_class_baseline_on_held_out_years(samples, table):
    complete = table.dropna()
    predictions = prediction.classify_water(samples).toPandas()

    assert len(predictions) == (~is_before_cutoff(complete)).sum() > 1000
    baseline = (
        predictions.sample_type
        == complete[is_before_cutoff(complete)].sample_type.mode()[0]
    ).mean()
    assert (
        predictions.sample_type == predictions.predicted_type
    ).mean() > baseline + 0.1
    assert predictions.confidence.between(0, 1).all()


def test_imputation_beats_mean_baseline_without_target_leakage(samples, table):
    imputed_df = prediction.impute_features(samples)
    actual = imputed_df.toPandas()

    assert len(actual) == 6 * (table[FEATURE_NAMES].count(axis=1) >= 4).sum()
    assert np.isfinite(actual.estimated).all()
    for name in FEATURE_NAMES[2:]:
        held_out = actual[(actual.feature == name) & ~is_before_cutoff(actual)].dropna()
        baseline = (
            (held_out.observed - table[is_before_cutoff(table)][name].mean())
            .abs()
            .mean()
        )
        assert (held_out.observed - held_out.estimated).abs().mean() < 0.8 * baseline

    perturbed_df = samples.withColumn(
        "ph", F.expr("ph + int(year(sampled_at) >= 2020)")
    )
    reimputed_df = prediction.impute_features(perturbed_df)
    assert_tables_equal(
        *(
            df.where("feature = 'ph'").drop("observed")
            for df in (reimputed_df, imputed_df)
        )
    )


@pytest.mark.parametrize("training_rows", [0, 1])
def test_models_handle_empty_or_single_row_training_set(samples, training_rows):
    complete_df = samples.dropna().sort(*SAMPLE_KEY)
    small_df = complete_df.where("year(sampled_at) >= 2020").limit(3)
    small_df = small_df.union(
        complete_df.where("year(sampled_at) < 2020").limit(training_rows)
    )
    small_df = small_df.sparkSession.createDataFrame(
        small_df.toArrow(), small_df.schema
    )

    for model, column in [
        (prediction.predict_chloride, "predicted"),
        (prediction.classify_water, "confidence"),
        (prediction.impute_features, "estimated"),
    ]:
        outputs = [row[column] for row in model(small_df).collect()]
        assert {x is not None and math.isfinite(x) for x in outputs} == {
            training_rows > 0
        }
    assert structure.compute_principal_components(small_df).count() == 0
    assert structure.score_anomalies(small_df).count() == 0
    profiles_df = small_df.where("year(sampled_at) < 2020").drop("sampled_at")
    distances = [
        row.distance for row in structure.cluster_profiles(profiles_df).collect()
    ]
    assert distances == [0] * training_rows
    assert {row.distance for row in structure.cluster_profiles(small_df).collect()} == {
        0
    }


def test_principal_components_reconstruct_correlation_matrix(samples, table):
    components = structure.compute_principal_components(samples).toPandas()
    loadings = (
        components.pivot(index="feature", columns="component", values="loading")
        .loc[FEATURE_NAMES]
        .values
    )
    variance_shares = components.groupby("component").variance_share.first().values

    assert (loadings * 6 * variance_shares) @ loadings.T == pytest.approx(
        table.dropna()[FEATURE_NAMES].corr().values
    )
    assert loadings.T @ loadings == pytest.approx(np.eye(6), abs=1e-9)
    assert (np.diff(variance_shares) <= 0).all() and (
        loadings.max(axis=0) >= -loadings.min(axis=0)
    ).all()
    assert set(components.sample_count) == {len(table.dropna())}
    assert (
        structure.compute_principal_components(
            samples.withColumn("ph", F.lit(7.1))
        ).count()
        == 0
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(samples, table):
    eligible = (
        table.dropna().groupby("sample_type").filter(lambda group: len(group) >= 30)
    )
    scored = structure.score_anomalies(samples).toPandas().merge(eligible, how="outer")

    assert len(scored) == len(eligible)
    assert (scored.is_anomaly == (scored.score > 22.458)).all()
    for _, group in scored.groupby("sample_type"):
        centred = (group[FEATURE_NAMES] - group[FEATURE_NAMES].mean()).values
        expected = (centred @ np.linalg.inv(group[FEATURE_NAMES].cov()) * centred).sum(
            axis=1
        )
        assert group.score.values == pytest.approx(expected)
    assert (
        structure.score_anomalies(
            samples.withColumn("ph", F.col("chloride") * 2)
        ).count()
        == 0
    )


def test_clustering_converges_to_compact_clusters(readings, table):
    profiles = table.groupby(list(STATION_KEY))[FEATURE_NAMES].median().dropna()
    scaled = (profiles - profiles.mean()) / profiles.std()
    actual = structure.cluster_profiles(
        structure.build_station_profiles(readings)
    ).toPandas()
    assert len(actual) == len(scaled)
    actual = actual.set_index(list(STATION_KEY)).loc[scaled.index]

    centroids = scaled.groupby(actual.cluster).mean()
    distances = np.linalg.norm(scaled.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(6))
    assert actual.distance.values == pytest.approx(
        distances[range(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() > 0.98
    assert (actual.distance**2).sum() < 0.4 * (scaled.values**2).sum()


def test_year_indices_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(1)
    rows = [
        {
            "site": f"S{site}",
            "source_year": int(year),
            "result": rng.lognormal(site % 5, 0.5),
        }
        for site in range(40)
        for year in 2000 + site // 5 + rng.integers(0, 3, 200 if site == 7 else 4)
    ]
    disconnected_rows = [
        {"site": "island", "source_year": year, "result": 2.0} for year in (2020, 2021)
    ]
    ignored_rows = [
        {"source_year": 2030, "result": 0.0},
        {"test": "Zinc", "result": 3.0},
    ]
    indices = levels.fit_year_effects(
        make_readings(spark, rows + disconnected_rows + ignored_rows)
    ).toPandas()
    actual = indices[indices.test == "Chloride"].set_index("source_year").sort_index()

    pdf = pd.DataFrame(rows)
    base_year = pdf.source_year.mode()[0]
    year_dummies = pd.get_dummies(pdf.source_year).drop(columns=base_year)
    design_matrix = np.hstack([year_dummies, pd.get_dummies(pdf.site)]).astype(float)
    effects = np.linalg.lstsq(design_matrix, np.log(pdf.result))[0][
        : year_dummies.shape[1]
    ]
    assert actual.year_index[year_dummies.columns].values == pytest.approx(
        np.exp(effects)
    )
    assert set(actual.base_year) == {base_year} and actual.year_index[base_year] == 1
    assert list(actual.index[actual.year_index.isna()]) == [2020, 2021]
    assert actual.row_count.sum() == len(rows + disconnected_rows)
    assert indices[indices.test == "Zinc"].year_index.tolist() == [1]


def test_censored_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(censored, "MAX_STEPS", 1)
    rows = [
        {"result": float(x), "qualifier": "<" if x < 5 else None} for x in range(1, 20)
    ]
    with pytest.raises(Exception, match="Chloride did not converge"):
        levels.fit_censored_lognormal(make_readings(spark, rows)).collect()


@pytest.mark.parametrize("limits", [(0.5, 1, 2), (20, 30), (1e-40,)])
def test_censored_fit_maximises_likelihood(spark, limits, any_size):
    rng = np.random.default_rng(2)
    rows = [{"result": limits[0], "qualifier": "<"}]
    for value in rng.lognormal(0.5, 1.5, 600):
        limit = rng.choice(limits) * rng.uniform(1, 1.001)
        qualifier = "<" if value < limit else ">" if value > 90 else "?"
        rows.append(
            {"result": float(np.clip(value, limit, 90)), "qualifier": qualifier}
        )
    ineligible_rows = [{"test": "Uncensored", "result": float(x)} for x in range(1, 20)]
    ineligible_rows += [
        {"test": "Flat", "result": 1.0, "qualifier": q} for q in ["<", *[None] * 20]
    ]
    ineligible_rows += [
        {"test": "Limits only", "result": 1.0, "qualifier": "<"},
        {"result": -1.0},
    ]

    (fit,) = levels.fit_censored_lognormal(
        make_readings(spark, rows + ineligible_rows)
    ).collect()

    def log_likelihood(mean, stddev):
        total = 0.0
        for row in rows:
            z = (math.log(row["result"]) - mean) / stddev
            tail_sign = {"<": -1, ">": 1}.get(row["qualifier"])
            likelihood = (
                math.erfc(tail_sign * z / 2**0.5) / 2
                if tail_sign
                else NormalDist().pdf(z) / stddev
            )
            total += math.log(likelihood)
        return total

    mle = np.log([fit.geometric_mean, fit.geometric_sd])
    assert fit.row_count == len(rows)
    assert fit.censored_count == sum(row["qualifier"] != "?" for row in rows)
    for step in 1e-5 * np.array([[1, 0], [0, 1], [1, 1], [1, -1]]):
        assert log_likelihood(*mle) > max(
            log_likelihood(*(mle + step)), log_likelihood(*(mle - step))
        )


def test_forecast_recovers_noise_free_annual_cycle(spark):
    def seasonal_temperature(timestamp):
        return 11 - 6 * math.cos(
            2 * math.pi * (timestamp.timetuple().tm_yday - 20) / 365.25
        )

    timestamps = [
        datetime(2019, 1, 3) + timedelta(days=37 * step) for step in range(20)
    ]
    rows = [
        {"sampled_at": timestamp, "result": seasonal_temperature(timestamp)}
        for timestamp in timestamps
    ]
    rows += [{"site": "winter only", "result": 4.0}] * 40
    readings = make_readings(
        spark, ({"test": "Temperature of Water", **row} for row in rows)
    )

    forecast = levels.forecast_temperatures(readings).sort("month_number").toPandas()
    expected = [
        seasonal_temperature(datetime(2021, month, 15)) for month in range(1, 13)
    ]
    assert forecast.expected_temperature.tolist() == pytest.approx(expected)
    assert forecast.rmse.max() < 1e-6


def test_interpolation_predicts_held_out_sites_with_calibrated_intervals(spark):
    rng = np.random.default_rng(4)
    sites = pd.DataFrame(
        rng.uniform(300_000, 420_000, (900, 2)), columns=["easting", "northing"]
    )
    signal = np.sin(sites.easting / 20_000) * np.cos(sites.northing / 25_000)
    sites["result"] = 10 ** (signal + rng.normal(0, 0.15, len(sites)))
    train, held_out = sites[:600], sites[600:].copy()
    edge_cases = [{"result": 1.0}, {"result": -1.0, "easting": 0.0, "northing": 0.0}]
    edge_cases += [
        {"test": "Flat", "result": 2.0, "easting": 9e4 * i, "northing": 0.0}
        for i in range(6)
    ]
    readings = make_readings(spark, train.to_dict("records") + edge_cases)

    grid = interpolation.interpolate_map(readings).toPandas()

    assert not grid.duplicated(["test", "easting", "northing"]).any()
    assert grid[grid.test == "Flat"].estimate.unique() == pytest.approx(2)
    held_out[["easting", "northing"]] = (
        held_out[["easting", "northing"]] // 5000 * 5000 + 2500
    )
    matched = held_out.merge(grid[grid.test == "Chloride"])
    assert len(matched) == len(held_out)
    log_mae = np.log10(matched.estimate / matched.result).abs().mean()
    assert (
        log_mae
        < 0.45 * (np.log10(matched.result) - np.log10(train.result).mean()).abs().mean()
    )
    assert 0.82 < matched.result.between(matched.low, matched.high).mean() < 0.98


def test_interpolation_fills_gaps_for_each_concentration_and_sample_type(spark):
    offsets = [(dx, dy) for dx in range(0, 25, 5) for dy in range(0, 25, 5)]
    clustered_points = [
        (x + dx, dy, level)
        for x, level in ((0, 1.0), (300, 100.0))
        for dx, dy in offsets
    ]
    sites = [
        {"easting": 1e3 * x, "northing": 1e3 * y, "result": level}
        for x, y, level in clustered_points
    ]
    mapped_keys = [
        ("GROUNDWATER", "Atrazine", "mg/l"),
        ("SEA WATER", "Coliforms", "no/100ml"),
    ]
    unmapped_keys = [
        ("SEA WATER", "Turbidity", "NTU"),
        ("SEA WATER", "Flow", "l/s"),
        (None, "X", "mg/l"),
    ]
    labels = (
        dict(zip(("sample_type", "test", "unit"), k, strict=True))
        for k in mapped_keys + unmapped_keys
    )
    readings = make_readings(
        spark, [site | label for label in labels for site in sites]
    )

    maps = (
        interpolation.interpolate_map(readings)
        .toPandas()
        .groupby(["sample_type", "test", "unit"])
    )

    assert dict(maps.size()) == dict.fromkeys(mapped_keys, 65 * 5)
    grid_row = (
        maps.get_group(mapped_keys[0]).query("northing == 12500").set_index("easting")
    )
    dense_cell = grid_row.loc[12_500]
    gap_cell = grid_row.loc[162_500]
    assert (dense_cell.estimate, gap_cell.estimate) == pytest.approx((1, 10), rel=0.1)
    assert (
        gap_cell.nearby_sites == 0
        and gap_cell.high / gap_cell.low > 10 * dense_cell.high / dense_cell.low
    )


def test_sparse_map_keeps_requested_cell_size_unless_coarsening_is_enabled(spark):
    sites = [
        {"easting": 5e4 * i, "northing": 2.5e4 * i, "result": 2.0**i} for i in range(5)
    ]
    readings = make_readings(spark, sites)

    fine_grid = interpolation.interpolate_map(readings, 2000).toPandas()
    coarse_grid = interpolation.interpolate_map(
        readings, 2000, max_cells_per_site=16
    ).toPandas()

    centres = [
        (x, y) for x in range(1000, 202_000, 2000) for y in range(1000, 102_000, 2000)
    ]
    assert sorted(zip(fine_grid.easting, fine_grid.northing, strict=True)) == centres
    assert (set(fine_grid.cell_metres), set(coarse_grid.cell_metres)) == (
        {2000},
        {32_000},
    )
    assert fine_grid.estimate.between(fine_grid.low, fine_grid.high).all()


def test_survey_interpolation_predicts_held_out_sites(spark, data_root):
    survey_df = read_table(spark, str(data_root / "sf0.1"), "survey_readings").where(
        "unit = 'mg/l'"
    )
    is_train = F.expr("pmod(xxhash64(easting, northing), 5) > 0")
    held_out = survey_df.where(
        ~is_train & F.expr("result BETWEEN 1e-9 AND 1e9")
    ).toPandas()
    keys = ["sample_type", "test", "unit"]

    grid = interpolation.interpolate_map(survey_df.where(is_train)).toPandas()

    snapped = held_out.merge(grid[[*keys, "cell_metres"]].drop_duplicates())
    for axis in ("easting", "northing"):
        snapped[axis] = (
            snapped[axis] // snapped.cell_metres + 0.5
        ) * snapped.cell_metres
    matched = snapped.merge(grid).assign(value=lambda pdf: np.log10(pdf.result))
    baseline = (
        (matched.value - matched.groupby(keys).value.transform("median")).abs().mean()
    )
    assert len(matched) > 0.95 * len(held_out)
    assert (matched.value - np.log10(matched.estimate)).abs().mean() < 0.7 * baseline
    assert 0.8 < matched.result.between(matched.low, matched.high).mean() < 0.98
