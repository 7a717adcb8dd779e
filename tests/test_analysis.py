"""Tests for analyses on skewed and edge-case data. All rows are synthetic."""

import random
from datetime import timedelta

import pytest

from clearwell.analysis import (
    changes,
    chemistry,
    consistency,
    extremes,
    network,
    proximity,
    series,
)
from clearwell.analysis.readings import select_readings
from clearwell.definitions import build_definition_sql
from clearwell.schema import INPUT_SCHEMAS
from tests.support import (
    START,
    assert_tables_equal,
    make_dataframe,
    make_readings,
    run_sql,
    save_parquet,
    values,
)

TEST_NAMES = ["Temperature of Water", "Copper", "Copper, Dissolved"]

ANALYSES = {
    "monthly_series": series.resample_monthly,
    "rolling_annual_statistics": series.trailing_statistics,
    "temperature_at_reading": series.with_latest_temperature,
    "outlier_episodes": series.find_episodes,
    "robust_series_outliers": extremes.robust_outliers,
    "sigma_clipped_ranges": extremes.clipped_ranges,
    "series_trends": changes.estimate_trends,
    "series_change_points": changes.find_change_points,
    "yearly_distribution_shift": changes.compare_years,
    "panel_correlations": chemistry.correlate_tests,
    "dissolved_total_metals": chemistry.dissolved_fractions,
    "site_position_history": network.position_periods,
    "grid_square_statistics": network.summarise_squares,
}


@pytest.fixture(scope="module")
def logger_readings(spark):
    """Build readings for three sites, heavily skewed towards the logger site.

    Includes ties, spikes, position changes and time gaps exactly on the limits.
    """
    rng = random.Random(3)
    intervals = [
        timedelta(hours=hours) for hours in (1, 24, 72, 72.001, 24 * 73, 24 * 73)
    ]
    rows = []
    for site, num_visits in {"logger": 300, "brook": 22, "ditch": 1}.items():
        sampled_at = START.replace(year=1966)
        for visit in range(num_visits):
            sampled_at += rng.choice(intervals)
            for test in rng.sample(TEST_NAMES, rng.choice([2, 3, 3])):
                spike = rng.expovariate(1) ** 6
                result = rng.choice(
                    [0.0, 2.0, 2.0, round(rng.gauss(visit / 99, 1), 2), spike]
                )
                position = {"easting": 9999.0 + (visit // 70) % 2, "northing": 5.0}
                rows.append(
                    {
                        "site": site,
                        "site_code": site,
                        "sampled_at": sampled_at,
                        "test": test,
                        **position,
                    }
                    | {
                        "result": result,
                        "outlier_flag": visit % 90 > 20 or rng.random() < 0.2,
                    }
                )
    rng.shuffle(rows)
    return make_readings(spark, rows)


def register(spark, positions, seed):
    rng = random.Random(seed)
    edge_cases = [
        (None, 5),
        (500000, 3),
        (500000, 3),
        (-20, -20),
        (10, 20),
        (2**31 - 1, -(2**31)),
    ]
    rows = (
        {"site_code": f"S{index:04d}", "easting": x, "northing": y}
        | {"site_kind": rng.choice(["river", "river", "sewage", "mine", None])}
        | {
            "site_label": rng.choice(
                [None, None, str(index), f"shared {rng.randrange(60)}"]
            )
        }
        for index, (x, y) in enumerate([*positions, *edge_cases])
    )
    return make_dataframe(spark, INPUT_SCHEMAS["sampling_points"], rows)


def scatter(rng, count, centre, spread):
    return [
        tuple(c + rng.randint(-spread, spread) for c in centre) for _ in range(count)
    ]


def test_readings_keep_most_common_unit_per_test(spark):
    rows = [{"unit": unit} for unit in ("mg/l", "%", None, None)]
    rows += [{"outlier_flag": True}, {"result": float("inf")}, {"site": None}]
    final_df = make_readings(
        spark,
        (
            {"result": 1.0, "outlier_flag": False, "qualifier": "NA", **row}
            for row in rows
        ),
    )
    assert values(select_readings(final_df), "record_id", "qualifier") == [(1, None)]


def test_sample_matrix_unpivots_to_original_readings(logger_readings):
    matrix = chemistry.build_sample_matrix(logger_readings).toPandas()
    assert len(matrix.columns) == 3 + 59
    assert {"ph", "conductivity_at_25_c", "oxygen_dissolved_saturation"} < set(
        matrix.columns
    )

    unpivoted = matrix.melt(["site", "sample_type", "sampled_at"]).dropna()
    readings = logger_readings.select(
        "site", "sample_type", "sampled_at", "test", "result"
    )
    expected = {
        (*r[:3], chemistry.column_name(r.test), r.result) for r in readings.collect()
    }
    assert set(map(tuple, unpivoted.values)) == expected


def test_correlation_is_null_for_constant_series(spark):
    rows = [
        {"sampled_at": START + timedelta(days=day), "test": test, "result": result}
        for day in range(30)
        for test, result in (("pH", 7.1), ("Zinc", 10.0**day), ("Iron", 10.0**-day))
    ]
    correlations = chemistry.correlate_tests(make_readings(spark, rows)).collect()
    assert {
        (row.test_a, row.test_b): row.correlation for row in correlations
    } == pytest.approx(
        {("Iron", "Zinc"): -1, ("Iron", "pH"): None, ("Zinc", "pH"): None}
    )


def test_distinguishes_scale_errors_from_real_spikes(spark):
    baseline = [{"result": 5 + step / 20} for step in range(15)]
    outliers = [{"result": x} for x in (5300.0, 170.0, 0.0)] + [
        {"result": 0.053, "qualifier": "<"}
    ]
    scale_errors_df = extremes.detect_scale_errors(
        make_readings(spark, baseline + outliers)
    )
    assert values(scale_errors_df, "power_of_ten", "likely_result") == [(3, 5.3)]


def test_consistency_checks_match_textbook_values(spark):
    results = {"Temperature of Water": 20.0, "Oxygen, Dissolved, % Saturation": 100.0}
    results |= {"Oxygen, Dissolved as O2": 9.092, "Calcium": 40.08, "Magnesium": 24.305}
    results |= {"Hardness, Total as CaCO3": 100.0, "Nitrate as N": 1.0}
    rows = (
        {
            "sampled_at": START,
            "test": test,
            "result": x,
            "unit": consistency.RELATED_TESTS[test],
        }
        for test, x in results.items()
    )
    hardness, oxygen = sorted(
        consistency.check_relations(make_readings(spark, rows)).collect()
    )

    assert (hardness.expected, hardness.is_consistent) == (
        pytest.approx(200.17, abs=0.01),
        False,
    )
    assert (oxygen.expected, oxygen.is_consistent) == (
        pytest.approx(9.092, abs=0.001),
        True,
    )


def test_nearest_site_is_exact_in_dense_clusters(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    positions = scatter(rng, 250, (300000, 300000), 40) + scatter(
        rng, 150, (305000, 300000), 60
    )
    positions += scatter(rng, 200, (300000, 300000), 9000)
    positions += [(303000, 304000), (300000, 300000)] * 9
    sites = register(spark, positions, seed=6)
    save_parquet(sites, tmp_path / "sampling_points.parquet")
    monkeypatch.setattr(proximity, "CELL_CAPACITY", 12)

    assert_tables_equal(
        network.find_nearest_sites(sites),
        run_sql(tmp_path, build_definition_sql("nearest_river_site")),
    )


def test_clusters_sites_transitively_by_name_and_proximity(spark, tmp_path, any_size):
    rng = random.Random(7)
    connected = [(1000 + 30 * step, 1000 - 40 * step) for step in range(40)]
    disconnected = [(9000 + 51 * step, 0) for step in range(10)]
    positions = connected + disconnected + scatter(rng, 300, (50000, 0), 700)
    positions += scatter(rng, 150, (7000, 0), 9)
    sites = register(spark, positions, seed=8)
    save_parquet(sites, tmp_path / "sampling_points.parquet")

    expected = run_sql(tmp_path, build_definition_sql("site_identity_groups"))
    assert_tables_equal(network.cluster_sites(sites), expected)
