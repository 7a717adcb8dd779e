"""Test reports and analyses on boundary cases against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from clearwell.analysis import changes, chemistry, extremes, network, series
from clearwell.operators.selection import count_raw_tests
from clearwell.plans.dataset import build_deduplicated_rows
from clearwell.plans.options import BuildOptions
from clearwell.reports import profiling, quality, statistics
from clearwell.reports.overview import dataset_totals
from clearwell.rules import WATER_TEMPERATURE
from clearwell.schema import INPUT_SCHEMAS, SERIES_KEY
from tests.support import START, make_dataframe, make_raw_measurements, make_readings

ALL_TESTS_OPTIONS = BuildOptions(min_test_count=0)
CANAL = "CANAL WATER"
TICK = timedelta(microseconds=1)


def day(offset):
    return START + timedelta(days=offset)


def rows_to_dicts(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_readings_from_tuples(spark, columns, rows):
    return make_readings(spark, rows_to_dicts(columns, rows))


def make_readings_from_results(spark, values):
    return make_readings_from_tuples(spark, "result", zip(values))


def raw(spark, columns, rows):
    return make_raw_measurements(spark, *rows_to_dicts(columns, rows))


def register(spark, columns, rows, table_name="sampling_points"):
    return make_dataframe(
        spark, INPUT_SCHEMAS[table_name], rows_to_dicts(columns, rows)
    )


def assert_rows_equal(actual_df, *expected_rows):
    def normalise_rows(rows):
        rounded = (
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )
        return sorted(
            rounded,
            key=lambda row: [f"{v:g}" if type(v) is float else str(v) for v in row],
        )

    assert normalise_rows(actual_df.collect()) == normalise_rows(expected_rows)


def test_sample_type_statistics_aggregate_across_units(spark):
    rows = [
        ("A", "x", 1.0),
        ("A", None, 2.0),
        ("A", "y", 3.0),
        ("A", "x", 10.0),
        ("B", "x", 0.00025),
    ]
    assert_rows_equal(
        statistics.describe_types(
            make_readings_from_tuples(spark, "sample_type unit result", rows)
        ),
        ("A", "Chloride", 4, 4, 2.5, 4.0825),
        ("B", "Chloride", 1, 0.0002, 0.0002, None),
    )


def test_coverage_and_yearly_counts_use_sample_date_with_file_year_fallback(spark):
    rows = [
        ("A", "2001-12-31T23:59:59"),
        ("A", "2001-12-31T23:59:59"),
        ("a", "2010-01-01"),
    ]
    rows += [(None, "2010-05-05"), ("A", "never")]
    final_df = build_deduplicated_rows(
        raw(spark, "site_label sample_time", rows), ALL_TESTS_OPTIONS
    )

    assert_rows_equal(
        statistics.count_by_year(final_df), (2001, 1), (2010, 2), (2020, 1)
    )
    coverage_df = statistics.summarise_coverage(dataset_totals(final_df), "full").drop(
        "metric"
    )
    assert_rows_equal(
        coverage_df,
        *enumerate(
            ["4", "2", "1", "1", "1", "2001-12-31", "2010-05-05", "3", "FULL"], 1
        ),
    )


def test_outliers_are_strictly_outside_bounds(spark):
    rows = [(text, "pH", text) for text in ("1", "14", "0.99999", "14.1", "inf")]
    final_df = build_deduplicated_rows(
        raw(spark, "site_label test_definition result_text", rows), ALL_TESTS_OPTIONS
    )
    assert_rows_equal(
        statistics.summarise_outliers(final_df), ("pH", CANAL, 3, 0.99999, math.inf)
    )


def test_conversion_counts_exclude_duplicates_and_spelling_only_changes(spark):
    rows = [
        ("A", "µg/l"),
        ("A", "ng/l"),
        ("B", " UG/L"),
        ("C", "ntu"),
        ("D", "us/cm"),
        ("E", "PSU"),
    ]
    report_df = quality.count_conversions(
        build_deduplicated_rows(
            raw(spark, "site_label unit_label", rows), ALL_TESTS_OPTIONS
        )
    )
    assert_rows_equal(
        report_df.filter("row_count > 0"),
        ("ug/l", "mg/l", 0.001, 2),
        ("g/kg, psu, ‰", "ppt", 1, 1),
    )


def test_spelling_variants_differ_only_in_whitespace_and_ascii_case(spark):
    raw_df = raw(
        spark, "test_definition", zip(["pH", "pH", "PH", "PH", "p H ", "É", "é"])
    )
    variants_df = profiling.find_spelling_variants(count_raw_tests(raw_df))
    assert_rows_equal(
        variants_df, ("pH", 2, "PH", 5), ("PH", 2, "PH", 5), ("p H ", 1, "PH", 5)
    )


def test_profile_distinguishes_missing_from_unparsable_values(spark):
    raw_df = raw(
        spark, "result_text", zip(["1", "1", "NA", None, "", "<0.5", "🙂" * 5])
    )
    profile_df = profiling.profile_fields(raw_df)
    assert_rows_equal(
        profile_df.filter("column_name IN ('result_text', 'qualifier', 'sample_time')"),
        (2020, "result_text", 7, 3, 3, 5, 2),
        (2020, "qualifier", 7, 7, 0, None, 0),
        (2020, "sample_time", 7, 0, 1, 19, 0),
    )


def test_detects_register_mismatches(spark):
    rows = [(2001, "S", "NA", "1"), (2003, "S", "one", "1"), (2002, "S", None, "9")]
    raw_df = raw(
        spark,
        "file_year site_code site_label test_code",
        [*rows, (2004, None, "One", "2")],
    )
    sites = register(spark, "site_code site_label", [("S", "One")])
    tests = [("1", "Chloride"), ("2", "chloride")]
    tests = register(spark, "test_code test_definition", tests, "determinands")
    assert_rows_equal(
        profiling.compare_with_registers(raw_df, sites, tests),
        ("site_label_differs", "S", 2, 2001, 2003),
        ("unknown_test", "9", 1, 2002, 2002),
        ("unknown_site", None, 1, 2004, 2004),
        ("test_name_differs", "2", 1, 2004, 2004),
    )


def test_resampling_interpolates_gaps_of_at_most_two_months(spark):
    rows = [
        (datetime(2019, 12, 1), 1.0),
        (START - TICK, 3.0),
        (datetime(2020, 3, 1), 8.0),
    ]
    readings_df = make_readings_from_tuples(
        spark, "sampled_at result", [*rows, (datetime(2020, 7, 31), 5.0)]
    )
    assert_rows_equal(
        series.resample_monthly(readings_df).drop(*SERIES_KEY),
        (date(2019, 12, 1), 2, 2, False),
        (date(2020, 1, 1), 0, 4, True),
        (date(2020, 2, 1), 0, 6, True),
        (date(2020, 3, 1), 1, 8, False),
        (date(2020, 7, 1), 1, 5, False),
    )


def test_trailing_window_excludes_reading_exactly_365_days_old(spark):
    rows = [(day(0), 9.0), (day(365) - TICK, 1.0), (day(365), 2.0), (day(1000.5), 4.0)]
    assert_rows_equal(
        series.trailing_statistics(
            make_readings_from_tuples(spark, "sampled_at result", rows)
        ),
        (0, 1, 9, 9, None),
        (1, 2, 5, 9, 365),
        (2, 2, 1.5, 2, 0),
        (3, 1, 4, 4, 635.5),
    )


def test_temperature_asof_join_has_inclusive_72_hour_tolerance(spark):
    rows = [
        ("pH", timestamp, 7.0)
        for timestamp in (day(0) - TICK, day(0), day(3), day(3) + TICK)
    ]
    readings_df = make_readings_from_tuples(
        spark, "test sampled_at result", [*rows, (WATER_TEMPERATURE, day(0), 11.0)]
    )
    matched_df = series.with_latest_temperature(readings_df).drop("test", "result")
    assert_rows_equal(
        matched_df, (0, None, None), (1, 11, day(0)), (2, 11, day(0)), (3, None, None)
    )


def test_episode_ends_only_at_unflagged_row(spark):
    rows = [
        (day(0), 20.0, True),
        (day(900), 15.0, True),
        (day(901), 7.0, False),
        (day(902), 0.0, True),
    ]
    assert_rows_equal(
        series.find_episodes(
            make_readings_from_tuples(spark, "sampled_at result outlier_flag", rows)
        ).drop(*SERIES_KEY),
        (day(0), day(900), 2, 15, 20, day(901)),
        (day(902), day(902), 1, 0, 0, None),
    )


def test_robust_outliers_require_ten_readings_and_score_beyond_threshold(spark):
    values = [15.2, 4.9, 9.0, 9.0, 9.0, 10.0, 10.0, 11.0, 11.0, 11.0]
    assert_rows_equal(
        extremes.robust_outliers(make_readings_from_results(spark, values)),
        (0, "Chloride", 15.2, 10, 1, 3.5074),
    )
    assert_rows_equal(
        extremes.robust_outliers(make_readings_from_results(spark, values[:9]))
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    values = [1000.0, 30.0, *[9.0, 11.0] * 14]
    three_sigma = 3 * math.sqrt(28 / 27)
    clipped_df = extremes.clipped_ranges(make_readings_from_results(spark, values))
    assert_rows_equal(
        clipped_df,
        ("Chloride", CANAL, 30, 28, 2, 10, 10 - three_sigma, 10 + three_sigma),
    )
    assert_rows_equal(
        extremes.clipped_ranges(make_readings_from_results(spark, values[1:]))
    )


def test_trend_is_median_pairwise_slope_between_years(spark):
    # The pairwise slopes are -1, 0, 0, 1/3, 1/2, 3/5, 2/3, 1, 3/2 and 3.
    rows = [
        (2000, 1.0),
        (2001, 1.0),
        (2002, 4.0),
        (2003, 3.0),
        (2006, 3.5),
        (2006, 4.5),
    ]
    readings_df = make_readings_from_tuples(spark, "source_year result", rows)
    assert_rows_equal(
        changes.estimate_trends(readings_df).drop(*SERIES_KEY), (5, 2000, 2006, 0.55, 6)
    )
    assert_rows_equal(changes.estimate_trends(readings_df.filter("source_year > 2000")))


@pytest.mark.parametrize(
    ("values", "expected"),
    [([5.0] * 8 + [1.0] * 12, (day(8), -96, True)), ([5.0] * 20, (day(1), 0, False))],
)
def test_change_point_is_first_reading_after_level_shift(spark, values, expected):
    assert_rows_equal(
        changes.find_change_points(make_readings_from_results(spark, values)).drop(
            *SERIES_KEY
        ),
        (20, *expected),
    )


def test_distributions_are_compared_with_previous_calendar_year(spark):
    values_by_year = {
        2000: [1, 2, 2, 3],
        2001: [2, 3, 3, 3, 9],
        2003: [4],
        2004: [4, 4],
    }
    rows = [
        (year, float(value))
        for year, values in values_by_year.items()
        for value in values
    ]
    shifts_df = changes.compare_years(
        make_readings_from_tuples(spark, "source_year result", rows)
    )
    assert_rows_equal(
        shifts_df, ("Chloride", 2001, 5, 4, 0.55), ("Chloride", 2004, 2, 1, 0)
    )


def test_dissolved_metal_is_paired_with_positive_total(spark):
    pairs = [(4.0, 0.0), (4.0, 2.0), (4.0, 4.0), (4.0, 5.0), (0.0, 1.0), (4.0, -1.0)]
    rows = [
        (day(offset), test, value)
        for offset, pair in enumerate(pairs)
        for test, value in zip(("Zinc", "Zinc, Dissolved"), pair, strict=True)
    ]
    fractions_df = chemistry.dissolved_fractions(
        make_readings_from_tuples(spark, "sampled_at test result", rows)
    )
    assert_rows_equal(fractions_df, ("Zinc", CANAL, 4, 0.75, 1))


def test_only_left_censored_results_are_halved_or_zeroed(spark):
    rows = [("<", 2.0), ("<", 6.0), (">", 10.0), ("< ", 7.0), (None, 5.0)]
    effects_df = chemistry.compute_censoring_effects(
        make_readings_from_tuples(spark, "qualifier result", rows)
    )
    assert_rows_equal(effects_df, ("Chloride", 2020, "mg/l", 5, 2, 1, 6, 5.2, 4.4, 6))


def test_returning_to_earlier_position_starts_new_period(spark):
    visits = [(0, 1.0), (1, 1.0), (1, 7.0), (2, 2.0), (3, None), (4, 1.0)]
    rows = [("S", day(offset), easting, 5.0) for offset, easting in visits]
    assert_rows_equal(
        network.position_periods(
            make_readings_from_tuples(
                spark, "site_code sampled_at easting northing", rows
            )
        ),
        ("S", day(0), day(2), "A", 1, 5, 2),
        ("S", day(2), day(4), "A", 2, 5, 1),
        ("S", day(4), None, "A", 1, 5, 1),
    )


def test_grid_square_summary_weights_sites_equally(spark):
    rows = [("A", 0.0, 1.0), ("A", 0.0, 2.0), ("A", 9999.9, 90.0), ("B", 5.0, 10.0)]
    rows += [
        ("B", 10_000.0, 3.0),
        ("C", 700_000.0, 4.0),
        ("D", 700_000.1, 5.0),
        ("E", -0.1, 6.0),
    ]
    readings_df = make_readings_from_tuples(
        spark, "site easting result northing", [(*row, 0.0) for row in rows]
    )
    assert_rows_equal(
        network.summarise_squares(readings_df).drop("test", "unit"),
        (0, 0, 4, 2, 6, 90),
        (10_000, 0, 1, 1, 3, 3),
        (700_000, 0, 1, 1, 4, 4),
    )


def test_rollup_subtotals_count_distinct_sites(spark):
    rows = [("S", "A", "pH", "15"), ("S", "B", "pH", "7"), ("?", "A", "Chloride", "7")]
    final_df = build_deduplicated_rows(
        raw(spark, "site_code site_label test_definition result_text", rows),
        ALL_TESTS_OPTIONS,
    )
    sites = register(spark, "site_code area_name", [("S", "North")])
    tests = register(spark, "test_code test_group", [("0001", None)], "determinands")
    assert_rows_equal(
        network.roll_up_areas(final_df, sites, tests),
        (0, None, None, None, 3, 1, 2),
        (1, "North", None, None, 2, 1, 2),
        (2, "North", "unknown", None, 2, 1, 2),
        (3, "North", "unknown", 2020, 2, 1, 2),
        (1, "unknown", None, None, 1, 0, 1),
        (2, "unknown", "unknown", None, 1, 0, 1),
        (3, "unknown", "unknown", 2020, 1, 0, 1),
    )


def test_nearest_site_search_includes_river_site_at_exactly_5000_metres(spark):
    rows = [("works", "sewage", 500_000, 20), ("unplaced", "mine", 500_000, 8)]
    rows += [("b", "river", 503_000, 4020), ("a", "river", 495_000, 20)]
    rows += [("beyond", "river", 505_000, 21), ("nowhere", "river", 500_000, 1)]
    nearest_df = network.find_nearest_sites(
        register(spark, "site_code site_kind easting northing", rows)
    )
    assert_rows_equal(nearest_df, ("works", "a", 5000, 2), ("unplaced", None, None, 0))


def test_sites_exactly_50_metres_apart_are_clustered_together(spark):
    rows = [
        ("a", None, 0, 0),
        ("b", "Weir", 30, 40),
        ("c", "Weir", None, None),
        ("d", None, 80, 41),
    ]
    rows += [("e", "weir", 500_000, 1), ("f", None, 500_000, 2)]
    clusters_df = network.cluster_sites(
        register(spark, "site_code site_label easting northing", rows)
    )
    assert_rows_equal(
        clusters_df,
        *((code, "a", 3) for code in "abc"),
        *((code, code, 1) for code in "def"),
    )
