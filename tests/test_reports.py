"""Test reports and sketches on edge cases. All rows are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearwell import BuildOptions, final_rows
from clearwell.reports import quality, sketches, statistics
from clearwell.scale.scratch import stored
from clearwell.reports.overview import dataset_totals
from tests.support import make_raw_measurements, make_readings, values


def make_dataset(spark, *overrides):
    distinct_rows = (
        {"site_label": str(index), **override}
        for index, override in enumerate(overrides)
    )
    return stored(
        final_rows(
            make_raw_measurements(spark, *distinct_rows), BuildOptions(min_test_count=0)
        )
    )


def table(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_statistics_handle_small_and_incomplete_groups(spark):
    final_df = make_dataset(
        spark,
        *({"result_text": text} for text in ("1", "2", "3", "10")),
        {"test_definition": "Trace", "unit_label": "ng/l", "sample_time": None},
        {"test_definition": "Trace", "unit_label": None, "sample_time": None},
        {"test_definition": None},
    )

    assert table(statistics.describe_tests(final_df)) == [
        ("Chloride", "mg/l", 4, 1, 10, 4, 2.5, 4.0825, 1.3, 1.75, 4.75, 7.9),
        ("Trace", "mg/l", 1, 0, 0, 0, 0, None, 0, 0, 0, 0),
    ]
    seasonal_stats = table(statistics.describe_seasons(final_df))
    assert len(seasonal_stats) == 8
    assert [row for row in seasonal_stats if row[3:] != (0, None, None)] == [
        ("Summer", 3, "Chloride", 4, 4, 2.5)
    ]


def test_units_are_listed_by_name_and_by_first_appearance(spark):
    units = ["mg/l", None, "mg/kg, dry", "%", "mg/l"]
    final_df = make_dataset(spark, *({"unit_label": unit} for unit in units))

    assert table(statistics.rank_mixed_units(final_df)) == [
        ("Chloride", "%, mg/kg, dry, mg/l", 3, 1)
    ]
    assert table(quality.find_inconsistent_units(final_df)) == [
        ("Chloride", "mg/l, mg/kg, dry, %", 3)
    ]
    assert table(quality.top_values(final_df, "unit", 2)) == [
        ("%", 2, 1, 20),
        ("mg/l", 1, 2, 40),
    ]


@pytest.mark.parametrize(("size", "status"), [(20, "CHECK"), (21, "OK")])
def test_quality_checks_detect_invalid_rows(spark, size, status):
    rows = [{"result": 1.0, "outlier_flag": index == 0} for index in range(size)]
    rows[1]["result"], rows[2]["result"] = math.nan, None
    invalid_df = make_readings(spark, rows).withColumn(
        "sampled_at", F.expr("if(record_id < 3, NULL, sampled_at)")
    )

    assert table(quality.run_checks(invalid_df).drop("pct")) == [
        ("duplicate_keys", 2, "WARNING"),
        ("flagged_outliers", 1, status),
        ("missing_dates", 3, "WARNING"),
        ("missing_results", 2, "WARNING"),
    ]


def test_reports_handle_empty_dataset(spark):
    final_df = make_dataset(spark)

    totals = dataset_totals(final_df)
    assert table(quality.build_overview(totals)) == [
        (0, 0, 0, 0, 0, None, None, None, None, 0, None)
    ]
    assert {row[1:] for row in table(quality.run_checks(final_df))} == {
        (0, 0, "PASS"),
        (0, 0, "OK"),
    }
    assert [row[3] for row in table(quality.count_conversions(final_df))] == [0] * 11
    assert table(quality.top_values(final_df, "test")) == []
    assert table(statistics.describe_tests(final_df)) == []
    assert statistics.summarise_coverage(totals, "full").count() == 9


def test_estimated_percentiles_are_within_rank_error(spark):
    result_expr = (
        "if(id % 3 = 0, 5, exp(3 * sin(id))) + if(id = 7, DOUBLE('inf'), 0) AS result"
    )
    final_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "'X' AS test", "'mg/l' AS unit", result_expr
    )
    sorted_results = np.sort(final_df.toArrow()["result"].to_numpy())

    (estimates,) = sketches.estimate_percentiles(final_df).collect()

    assert estimates.row_count == len(sorted_results)
    for name, fraction in statistics.QUANTILES.items():
        assert np.searchsorted(sorted_results, estimates[name], "left") <= (
            fraction + 0.002
        ) * len(sorted_results)
        assert np.searchsorted(sorted_results, estimates[name], "right") >= (
            fraction - 0.002
        ) * len(sorted_results)


def test_sketches_estimate_distinct_counts_and_ignore_duplicates(spark):
    df = spark.range(0, 120_000, 1, 1).selectExpr(
        "2000 + id DIV 40000 AS source_year",
        "if(id % 10 = 0 OR id >= 80000, NULL, string(id % 50000)) AS site",
        "'CANAL WATER' AS sample_type",
        "if(id % 2 = 1, TIMESTAMP_NTZ '2020-01-01', NULL) AS sampled_at",
        "'pH' AS test",
    )
    yearly_sketches = stored(sketches.build_yearly_sketches(df))

    estimates = np.array(table(sketches.coverage_by_year(yearly_sketches)))
    exact_counts = [
        [36000, 20000, 36000, 36000],
        [36000, 20000, 36000, 45000],
        [0, 0, 0, 45000],
    ]
    assert estimates[:, 2:] == pytest.approx(np.array(exact_counts), rel=0.03)
    assert (
        sketches.coverage_between(yearly_sketches, 2000, 2001).first().site_count
        == estimates[1, 5]
    )
    sketches_with_duplicates = sketches.build_yearly_sketches(
        df.union(df).repartition(7)
    )
    assert (
        np.array(table(sketches.coverage_by_year(sketches_with_duplicates)))[:, 2:]
        == estimates[:, 2:]
    ).all()


def test_finds_heavy_hitters_among_many_rare_series(spark):
    site_expr = "CASE WHEN id % 3 = 0 THEN 'logger' WHEN id > 59880 THEN 'late' ELSE string(id) END"
    test_expr = "if(id = 1, NULL, '0001')"
    raw_df = spark.range(0, 60_001, 1, 6).selectExpr(
        f"{site_expr} AS site_code", f"{test_expr} AS test_code"
    )

    assert table(sketches.find_heavy_hitter_series(raw_df)) == [
        ("late", "0001", 80, 60_000),
        ("logger", "0001", 20_001, 60_000),
    ]
    assert (
        table(sketches.find_heavy_hitter_series(raw_df.filter("test_code IS NULL")))
        == []
    )
