"""Tests for row-level cleaning rules and deduplication. All test data is synthetic."""

from dataclasses import replace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clearwell import DEFAULT_RULES, BuildOptions, UnitRule, final_rows, scan_archive
from clearwell.operators.cleaning import (
    assess_rows,
    clean_rows,
    clean_table,
    count_quantities,
)
from clearwell.operators.columns import with_labels
from clearwell.operators.dedup import deduplicate
from clearwell.operators.filters import drop_non_quantitative
from clearwell.operators.outliers import flag_outliers
from clearwell.operators.units import standardise_units
from clearwell.plans.dataset import build_deduplicated_rows
from clearwell.schema import CLEAN_COLUMNS, DATASET_COLUMNS
from tests.archives import GRID_HEADER, line, write_archive
from tests.support import (
    make_dataframe,
    get_max_codegen_method_size,
    plan_of,
    make_raw_measurements,
    values,
)

ALL_TESTS_OPTIONS = BuildOptions(min_test_count=0)

DROP_REASON_CASES = [
    ({}, None),
    ({"easting_text": "500000", "northing_text": "1"}, "placeholder_coordinates"),
    ({"easting_text": "5e5", "northing_text": "8.0"}, "placeholder_coordinates"),
    ({"easting_text": "500000", "northing_text": "9"}, None),
    ({"easting_text": "500000", "northing_text": "1.5"}, None),
    ({"easting_text": "500000", "northing_text": None}, None),
    ({"easting_text": "abc", "northing_text": "1"}, None),
    ({"material_label": "RIVER SEDIMENT", "result_text": "lost"}, "non_water_type"),
    ({"material_label": "steelyard"}, "non_water_type"),
    ({"material_label": "WASTEWATER"}, "unlisted_type"),
    ({"material_label": "canal water"}, "unlisted_type"),
    ({"material_label": None}, "unlisted_type"),
    ({"unit_label": "\xa0Coded "}, "non_quantitative_unit"),
    ({"unit_label": "ug"}, "non_quantitative_unit"),
    ({"unit_label": "µg"}, None),
    ({"unit_label": "hhxmm"}, None),
    ({"unit_label": None}, None),
    ({"test_definition": "NO FLOW today"}, "administrative_test"),
    ({"test_definition": "Colour (1/0)"}, "administrative_test"),
    ({"test_definition": "Colour 1/0"}, None),
    ({"test_definition": "N/A", "site_label": "", "sample_time": "never"}, None),
    ({"result_text": "<0.5"}, "missing_result"),
    ({"result_text": "NaN"}, "missing_result"),
    ({"result_text": "-inf"}, None),
    ({"result_text": "0", "qualifier": "<"}, None),
]

UNIT_CONVERSION_CASES = {
    ("ug/l", "UG/L", "µg/l", "μg/l", " ug/l\t"): (5 / 1e3, "mg/l"),
    ("ng/l",): (5 / 1e6, "mg/l"),
    ("pg/l",): (5 / 1e9, "mg/l"),
    ("g/l",): (5000, "mg/l"),
    ("ppm", "mg/l\xa0"): (5, "mg/l"),
    ("FTU", "ftu", "ntu"): (5, "NTU"),
    ("µS/cm", "US/CM", "Us/cm", "us/cm"): (5, "uS/cm"),
    ("us/cm field",): (5, "uS/cm field"),
    ("mS/cm",): (5000, "uS/cm"),
    ("no/ml",): (500, "no/100ml"),
    ("no/ul", "no/µl"): (500_000, "no/100ml"),
    ("no/10ul",): (50_000, "no/100ml"),
    ("g/kg", "PSU", "‰"): (5, "ppt"),
    ("µg",): (5, "ug"),
    (None, "n/a", ""): (5, None),
    **{(unit,): (5, unit) for unit in ("MG/L", "Ntu", "US/cm", "NO/ML", "mg/kg")},
}


def test_default_rule_lists_are_complete():
    rules = DEFAULT_RULES
    assert len(set(rules.missing_tokens)) == 19
    assert len(set(rules.water_types)) == 29
    assert len({*rules.non_water_fragments, *rules.non_water_word_endings}) == 51
    assert len(set(rules.panel_tests)) == 59
    assert len(set(rules.non_quantitative_units)) == 10
    assert len(set(rules.administrative_fragments)) == 28


def test_drop_reason_uses_first_matching_rule(spark):
    raw_df = make_raw_measurements(
        spark, *(overrides for overrides, _ in DROP_REASON_CASES)
    )

    assert values(assess_rows(raw_df), "reason") == [
        reason for _, reason in DROP_REASON_CASES
    ]
    valid_ids = [
        index for index, (_, reason) in enumerate(DROP_REASON_CASES) if reason is None
    ]
    assert (
        values(clean_rows(raw_df), "record_id")
        == values(clean_table(raw_df), "record_id")
        == valid_ids
    )


@pytest.mark.parametrize("clean", [clean_rows, clean_table])
def test_units_are_converted(spark, clean):
    cases = {
        unit: expected
        for units, expected in UNIT_CONVERSION_CASES.items()
        for unit in units
    }
    cleaned_df = clean(
        make_raw_measurements(spark, *({"unit_label": unit} for unit in cases))
    )

    assert dict(zip(cases, values(cleaned_df, "result", "unit"), strict=True)) == cases


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text("uµμUnmgGsS/lcCM \t", max_size=6), min_size=30, max_size=60))
def test_standardise_units_is_idempotent(spark, units):
    units = [*units, *(unit for group in UNIT_CONVERSION_CASES for unit in group)]
    rows = (
        {"record_id": index, "test": "Conductivity at 20C", "result": 3.0, "unit": unit}
        for index, unit in enumerate(units)
    )
    schema = "record_id INT, test STRING, result DOUBLE, unit STRING"
    standardised_df = standardise_units(make_dataframe(spark, schema, rows))

    columns = ("test", "result", "unit")
    assert values(standardise_units(standardised_df), *columns) == values(
        standardised_df, *columns
    )


def test_outliers_are_flagged_after_unit_conversion_with_inclusive_bounds(spark):
    cases = [("pH", "phunits", text) for text in ("0.99", "1", "14", "14.01", "inf")]
    cases += [("Conductivity at 20C", "mS/cm", "81"), ("Chloride", "mg/l", "inf")]
    columns = ("test_definition", "unit_label", "result_text")
    raw_df = make_raw_measurements(
        spark, *(dict(zip(columns, case, strict=True)) for case in cases)
    )

    assert values(clean_rows(raw_df), "outlier_flag") == [
        True,
        False,
        False,
        True,
        True,
        True,
        False,
    ]


def test_existing_outlier_flag_is_preserved(spark):
    rows = (
        {"record_id": index, "test": "pH", "result": 7.0, "outlier_flag": flag}
        for index, flag in enumerate([True, False, None])
    )
    flagged_df = make_dataframe(
        spark, "record_id INT, test STRING, result DOUBLE, outlier_flag BOOLEAN", rows
    )

    assert values(flag_outliers(flagged_df), "outlier_flag") == [True, False, False]


def test_deduplication_keeps_first_valid_row_in_source_order(spark):
    raw_df = make_raw_measurements(
        spark,
        {"file_year": 2021, "result_text": "1"},
        {"result_text": "lost"},
        {
            "result_text": "7",
            "unit_label": "%",
            "sample_time": "2020-06-15 10:00+01:00",
        },
        {"result_text": "3"},
        {"site_label": "SITE A ", "result_text": "4"},
        {"site_label": None, "sample_time": None, "file_year": 2021},
        {"site_label": "NULL", "sample_time": "unknown", "file_year": 2019},
    )
    deduplicated_df = build_deduplicated_rows(raw_df.repartition(3), ALL_TESTS_OPTIONS)

    assert values(deduplicated_df, "record_id", "result", "source_year") == [
        (2, 7, 2020),
        (4, 4, 2020),
        (6, 5, 2019),
    ]
    assert deduplicate(deduplicated_df).count() == 3


def test_filters_tests_by_raw_name_and_row_count(spark, any_size):
    test_names = [
        "X",
        "X",
        "X",
        "Zinc",
        "Zinc",
        "Conductivity at 20C",
        *["Conductivity at 20 C"] * 2,
    ]
    test_names += ["NA"] * 3
    overrides = [
        {"test_definition": name, "site_label": str(i)}
        for i, name in enumerate(test_names)
    ]
    overrides[0]["material_label"] = overrides[1]["material_label"] = "SOIL"
    raw_df = make_raw_measurements(spark, *overrides)

    def get_retained_ids(**options):
        return values(
            build_deduplicated_rows(raw_df, BuildOptions(**options)), "record_id"
        )

    assert get_retained_ids(min_test_count=3) == [2]
    assert get_retained_ids(min_test_count=-1) == list(range(2, 11))
    assert get_retained_ids(mode=" Electrochemistry ") == [3, 4, 6, 7]


def test_custom_rules(spark):
    rules = replace(
        DEFAULT_RULES,
        missing_tokens=(*DEFAULT_RULES.missing_tokens, "-999"),
        water_types=("CANAL WATER", "RAIN", "FISH POND"),
        unit_rules=(UnitRule(("kg/m3",), "mg/l", multiplier=1000),),
        plausible_ranges={"Chloride": (0, 1000)},
    )
    raw_df = make_raw_measurements(
        spark,
        {"material_label": "RAIN", "unit_label": "KG/M3"},
        {"material_label": "FISH POND"},
        {"result_text": "-999"},
        {"unit_label": "ug/l"},
    )

    cleaned_rows = values(
        clean_rows(raw_df, rules=rules), "record_id", "result", "unit", "outlier_flag"
    )
    assert cleaned_rows == [(0, 5000, "mg/l", True), (3, 5, "ug/l", False)]


def test_unknown_mode_raises_value_error():
    with pytest.raises(ValueError, match="Unknown mode"):
        BuildOptions(mode="other")


def test_plan_prunes_columns_pushes_down_filters_and_shuffles_once(spark, data_dir):
    raw_df = spark.read.parquet(f"{data_dir}/measurements.parquet")
    plan = plan_of(final_rows(raw_df).select(*DATASET_COLUMNS))

    assert plan.count("Exchange hashpartitioning") == 1
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "row_number(), 1, Partial" in before_shuffle
    assert "PushedFilters: [IsNotNull(material_label), In(material_label" in plan
    assert "interpretation" not in plan
    assert "Python" not in plan


def test_label_rules_run_on_distinct_pairs_only(spark, data_dir):
    pair_counts_df = count_quantities(
        spark.read.parquet(f"{data_dir}/measurements.parquet")
    )
    plan = plan_of(
        drop_non_quantitative(
            with_labels(pair_counts_df, ["test_definition", "unit_label"])
        )
    )

    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "RLIKE" in after_shuffle and "RLIKE" not in before_shuffle


def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, tmp_path):
    parquet_df = spark.read.parquet(f"{data_dir}/measurements.parquet")
    archive_dir = write_archive(
        tmp_path, {"2020.csv": [GRID_HEADER + ",lab_batch", line()]}
    )
    csv_df = scan_archive(spark, archive_dir).raw

    assert (
        get_max_codegen_method_size(clean_rows(parquet_df).select(*CLEAN_COLUMNS))
        < 8000
    )
    assert (
        get_max_codegen_method_size(final_rows(parquet_df).select(*DATASET_COLUMNS))
        < 8000
    )
    assert (
        get_max_codegen_method_size(
            final_rows(csv_df).select(*DATASET_COLUMNS, "extra")
        )
        < 8000
    )
