"""Tests for column expressions on dirty data. All malformed input is synthetic."""

import math
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clearwell.functions import clock, csv_text, numbers, parsing, text
from clearwell.functions.literals import constant, look_up, is_in
from clearwell.settings import configured
from clearwell.sources.tables import create_small_dataframe
from tests.support import values


def evaluate(spark, function, inputs, data_type="STRING"):
    df = create_small_dataframe(
        spark, list(enumerate(inputs)), f"record_id INT, x {data_type}"
    )
    return values(df.withColumn("y", function(F.col("x"))), "y")


def assert_function_outputs(spark, function, cases, data_type="STRING"):
    assert (
        dict(zip(cases, evaluate(spark, function, cases, data_type), strict=True))
        == cases
    )


def test_parse_number_follows_decimal_syntax(spark):
    valid = {
        "5": 5,
        "-1": -1,
        "+2": 2,
        "5.": 5,
        ".5": 0.5,
        "1E-3": 0.001,
        " \t7.5\r\n": 7.5,
    }
    infinite = {
        "inf": math.inf,
        "-INF": -math.inf,
        " +Infinity ": math.inf,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "NaN",
        "<0.5",
        "1d",
        "1f",
        "1,200",
        "1_000",
        "0x1p3",
        "７",
        "1e",
    ]
    invalid += ["1 .5", "\xa05", "\x015", "infinit", "5\n6"]
    assert_function_outputs(
        spark, parsing.parse_number, valid | infinite | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Pacific/Apia"])
def test_timestamps_preserve_wall_clock_time_in_any_session_time_zone(spark, zone):
    valid = {
        "2020-06-15": datetime(2020, 6, 15),
        " 2020-06-15 10:05\t": datetime(2020, 6, 15, 10, 5),
        "2020-06-15T10:05Z": datetime(2020, 6, 15, 10, 5),
        "2020-06-15T23:05:09-25:00": datetime(2020, 6, 15, 23, 5, 9),
        "2020-06-15T10:05:09.1234569999+01:00": datetime(2020, 6, 15, 10, 5, 9, 123456),
        "2020-03-29T01:30:00": datetime(2020, 3, 29, 1, 30),
        "2011-12-30T12:00:00": datetime(2011, 12, 30, 12),
    }
    invalid = [
        None,
        "2020",
        "2020-6-15",
        "15/06/2020 10:00",
        "2020-06-15Z",
        "2020-06-15T10",
    ]
    invalid += [
        "2021-02-29",
        "2020-06-15T24:00",
        "2020-06-15T10:00:60",
        "2020-06-15T10:00.5",
    ]
    invalid += [
        "2020-06-15  10:00",
        "2020-06-15T10:00:00.",
        "0000-01-01",
        "now",
        "epoch",
    ]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_outputs(
            spark, parsing.parse_wall_clock, valid | dict.fromkeys(invalid)
        )
        timestamps = [datetime(2020, 3, 29, 0, 30), datetime(2020, 3, 29, 1, 30, 0, 1)]
        start_micros, end_micros = evaluate(
            spark, clock.microseconds, timestamps, "TIMESTAMP_NTZ"
        )
    assert end_micros - start_micros == clock.HOUR + 1


def test_months_map_to_seasons(spark):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    cases = {
        datetime(2020, month, 1): season
        for month, season in enumerate(seasons, start=1)
    }
    assert_function_outputs(
        spark, clock.season_of, cases | {None: None}, "TIMESTAMP_NTZ"
    )


def test_strips_and_removes_unicode_whitespace(spark):
    padded = "\u3000\t mg  / l\xa0\u2028\n"
    assert_function_outputs(
        spark,
        text.strip_space,
        {padded: "mg  / l", " ": "", "a ": "a", "\u200b": "\u200b"},
    )
    assert_function_outputs(spark, text.remove_space, {padded: "mg/l", None: None})


def test_contains_any_matches_literally_and_ignores_only_ascii_case(spark):
    def contains_keyword(column):
        return text.contains_any(column, ["Colour (1/0)", "a.k"], ["WASTE"])

    matches = ["x COLOUR (1/0)", "A.K", "waste", "FOOD WASTE, WET"]
    non_matches = [
        None,
        "Colour 1/0",
        "axk",
        "a.\u212a",
        "WASTEWATER",
        "WASTE_1",
        "WASTEé",
    ]
    assert_function_outputs(
        spark,
        contains_keyword,
        dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False),
    )


def test_rounding_is_half_to_even_and_ignores_floating_point_error(spark):
    cases = {
        0.00005: 0.0,
        0.00015: 0.0002,
        0.00025000000001: 0.0002,
        math.inf: math.inf,
    }
    assert_function_outputs(
        spark, lambda x: numbers.stable_round(x, 4), cases, "DOUBLE"
    )
    assert_function_outputs(
        spark,
        lambda x: numbers.percent(F.lit(247), x, 1),
        {2000: 12.4, 0: None},
        "LONG",
    )


def test_floor_division_is_exact(spark):
    cases = {value: value // 7 for value in (-15, -14, -1, 0, 13, 2**62 + 5)}
    assert_function_outputs(spark, lambda x: numbers.floor_divide(x, 7), cases, "LONG")


def test_splits_and_counts_csv_fields(spark):
    cases = {
        'a,"b,c","say ""hi""",': ["a", "b,c", 'say "hi"', ""],
        '5" pipe,back\\,""': ['5" pipe', "back\\", ""],
        '"' + 'x"",' * 20_000 + '",y': ['x",' * 20_000, "y"],
    }
    assert_function_outputs(spark, csv_text.split_fields, cases)
    field_counts = {line.encode(): len(fields) for line, fields in cases.items()}
    assert evaluate(spark, csv_text.count_fields, field_counts, "BINARY") == list(
        field_counts.values()
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.text(), max_size=20), st.lists(st.floats(allow_nan=False), min_size=1)
)
def test_literals_round_trip(spark, strings, floats):
    strings = [*strings, "it's", "back\\slash", "${env:HOME}", "\\u0041", "%_"]
    assert tuple(
        spark.range(1).select(constant(strings), constant(floats)).first()
    ) == (
        strings,
        floats,
    )


def test_empty_rule_lists_match_nothing(spark):
    assert_function_outputs(spark, lambda x: is_in("x", []), {"a": False})
    assert_function_outputs(spark, lambda x: look_up({}, x).cast("int"), {"a": None})
    assert_function_outputs(
        spark, lambda x: text.contains_any(x, []) | text.equals_any(x, []), {"": False}
    )
