"""Row-level filters and their predicates. The predicates never evaluate to null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import is_in
from clearwell.functions.text import contains_any, equals_any, fold_case
from clearwell.rules import DEFAULT_RULES, Rules


def is_placeholder(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the grid coordinates are a placeholder for an unregistered site."""
    easting_matches = is_in("easting", [rules.placeholder_easting])
    return F.coalesce(
        easting_matches & is_in("northing", rules.placeholder_northings), F.lit(False)
    )


def is_non_water(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the sample is a non-water material such as sediment, tissue, gas or waste."""
    matches_denylist = contains_any(
        F.col("sample_type"), rules.non_water_fragments, rules.non_water_word_endings
    )
    return ~is_in("sample_type", _unambiguous_water_types(rules)) & matches_denylist


def is_listed_type(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the sample type is in the water type allowlist."""
    return F.isnotnull("sample_type") & is_in("sample_type", rules.water_types)


def is_non_quantitative(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the unit denotes a code or remark rather than a quantity."""
    return equals_any(F.col("unit"), rules.non_quantitative_units)


def is_administrative(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the test is an observation or administrative entry."""
    return contains_any(F.col("test"), rules.administrative_fragments)


def is_result_missing() -> Column:
    """Check whether the result is null or NaN. Zero, negative and infinite values are valid."""
    return F.isnull(F.nanvl("result", F.lit(None)))


def drop_placeholders(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop rows with placeholder coordinates. Rows with null coordinates are kept."""
    return df.filter(~is_placeholder(rules))


def drop_non_water(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop rows with a non-water sample type. Rows with a null type are kept."""
    return df.filter(~is_non_water(rules))


def keep_listed_types(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows whose sample type exactly matches an allowlisted water type."""
    return df.filter(is_listed_type(rules))


def keep_water(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply both the sample type allowlist and the non-water denylist."""
    allowed_df = keep_listed_types(df, rules)
    needs_denylist_check = len(_unambiguous_water_types(rules)) < len(rules.water_types)
    return drop_non_water(allowed_df, rules) if needs_denylist_check else allowed_df


def drop_non_quantitative(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop codes, observations and administrative entries, identified by unit or test name."""
    return df.filter(~is_non_quantitative(rules)).filter(~is_administrative(rules))


def drop_missing_results(df: DataFrame) -> DataFrame:
    """Drop rows whose result is missing or could not be parsed."""
    return df.filter(~is_result_missing())


def _unambiguous_water_types(rules: Rules) -> list[str]:
    """Return the allowlisted types with no denylisted text, which can skip the per-row search."""
    denylist = list(
        map(fold_case, (*rules.non_water_fragments, *rules.non_water_word_endings))
    )
    return [
        name
        for name in rules.water_types
        if not any(t in fold_case(name) for t in denylist)
    ]
