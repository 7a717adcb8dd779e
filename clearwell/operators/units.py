"""Standardise test names, unit labels and measurement scales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import constant, look_up
from clearwell.functions.text import (
    ascii_lower,
    fold_case,
    replace_substrings,
    strip_space,
)
from clearwell.rules import DEFAULT_RULES, Rules


def standardise_units(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Standardise test and unit labels, and convert results to the standard units."""
    return rescale_results(standardise_labels(df, rules))


def standardise_labels(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalise the spelling of ``test`` and ``unit``, then apply at most one unit rule.

    Adds the rule's index as ``unit_rule``, and its conversion factors for :func:`rescale_results`.
    """
    normalised_df = df.withColumns(
        {
            "test": replace_substrings(F.col("test"), rules.test_spellings),
            "unit": replace_substrings(
                strip_space(F.col("unit")), rules.unit_spellings
            ),
        }
    )

    def get_rule_attribute(attribute: str, default: Column) -> Column:
        values = constant([getattr(rule, attribute) for rule in rules.unit_rules])
        return F.coalesce(F.get(values, "unit_rule"), default)

    return normalised_df.withColumn(
        "unit_rule", _matching_rule_index(F.col("unit"), rules)
    ).withColumns(
        {
            "unit": get_rule_attribute("target", F.col("unit")),
            "multiplier": get_rule_attribute("multiplier", F.lit(1.0)),
            "divisor": get_rule_attribute("divisor", F.lit(1.0)),
        }
    )


def rescale_results(df: DataFrame) -> DataFrame:
    """Convert ``result`` to the unit chosen by :func:`standardise_labels`."""
    converted_df = df.withColumn("result", F.expr("result * multiplier / divisor"))
    return converted_df.drop("multiplier", "divisor")


def raw_spellings(tests: Iterable[str], rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return a superset of the raw test names that standardise to one of ``tests``."""

    def expand_variants(text: str, old: str, new: str) -> set[str]:
        head, found, tail = text.partition(new)
        if not found:
            return {text}
        replaced = {head + old + rest for rest in expand_variants(tail, old, new)}
        return replaced | {
            head + new[0] + rest for rest in expand_variants(new[1:] + tail, old, new)
        }

    names = set(tests)
    for old, new in reversed(rules.test_spellings):
        names = {
            variant for name in names for variant in expand_variants(name, old, new)
        }
    return sorted(names)


def _matching_rule_index(unit: Column, rules: Rules) -> Column:
    case_sensitive, case_insensitive = {}, {}
    for index, rule in enumerate(rules.unit_rules):
        for source in rule.sources:
            if rule.any_case:
                case_insensitive.setdefault(fold_case(source), index)
            else:
                case_sensitive.setdefault(source, index)
    return F.coalesce(
        look_up(case_sensitive, unit), look_up(case_insensitive, ascii_lower(unit))
    ).cast("int")
