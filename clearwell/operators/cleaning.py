"""Apply the row-level cleaning steps in order.

Raw columns pass through unchanged, so later steps can use codes and qualifiers. Spark prunes any
columns that the final query does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwell.operators import filters, units
from clearwell.operators.columns import (
    parse_numbers,
    parse_times,
    with_labels,
    with_short_names,
)
from clearwell.operators.outliers import flag_outliers
from clearwell.operators.selection import ALL_TESTS, Selection
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.lookup import Lookup
from clearwell.schema import SAMPLE_KEY

QUANTITY_KEY = ("test_definition", "unit_label")
_STATION_FIELDS = ("site_label", "material_label")


def clean_rows(
    raw: DataFrame, tests: Selection = ALL_TESTS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter, parse, convert and flag ``raw`` (batch or streaming) without deduplicating."""
    selected_df = tests.keep(with_short_names(raw, QUANTITY_KEY))
    return _clean_values(_clean_quantities(selected_df, rules), rules)


def clean_table(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, quantities: DataFrame | None = None
) -> DataFrame:
    """Return the same rows as :func:`clean_rows`, optimised for large batch tables.

    Most rules depend only on the test name and unit, which have low cardinality. A first pass over
    those two columns applies the rules once per distinct pair. Pass ``quantities`` from
    :func:`filter_valid_quantities` to reuse an earlier pass or to drop rare tests.
    """
    if quantities is None:
        quantities = filter_valid_quantities(count_quantities(raw), rules)
    return _clean_values(
        Lookup(quantities, QUANTITY_KEY, nulls_equal=True).join(raw), rules
    )


def filter_valid_quantities(
    counts_df: DataFrame, rules: Rules, min_test_count: int = 0
) -> DataFrame:
    """Return the pairs from :func:`count_quantities` that pass the rules, with cleaned labels."""
    pairs_df = with_labels(counts_df, QUANTITY_KEY, rules)
    if min_test_count > 0:
        # Window partitions stay small: even a frequent test has only one row per unit here.
        totals_df = pairs_df.withColumn(
            "rows", F.sum("rows").over(Window.partitionBy("test"))
        )
        pairs_df = totals_df.filter(f"test IS NOT NULL AND rows >= {min_test_count}")
    return _clean_quantities(pairs_df.drop("rows"), rules)


def count_quantities(raw: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return the row count, or sum of ``weight_col``, as ``rows`` per raw test name and unit."""
    counts_df = raw.groupBy(*QUANTITY_KEY).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("rows")
    )
    # Make the keys depend on the count to block predicate pushdown, so that later filters are not
    # evaluated on every raw row.
    return counts_df.withColumns(
        {name: F.expr(f"if(rows > 0, {name}, NULL)") for name in QUANTITY_KEY}
    )


def extract_sample_keys(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the cleaned sample key of every raw row, reading only three columns."""
    return parse_times(with_labels(raw, _STATION_FIELDS, rules), rules).select(
        *SAMPLE_KEY
    )


def assess_rows(
    raw: DataFrame, tests: Selection = ALL_TESTS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean like :func:`clean_rows`, but keep every row and record the first rule that rejects it.

    ``reason`` is null for exactly the rows that :func:`clean_rows` keeps.
    """
    rejection_conditions = {
        "placeholder_coordinates": filters.is_placeholder(rules),
        "non_water_type": filters.is_non_water(rules),
        "unlisted_type": ~filters.is_listed_type(rules),
        "non_quantitative_unit": filters.is_non_quantitative(rules),
        "administrative_test": filters.is_administrative(rules),
        "rare_test": ~F.col("is_selected"),
        "missing_result": filters.is_result_missing(),
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in rejection_conditions.items())
    )
    df = tests.mark(parse_numbers(with_labels(raw, rules=rules), rules))
    df = parse_times(df.withColumn("reason", reason).drop("is_selected"), rules)
    return flag_outliers(units.standardise_units(df, rules), rules)


def _clean_quantities(df: DataFrame, rules: Rules) -> DataFrame:
    """Apply the cleaning steps that depend only on the test name and unit."""
    quantitative_df = filters.drop_non_quantitative(
        with_labels(df, QUANTITY_KEY, rules), rules
    )
    return units.standardise_labels(quantitative_df, rules)


def _clean_values(df: DataFrame, rules: Rules) -> DataFrame:
    """Apply the remaining steps, filtering on the raw sample type to allow predicate pushdown."""
    df = with_labels(
        filters.keep_water(with_short_names(df, _STATION_FIELDS), rules),
        _STATION_FIELDS,
        rules,
    )
    df = filters.drop_placeholders(parse_numbers(df, rules), rules)
    df = units.rescale_results(filters.drop_missing_results(df))
    return flag_outliers(parse_times(df, rules), rules)
