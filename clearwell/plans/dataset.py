"""Transform raw rows into the final dataset with a single shuffle of the measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from clearwell.functions.literals import is_in
from clearwell.operators.cleaning import (
    clean_rows,
    clean_table,
    count_quantities,
    extract_sample_keys,
    filter_valid_quantities,
)
from clearwell.operators.columns import with_calendar
from clearwell.operators.dedup import deduplicate
from clearwell.operators.geodesy import with_wgs84
from clearwell.operators.outliers import flag_outliers
from clearwell.operators.selection import (
    ALL_TESTS,
    FrequentTests,
    ListedTests,
    Selection,
    count_raw_tests,
)
from clearwell.plans.options import DEFAULT_OPTIONS, ELECTROCHEMISTRY, BuildOptions
from clearwell.schema import SOURCE_ORDER


def select_tests(raw: DataFrame, options: BuildOptions = DEFAULT_OPTIONS) -> Selection:
    """Return the test selection for ``options``. Only the rare-test filter scans ``raw``."""
    return select_tests_by_count(count_raw_tests(raw, options.rules), options)


def select_tests_by_count(counts_df: DataFrame, options: BuildOptions) -> Selection:
    """Return the test selection for ``options``, given the raw row count of each test."""
    if options.drops_rare_tests:
        return FrequentTests(counts_df, options.min_test_count)
    if options.mode == ELECTROCHEMISTRY:
        return ListedTests(options.rules.panel_tests)
    return ALL_TESTS


def clean_and_filter_rows(
    raw: DataFrame,
    options: BuildOptions = DEFAULT_OPTIONS,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Return the cleaned rows that pass every build filter, including duplicates.

    Pass ``counts_df`` to reuse a precomputed result of ``count_quantities``.
    """
    rules = options.rules
    if options.mode == ELECTROCHEMISTRY:
        # The panel is fixed, so it needs no counting pass and is pushed down to the scan.
        return clean_rows(raw, ListedTests(rules.panel_tests), rules)
    counts_df = count_quantities(raw) if counts_df is None else counts_df
    return clean_table(raw, rules, select_candidate_quantities(counts_df, options))


def select_candidate_quantities(
    counts_df: DataFrame, options: BuildOptions
) -> DataFrame:
    """Return the (test, unit) pairs that are eligible for the build, with cleaned labels."""
    if options.mode == ELECTROCHEMISTRY:
        panel_counts_df = counts_df.filter(
            is_in("test_definition", options.rules.panel_tests)
        )
        return filter_valid_quantities(panel_counts_df, options.rules)
    return filter_valid_quantities(counts_df, options.rules, options.min_test_count)


def build_deduplicated_rows(
    raw: DataFrame, options: BuildOptions = DEFAULT_OPTIONS, *, by_sample: bool = False
) -> DataFrame:
    """Return the first cleaned row for each result, keeping raw columns and grid coordinates.

    ``by_sample`` partitions by sample key, which greatly improves compression in the shuffle and
    in all downstream output. It costs an extra scan to detect hot keys. Tables too large for the
    session's shuffle partitions are always partitioned this way.
    """
    sample_keys_df = extract_sample_keys(raw, options.rules)
    return deduplicate_results(
        clean_and_filter_rows(raw, options),
        options,
        source=sample_keys_df,
        gather=by_sample,
    )


def final_rows(
    raw: DataFrame, options: BuildOptions = DEFAULT_OPTIONS, *, by_sample: bool = False
) -> DataFrame:
    """Return the clean dataset: :func:`build_deduplicated_rows` plus latitude and longitude."""
    return with_wgs84(build_deduplicated_rows(raw, options, by_sample=by_sample))


def deduplicate_results(
    cleaned_df: DataFrame,
    options: BuildOptions,
    order: Sequence[str | Column] = SOURCE_ORDER,
    *,
    source: DataFrame | None = None,
    row_count: int | None = None,
    gather: bool = False,
) -> DataFrame:
    """Keep the first row for each result key, and flag outliers if enabled in ``options``.

    ``source``, ``row_count`` and ``gather`` control partitioning, as in :func:`deduplicate`.
    """
    # Season, year and outlier flag are derived columns, so recompute them rather than shuffle them.
    df = cleaned_df.drop("outlier_flag")
    deduped_df = deduplicate(
        df, order=order, source=source, row_count=row_count, gather=gather
    )
    enriched_df = with_calendar(deduped_df)
    return (
        flag_outliers(enriched_df, options.rules)
        if options.flag_outliers
        else enriched_df
    )
