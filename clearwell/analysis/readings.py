"""Select readings: the subset of final rows that are valid and comparable for analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.literals import is_in
from clearwell.functions.numbers import is_finite
from clearwell.operators.columns import nullify_missing_tokens
from clearwell.operators.units import raw_spellings
from clearwell.plans.dataset import build_deduplicated_rows
from clearwell.rules import DEFAULT_RULES, LINEAR_SCALE_TESTS, Rules
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored
from clearwell.schema import METADATA_FIELDS
from clearwell.sources.tables import read_measurements

READING_COLUMNS = (
    "record_id",
    "site_code",
    "site",
    "sample_type",
    "sampled_at",
    "test",
    "result",
    "unit",
    "qualifier",
    "source_year",
    "easting",
    "northing",
)


def select_readings(
    final_df: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the finite, non-outlier results reported in each test's most common unit.

    Rows with a null site, timestamp, test or unit are dropped. Only the required columns are
    materialised, so the result is cheap to reuse.
    """
    required_columns = list(dict.fromkeys([*columns, "test", "unit"]))
    valid_df = final_df.filter(
        ~F.col("outlier_flag") & is_finite(F.col("result"))
    ).dropna(subset=["site", "sampled_at", "test", "unit"])
    metadata_columns = [name for name in required_columns if name in METADATA_FIELDS]
    cleaned_df = stored(
        nullify_missing_tokens(
            valid_df.select(*required_columns), metadata_columns, rules
        )
    )
    most_common_units_df = (
        cleaned_df.groupBy("test", "unit")
        .count()
        .groupBy("test")
        .agg(F.expr("min_by(unit, (-count, unit))").alias("unit"))
    )
    return (
        Lookup(most_common_units_df, ["test", "unit"])
        .join(cleaned_df, "left_semi")
        .select(*columns)
    )


def load_readings(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    tests: Sequence[str] | None = None,
) -> DataFrame:
    """Load the given columns of the readings in ``data_dir``, optionally filtered to ``tests``."""
    raw_df = read_measurements(spark, data_dir)
    return select_readings(
        (
            build_deduplicated_rows(raw_df)
            if tests is None
            else select_final_rows_for_tests(raw_df, tests)
        ),
        columns,
    )


def select_final_rows_for_tests(raw_df: DataFrame, tests: Sequence[str]) -> DataFrame:
    """Return the final rows for ``tests``, pushing the test filter down to the scan."""
    candidates_df = raw_df.filter(is_in("test_definition", raw_spellings(tests)))
    return build_deduplicated_rows(candidates_df).filter(is_in("test", tests))


def analysis_value() -> Column:
    """Return the result for linear-scale tests, otherwise its log10 (null if not positive)."""
    return F.when(is_in("test", LINEAR_SCALE_TESTS), F.col("result")).otherwise(
        F.log10("result")
    )


def is_measured() -> Column:
    """Return whether the result is uncensored, meaning it has no ``<`` or ``>`` qualifier."""
    return F.expr("(qualifier IN ('<', '>')) IS NOT TRUE")
