"""Profile the raw measurements to find data quality issues that the cleaning rules would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import is_in
from clearwell.functions.parsing import parse_number, parse_wall_clock
from clearwell.functions.text import ascii_lower, remove_space
from clearwell.operators.columns import null_if_missing
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.groups import Groups, apply_per_group
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored
from clearwell.scale.tasks import rebind_to_session, with_small_partitions
from clearwell.schema import GRID_FIELDS, RAW_FIELDS


def profile_fields(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute missing, distinct and unparsable counts and max length per field and file year."""
    # Evaluate each distinct value once and weight it by its row count.
    value_counts = (
        raw_df.unpivot("file_year", list(RAW_FIELDS), "column_name", "value")
        .groupBy("file_year", "column_name", "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("value", null_if_missing("value", rules))
    )
    value = F.col("value")
    is_unparsable = F.when(
        is_in("column_name", ["result_text", *GRID_FIELDS]),
        parse_number(value).isNull(),
    ).when(is_in("column_name", ["sample_time"]), parse_wall_clock(value).isNull())
    profile_df = (
        value_counts.withColumn("unreadable", value.isNotNull() & is_unparsable)
        .groupBy("file_year", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(if(value IS NULL, rows, 0))").alias("missing_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            F.expr("sum(if(unreadable, rows, 0))").alias("unparsable_count"),
        )
    )
    # Addresses are nearly all distinct but compress so well that a default-size task gets millions.
    return rebind_to_session(
        stored(with_small_partitions(profile_df)), raw_df.sparkSession
    )


def find_spelling_variants(counts: DataFrame) -> DataFrame:
    """Find test names that differ only in whitespace or case, with their most frequent spelling.

    The frequency and panel filters treat these variants as different tests.
    """

    def add_group_stats(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.attach(
            df,
            usual_test=F.expr("min_by(test, (-raw_count, test))"),
            group_count=F.sum("raw_count"),
        )

    normalised_df = stored(
        counts.withColumn("folded", ascii_lower(remove_space(F.col("test"))))
    )
    variants = apply_per_group(normalised_df, ["folded"], add_group_stats).filter(
        "group_count > raw_count"
    )
    return variants.select("test", "raw_count", "usual_test", "group_count")


def compare_with_registers(
    raw_df: DataFrame, sites: DataFrame, tests: DataFrame
) -> DataFrame:
    """Find codes that are missing or named differently in the site register or test dictionary."""
    return _find_mismatches(
        raw_df, sites, "site", "site_label", "site_label_differs"
    ).unionByName(
        _find_mismatches(raw_df, tests, "test", "test_definition", "test_name_differs")
    )


def _find_mismatches(
    raw_df: DataFrame,
    reference_df: DataFrame,
    entity: str,
    name_column: str,
    mismatch_issue: str,
) -> DataFrame:
    code_column = f"{entity}_code"
    unknown_issue = f"unknown_{entity}"
    usage_df = raw_df.groupBy(
        F.col(code_column).alias("code"), F.col(name_column).alias("name")
    ).agg(
        F.count("*").alias("rows"),
        F.min("file_year").alias("first"),
        F.max("file_year").alias("last"),
    )
    lookup_df = reference_df.selectExpr(
        f"{code_column} AS code", f"{name_column} AS listed_name", "true AS is_listed"
    )
    issue = F.when(F.isnull("is_listed"), unknown_issue).when(
        F.expr("name != listed_name"), mismatch_issue
    )
    return (
        Lookup(lookup_df, ["code"])
        .join(usage_df, "left", costly=True)
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
        .groupBy("issue", "code")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_file_year"),
            F.max("last").alias("last_file_year"),
        )
    )
