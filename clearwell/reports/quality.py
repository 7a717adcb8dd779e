"""The tables of the quality-assurance report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import constant
from clearwell.functions.numbers import percent
from clearwell.operators.filters import is_result_missing
from clearwell.reports.overview import count_flagged, count_rows
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.schema import RESULT_KEY, SOURCE_ORDER

# Number of top values to report for each column.
TOP_SIZES = {"sample_type": 15, "test": 20, "unit": 25}

# The dataset needs review when the percentage of flagged rows reaches this threshold.
OUTLIER_PERCENT_LIMIT = 5


def build_overview(totals: DataFrame) -> DataFrame:
    """Summarise the dataset's row count, distinct counts, date range and coordinate coverage."""
    return totals.select(
        "row_count",
        "site_count",
        "test_count",
        "type_count",
        "unit_count",
        F.col("first_time").cast("date").alias("first_date"),
        F.col("last_time").cast("date").alias("last_date"),
        "first_year",
        "last_year",
        "with_coordinates",
        percent(F.col("with_coordinates"), F.col("row_count"), 1).alias(
            "pct_with_coordinates"
        ),
    )


def run_checks(df: DataFrame) -> DataFrame:
    """Count duplicate keys, missing results, missing dates and outliers, and give each a status."""
    key_counts = df.groupBy(*RESULT_KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(is_result_missing()).alias("without_result"),
        count_flagged(df).alias("flagged"),
    )
    totals = key_counts.selectExpr(
        "sum(rows) AS total",
        "sum(rows - 1) AS duplicate_keys",
        "sum(without_result) AS missing_results",
        "sum(rows) FILTER (WHERE sampled_at IS NULL) AS missing_dates",
        "sum(flagged) AS flagged_outliers",
    )
    below_threshold = (
        f"row_count = 0 OR 100 * row_count < {OUTLIER_PERCENT_LIMIT} * total"
    )
    status = F.when(
        F.col("check_name") == "flagged_outliers",
        F.expr(f"if({below_threshold}, 'OK', 'CHECK')"),
    ).otherwise(F.expr("if(row_count = 0, 'PASS', 'WARNING')"))
    percentage = F.coalesce(percent(F.col("row_count"), F.col("total"), 2), F.lit(0.0))
    checks = totals.fillna(0).unpivot("total", None, "check_name", "row_count")
    return checks.select(
        "check_name", "row_count", percentage.alias("pct"), status.alias("status")
    )


def count_conversions(
    df: DataFrame, rules: Rules = DEFAULT_RULES, weight: str | None = None
) -> DataFrame:
    """Count rows converted by each reported rule, even unused ones. Requires ``unit_rule``."""
    reported_rules = {
        index: rule for index, rule in enumerate(rules.unit_rules) if rule.reported
    }
    count_exprs = (
        f"zeroifnull(sum(if(unit_rule = {i}, {weight or 1}, 0)))"
        for i in reported_rules
    )
    counts = F.array(*map(F.expr, count_exprs))
    columns = {
        "from_unit": constant(
            [", ".join(rule.sources) for rule in reported_rules.values()]
        ),
        "to_unit": constant([rule.target for rule in reported_rules.values()]),
        "factor": constant(
            [rule.multiplier / rule.divisor for rule in reported_rules.values()]
        ),
        "row_count": counts,
    }
    arrays_df = df.agg(*(values.alias(name) for name, values in columns.items()))
    return arrays_df.select(F.inline(F.arrays_zip(*columns)))


def top_values(
    df: DataFrame, column: str, limit: int | None = None, weight: str | None = None
) -> DataFrame:
    """Return the most frequent ``column`` values with their share of rows. Ties sort by value."""
    limit = TOP_SIZES[column] if limit is None else limit
    # The rollup's grand total sorts first, so a single top-k also returns the denominator.
    counts = (
        df.groupBy(column)
        .agg(count_rows(weight).alias("count"))
        .rollup(column)
        .agg(F.sum("count").alias("row_count"), F.grouping(column).alias("is_total"))
        .filter(f"is_total = 1 OR {column} IS NOT NULL")
    )
    sort_key = F.expr(f"struct(-is_total, -row_count, {column})")
    entries = F.sort_array(F.collect_list(F.struct(sort_key, column, "row_count")))
    percentage = percent(F.col("entry.row_count"), F.expr("entries[0].row_count"), 1)
    return (
        counts.orderBy(sort_key)
        .limit(limit + 1)
        .agg(entries.alias("entries"))
        .selectExpr("entries", "posexplode(entries) AS (position, entry)")
        .filter("position > 0")
        .select(
            f"entry.{column}", "position", "entry.row_count", percentage.alias("pct")
        )
    )


def find_inconsistent_units(df: DataFrame) -> DataFrame:
    """Find tests with multiple units, listed in first-seen order. Requires ``SOURCE_ORDER``."""
    ordered_units = F.sort_array(F.collect_list(F.struct("first_seen", "unit")))
    return (
        df.dropna(subset=["test", "unit"])
        .groupBy("test", "unit")
        .agg(F.min(F.struct(*SOURCE_ORDER)).alias("first_seen"))
        .groupBy("test")
        .agg(
            F.array_join(ordered_units["unit"], ", ").alias("units"),
            F.count("*").alias("unit_count"),
        )
        .filter("unit_count > 1")
    )
