"""Streaming job definitions. Each takes a feed and an output directory and returns an unstarted job.

The output tables are independent of arrival order, micro-batch boundaries and restarts, and late
data is never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.clock import month_start
from clearwell.functions.numbers import is_finite
from clearwell.operators.cleaning import clean_rows
from clearwell.operators.geodesy import convert_grid_to_wgs84
from clearwell.operators.outliers import crossed_bound
from clearwell.operators.selection import ListedTests
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.lookup import Lookup
from clearwell.schema import (
    CLEAN_COLUMNS,
    DATASET_COLUMNS,
    RESULT_KEY,
    SERIES_KEY,
    SOURCE_ORDER,
)
from clearwell.streaming.runner import StreamJob, create_append_job, create_upsert_job


def append_clean_rows(
    feed: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Append cleaned measurements with WGS84 coordinates, keeping duplicates and rare tests."""
    cleaned_df = convert_grid_to_wgs84(clean_rows(feed, rules=rules))
    return create_append_job(
        cleaned_df.select("record_id", "file_year", *DATASET_COLUMNS), output_dir
    )


def raise_alerts(
    feed: DataFrame, output_dir: str, sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Append one alert per outlier, enriched with its site's area name."""
    outliers_df = clean_rows(feed, rules=rules).filter("outlier_flag")
    area_lookup = Lookup(sites.select("site_code", "area_name"), ["site_code"])
    alerts_df = area_lookup.join(
        outliers_df.withColumn("crossed_bound", crossed_bound(rules)), "left"
    )
    direction_expr = "if(result < crossed_bound, 'low', 'high') AS direction"
    output_columns = ["record_id", "site", "area_name", "sampled_at", "test", "result"]
    return create_append_job(
        alerts_df.selectExpr(*output_columns, direction_expr, "crossed_bound"),
        output_dir,
    )


def maintain_panel(
    late_feed: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Maintain an electrochemistry dataset, deduplicated to the earliest message per result."""
    cleaned_df = clean_rows(late_feed, ListedTests(rules.panel_tests), rules)
    arrival_columns = ["late_id", "received_at"]
    messages_df = cleaned_df.select(*CLEAN_COLUMNS, *arrival_columns)
    earliest_df = convert_grid_to_wgs84(
        _min_row_per_key(messages_df, RESULT_KEY, F.struct("received_at", "late_id"))
    )
    return create_upsert_job(
        earliest_df.select(*DATASET_COLUMNS, *arrival_columns), output_dir, RESULT_KEY
    )


def maintain_latest(
    feed: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Maintain the most recently sampled result for each series."""
    output_columns = [
        *SERIES_KEY,
        "sampled_at",
        "result",
        "unit",
        "outlier_flag",
        "record_id",
    ]
    valid_df = clean_rows(feed, rules=rules).dropna(
        subset=["site", "sampled_at", "test"]
    )
    newest_first = F.struct(
        F.expr("TIMESTAMP_NTZ '1970-01-01' - sampled_at"), *SOURCE_ORDER
    )
    latest_df = _min_row_per_key(
        valid_df.select(*output_columns, "file_year"), SERIES_KEY, newest_first
    )
    return create_upsert_job(latest_df.select(*output_columns), output_dir, SERIES_KEY)


def maintain_monthly(
    late_feed: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Maintain statistics per sampling month, test and unit over deduplicated messages."""
    keys = ["month_start", "test", "unit"]
    finite_result = F.when(is_finite(F.col("result")), F.col("result"))
    stats_df = (
        clean_rows(late_feed, rules=rules)
        .withColumns(
            {"month_start": month_start(F.col("sampled_at")), "value": finite_result}
        )
        .select("late_id", *keys, "value", "outlier_flag")
        .dropna(subset=keys)
        .dropDuplicates(["late_id"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("outlier_flag").alias("flagged_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean"),
        )
    )
    return create_upsert_job(stats_df, output_dir, keys)


def _min_row_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the first row per key by ``order``, keeping only that row as aggregation state."""
    value_columns = [name for name in df.columns if name not in keys]
    min_rows_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), order).alias("winner")
    )
    return min_rows_df.select(*keys, "winner.*")
