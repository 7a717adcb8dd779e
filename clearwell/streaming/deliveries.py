"""Sessionize late-arriving messages into per-site deliveries, separated by an inactivity gap.

Spark's session windows require a watermark, which would drop late messages and delay the last
delivery, and they process all of a site's messages in one task. Instead, each micro-batch is
pre-aggregated into short spans, which are merged with stored deliveries within the gap.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.clock import MINUTE, microseconds
from clearwell.functions.numbers import floor_divide
from clearwell.operators.cleaning import assess_rows
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.hot_keys import join_nulls_equal
from clearwell.scale.scratch import stored
from clearwell.sinks.keyed_table import KeyedTable
from clearwell.streaming.runner import StreamJob, create_upsert_job

_KEY_COLUMNS = ["site_code", "started_at"]
_COUNT_COLUMNS = ["row_count", "clean_count", "flagged_count"]


def maintain_deliveries(
    late_feed: DataFrame,
    output_dir: str,
    gap_minutes: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain each site's deliveries with their total, clean and flagged message counts."""
    messages = assess_rows(late_feed, rules=rules).selectExpr(
        "late_id",
        "site_code",
        "received_at AS started_at",
        "received_at AS ended_at",
        "1 AS row_count",
        "int(reason IS NULL) AS clean_count",
        "int(reason IS NULL AND outlier_flag) AS flagged_count",
    )
    merge_fn = partial(_merge_messages, gap=gap_minutes * MINUTE)
    return create_upsert_job(
        messages.dropDuplicates(["late_id"]), output_dir, _KEY_COLUMNS, merge_fn
    )


def _merge_messages(
    table: KeyedTable, version: int, messages: DataFrame, gap: int
) -> None:
    # Messages in the same gap-sized time bucket always belong to one delivery. Pre-aggregating them
    # bounds the number of spans per site and day, regardless of message volume.
    time_bucket = floor_divide(microseconds(F.col("started_at")), gap).alias("slot")
    spans_df = stored(
        messages.groupBy("site_code", time_bucket)
        .agg(*_delivery_aggregations())
        .drop("slot")
    )
    combined_df = spans_df.withColumn("is_new", F.lit(True))
    if table.latest_version() is not None:
        existing_df = _filter_deliveries_in_range(table.read(), spans_df, gap)
        combined_df = combined_df.unionByName(
            existing_df.withColumn("is_new", F.lit(False))
        )

    site_window = Window.partitionBy("site_code").orderBy("started_at", "is_new")
    prev_max_end = F.max("ended_at").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        microseconds(F.col("started_at")) - microseconds(prev_max_end) <= gap
    )
    deliveries_df = (
        combined_df.withColumn("opens", ~is_within_gap.eqNullSafe(True))
        .withColumn("delivery", F.count_if("opens").over(site_window))
        .groupBy("site_code", "delivery")
        .agg(
            *_delivery_aggregations(),
            F.bool_or("is_new").alias("is_changed"),
            F.expr("collect_list(if(opens OR is_new, NULL, started_at))").alias(
                "absorbed"
            ),
        )
        .filter("is_changed")
    )
    # Upsert each delivery by its start time, and delete the stored deliveries merged into it.
    changes_df = deliveries_df.selectExpr(
        "site_code",
        "posexplode(array_prepend(absorbed, started_at)) AS (place, started_at)",
        "ended_at",
        *_COUNT_COLUMNS,
    ).withColumn("ended_at", F.expr("if(place = 0, ended_at, NULL)"))
    table.merge(version, changes_df.drop("place"), delete=F.isnull("ended_at"))


def _delivery_aggregations() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    ]


def _filter_deliveries_in_range(
    deliveries_df: DataFrame, spans_df: DataFrame, gap: int
) -> DataFrame:
    """Return the stored deliveries within ``gap`` of the time range of their site's new spans."""
    gap_interval = F.expr(f"INTERVAL {gap} MICROSECONDS")
    ranges_df = spans_df.groupBy("site_code").agg(
        (F.min("started_at") - gap_interval).alias("earliest"),
        (F.max("ended_at") + gap_interval).alias("latest"),
    )
    # This predicate is pushed down to the Parquet scan, which then skips old deliveries.
    recent_df = deliveries_df.filter(
        F.col("ended_at") >= ranges_df.agg(F.min("earliest")).scalar()
    )
    candidates_df = join_nulls_equal(recent_df, ranges_df, ["site_code"], "inner")
    overlapping_df = candidates_df.filter(
        "ended_at >= earliest AND started_at <= latest"
    )
    return overlapping_df.drop("earliest", "latest")
