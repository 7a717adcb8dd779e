"""Capture execution metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return session settings that write a single uncompressed event log to ``log_dir``."""
    options = {"enabled": "true", "dir": log_dir.as_uri(), "compress": "false"}
    options |= {"rolling.enabled": "false", "includeTaskMetricsAccumulators": "false"}
    return {f"spark.eventLog.{name}": value for name, value in options.items()}


@contextmanager
def events_of(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture the Spark events logged within the block. The list is populated on exit."""

    def wait_for_event_log() -> Path:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return next(
            Path(spark.conf.get("spark.eventLog.dir").removeprefix("file://")).glob(
                "local*"
            )
        )

    start_offset = wait_for_event_log().stat().st_size
    events = []
    yield events
    spark.range(1).collect()
    with wait_for_event_log().open("rb") as log:
        log.seek(start_offset)
        complete_lines = (
            line
            for line in log
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        )
        events.extend(map(json.loads, complete_lines))


@contextmanager
def scans_of(spark: SparkSession, name: str) -> Iterator[list[int]]:
    """Capture the output row count of each scan whose path contains ``name``.

    The list is populated on exit, in descending order.
    """

    def find_accumulator_ids(node: dict) -> Iterator[int]:
        if name in node["metadata"].get("Location", ""):
            metrics = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            yield metrics["number of output rows"]
        for child in node["children"]:
            yield from find_accumulator_ids(child)

    row_counts = []
    accumulator_ids = set()
    totals = Counter()
    with events_of(spark) as events:
        yield row_counts
    for event in events:
        if "sparkPlanInfo" in event:
            accumulator_ids.update(find_accumulator_ids(event["sparkPlanInfo"]))
        elif event["Event"] == "SparkListenerTaskEnd":
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in accumulator_ids:
                    totals[accumulator["ID"]] += int(accumulator["Update"])
    row_counts.extend(sorted(totals.values(), reverse=True))


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the shuffle bytes written by each task in the block. The list is populated on exit."""
    bytes_written = []
    with events_of(spark) as events:
        yield bytes_written
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    bytes_written.extend(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
