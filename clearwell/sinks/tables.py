"""Read and write standalone Parquet tables and multi-table reports."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.files import HadoopFileSystem, escape_glob, join_path
from clearwell.functions.literals import constant
from clearwell.scale.concurrent import run_together
from clearwell.sinks.layout import OutputLayout
from clearwell.sinks.status import IncompleteOutputError, read_marker

_FINISHED_MARKER = "_FINISHED"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as zstd Parquet, overwriting any existing table, and read it back."""
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def write_report(
    spark: SparkSession,
    folder: str,
    mode: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write the named tables concurrently, and read them back.

    The report folder is itself a manifest table that records when the report was generated.
    Writing it overwrites the entire previous report, so no stale tables remain.
    A completion marker is written last, with the run ID of the sibling dataset if there is one.
    """
    manifest_df = spark.range(1, numPartitions=1).select(
        F.explode(constant(list(builders))).alias("report"),
        F.lit(mode).alias("mode"),
        F.current_timestamp().alias("generated_at"),
    )
    write_table(manifest_df, folder)

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), join_path(folder, name))

    written_dfs = run_together(
        spark, [partial(build_and_write, name) for name in builders]
    )
    run_id = _read_dataset_status(spark, folder, mode).get("run_id")
    marker = {"tables": list(builders), "mode": mode, "run_id": run_id}
    HadoopFileSystem(spark).write_text(
        join_path(folder, _FINISHED_MARKER), json.dumps(marker)
    )
    return dict(zip(builders, written_dfs, strict=True))


def read_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables of a saved report, keyed by name.

    Raises ``IncompleteOutputError`` if the report is partially written, or if the sibling dataset
    is incomplete or was rebuilt after the report.
    """
    marker = read_marker(spark, join_path(folder, _FINISHED_MARKER))
    if not marker:
        raise IncompleteOutputError(f"{folder} holds no finished report")
    status = _read_dataset_status(spark, folder, marker["mode"])
    if status and not (status["complete"] and status.get("run_id") == marker["run_id"]):
        raise IncompleteOutputError(
            f"{folder} does not describe the dataset that lies beside it"
        )
    names = marker["tables"]
    readers = [
        partial(spark.read.parquet, escape_glob(join_path(folder, name)))
        for name in names
    ]
    return dict(zip(names, run_together(spark, readers), strict=True))


def sort_by_write_order(df: DataFrame) -> DataFrame:
    """Sort rows into the order they were written. ``df`` must be read directly from Parquet."""
    return df.sort("_metadata.file_name", "_metadata.row_index")


def _read_dataset_status(spark: SparkSession, report_folder: str, mode: str) -> dict:
    parent, separator, _ = str(report_folder).rstrip("/").rpartition("/")
    return read_marker(spark, OutputLayout(parent if separator else ".", mode).status)
