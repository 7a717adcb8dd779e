"""Run builds and incremental updates from the tables in a data folder.

Each query writes to ``output_dir``, or to a scratch folder if none is given, then reads the output
back and returns it.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clearwell.files import join_path
from clearwell.operators.columns import select_dataset_columns
from clearwell.plans import publishing
from clearwell.plans.dataset import final_rows, select_tests, build_deduplicated_rows
from clearwell.plans.maintenance import MaintainedDataset
from clearwell.plans.options import DATASET_ONLY, ELECTROCHEMISTRY, FULL, BuildOptions
from clearwell.plans.publishing import DatasetSummary
from clearwell.reports.releases import release_differences
from clearwell.scale.scratch import resolve_output_folder, scratch_scope, stored
from clearwell.sinks.tables import read_report, write_table
from clearwell.sources.tables import read_measurements, read_table


def merge_late_measurements(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Store a full build, merge the late results into it, and return the stored table."""
    dataset = _create_maintained_dataset(spark, data_dir, output_dir)
    dataset.merge_late(read_table(spark, data_dir, "late_measurements"))
    return dataset.read()


def apply_result_revisions(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Store a full build, apply the amendments and withdrawals, and return the stored table."""
    dataset = _create_maintained_dataset(spark, data_dir, output_dir)
    dataset.apply_revisions(read_table(spark, data_dir, "result_revisions"))
    return dataset.read()


def _create_maintained_dataset(
    spark: SparkSession, data_dir: str, output_dir: str
) -> MaintainedDataset:
    raw_df = read_measurements(spark, data_dir)
    return MaintainedDataset.create(raw_df, resolve_output_folder(spark, output_dir))
