"""Run raw file checks against the archive tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwell.sources import checks
from clearwell.sources.archive import Archive
from clearwell.sources.tables import read_table


def select_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one file to read for each year from 2000 to 2025."""
    return checks.describe_year_files(_load_archive(spark, data_dir))


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's character encoding, BOM flag, and invalid and non-ASCII line counts."""
    return checks.detect_encodings(_load_archive(spark, data_dir))


def validate_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and unknown columns and its empty, short and long line counts."""
    return checks.validate_files(_load_archive(spark, data_dir))


def _load_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive.from_tables(
        read_table(spark, data_dir, "archive_files"),
        read_table(spark, data_dir, "archive_lines"),
    )
