"""Load a CSV archive into the measurements table used by builds, updates and analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.scratch import scratch_scope
from clearwell.schema import EXTRA_COLUMN, RAW_FIELDS
from clearwell.sinks.tables import write_table
from clearwell.sources.archive import DEFAULT_YEARS
from clearwell.sources.csv_scan import deduplicate_column_names, scan_archive


def load_archive(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    years: Iterable[int] = DEFAULT_YEARS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write all records from the yearly files to ``table_path`` and return the written table.

    The table has the ``measurements`` columns followed by any extra input columns. A record's ID
    depends only on its source file, so revisions still match after other files are added or
    removed. The archive is read in full first, so a read error leaves an existing table unchanged.
    """
    known_names = ["record_id", "file_year", *RAW_FIELDS]
    with scratch_scope():
        raw = scan_archive(spark, input_dir, years, rules=rules).raw
        extra_names = (
            raw.schema[EXTRA_COLUMN].dataType.names
            if EXTRA_COLUMN in raw.columns
            else []
        )
        aliases = zip(
            extra_names,
            deduplicate_column_names(extra_names, [*known_names, EXTRA_COLUMN]),
            strict=True,
        )
        extra_cols = (F.col(EXTRA_COLUMN)[field].alias(name) for field, name in aliases)
        return write_table(raw.select(*known_names, *extra_cols), table_path)
