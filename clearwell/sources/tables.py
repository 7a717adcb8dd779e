"""Read Parquet input tables and create small DataFrames from local data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clearwell.files import escape_glob, join_path
from clearwell.scale.tasks import read_in_small_splits
from clearwell.schema import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, with its declared schema."""
    path = join_path(data_dir, f"{table_name}.parquet")
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(escape_glob(path))


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw measurements: one row per reported result, with fields as unparsed strings."""
    path = join_path(data_dir, "measurements.parquet")
    return read_in_small_splits(spark, path, INPUT_SCHEMAS["measurements"])


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few ``rows`` via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
