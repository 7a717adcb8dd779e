"""Materialise intermediate tables in the cluster's shared checkpoint folder.

A DataFrame used by several steps is written once as Parquet. Unlike a cache, the table survives
executor loss, and each downstream step reads only the columns it needs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clearwell.files import HadoopFileSystem, escape_glob, join_path
from clearwell.functions.literals import quoted
from clearwell.settings import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_WORD_BYTES = 8
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterialisedTable:
    """A materialised table with its row count and uncompressed size in bytes."""

    table: DataFrame
    row_count: int
    byte_count: int


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and return its path.

    It is removed when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    path = join_path(_shared_root(spark), f"clearwell-{label}-{uuid.uuid4().hex}")
    cleanup = HadoopFileSystem(spark).make_temporary_folder(path)
    if (scope := _scope.get()) is not None:
        scope.callback(cleanup)
    return path


def resolve_output_folder(spark: SparkSession, output_dir: str = "") -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder for temporary output."""
    return output_dir or create_scratch_folder(spark, "output")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside a ``with`` block when it exits.

    DataFrames built inside the block must be consumed inside it.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialise ``rows`` as Parquet and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def measured(rows: DataFrame) -> MaterialisedTable:
    """Materialise ``rows``, collecting the row count and estimated size during the write."""
    observation = Observation()
    row_size_sql = " + ".join(
        _size_sql(quoted(field.name), field.dataType) for field in rows.schema
    )
    materialised_df = stored(
        rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.expr(f"sum({row_size_sql})").alias("bytes"),
        )
    )
    metrics = observation.get
    return MaterialisedTable(materialised_df, metrics["rows"], metrics["bytes"] or 0)


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")


def _size_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"{_WORD_BYTES} + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{value_sql}.{quoted(f.name)}", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {element_size_sql}), 0)"
    return str(_WORD_BYTES)
