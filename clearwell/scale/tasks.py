"""Partition sizing that keeps per-task memory bounded regardless of table size.

Spark sizes tasks by compressed bytes. Measurement labels are so repetitive that a default-sized
task holds millions of rows and needs gigabytes to sort or aggregate them. The lower size limits are
set in a separate session, since other jobs may be running in the caller's session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clearwell.files import HadoopFileSystem, escape_glob
from clearwell.settings import GROUP_ROWS, TASK_BYTES

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read_in_small_splits(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, of which a task reads ``spark.clearwell.taskBytes`` or one row group."""

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(schema).parquet(escape_glob(path))

    df = read(spark)
    if HadoopFileSystem(spark).size(path) <= TASK_BYTES.of(spark):
        return df
    return rebind_to_session(read(_session_with_byte_limit(spark, _SPLIT_BYTES)), spark)


def with_small_partitions(df: DataFrame) -> DataFrame:
    """``rows`` for a write that merges shuffle partitions only to ``spark.clearwell.taskBytes``."""
    return rebind_to_session(
        df, _session_with_byte_limit(df.sparkSession, _SHUFFLE_BYTES)
    )


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return ``df`` bound to the ``spark`` session, preserving the input splits of its scans."""
    if df.sparkSession is spark:
        return df
    return spark.range(0).select().limit(0).unionByName(df, allowMissingColumns=True)


def has_enough_shuffle_partitions(spark: SparkSession, row_count: int) -> bool:
    """Return whether the session has enough shuffle partitions for ``row_count`` rows."""
    return _required_partitions(spark, row_count) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the estimated ``row_count``."""
    spark = df.sparkSession
    num_partitions = _required_partitions(spark, row_count)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _required_partitions(spark: SparkSession, row_count: int) -> int:
    return row_count // (2 * GROUP_ROWS.of(spark))


def _session_with_byte_limit(spark: SparkSession, key: str) -> SparkSession:
    """A session like ``spark``, in which ``key`` is at most ``spark.clearwell.taskBytes``."""
    limit = TASK_BYTES.of(spark)
    if _parse_byte_size(spark.conf.get(key)) <= limit:
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set(key, str(limit))
    return session


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``128MB``, ``16m`` or ``1024b``, into a byte count."""
    size = size.strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) << 10 * ("kmgtp".find(size[-1]) + 1)
