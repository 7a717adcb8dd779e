"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import constant, quoted
from clearwell.scale.scratch import stored

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
ROW_BITS = 33

# Remove a query's shuffle files as soon as it completes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def pack_rows(rows: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in temp_columns.items())
    )


def unpack_rows(packed: DataFrame, /, **output_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``output_columns``, replacing columns of the same name."""
    passthrough = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return packed.select(
        *(F.col(f"row.{quoted(name)}") for name in passthrough),
        *(column.alias(name) for name, column in output_columns.items()),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))


def assign_fold(column: str, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``num_folds``."""
    return F.crc32(F.col(quoted(column)).cast("string").cast("binary")) % num_folds


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant ``array<long>`` that is a single query plan node regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def with_rank(
    rows: DataFrame, group_column: str, order: Sequence[str]
) -> tuple[DataFrame, Counter[int]]:
    """Add a consecutive, zero-based ``rank`` by ``order`` per group, and return the group sizes.

    ``group_column`` must contain only a few small integers. Rows are range-partitioned, so a large
    group can span multiple tasks. ``rows`` is scanned twice.
    """
    sort_keys = [group_column, *order]
    return _rank_sorted_rows(
        rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        group_column,
    )


def with_row_number(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialise and count ``rows``, numbering them consecutively from 0 without a shuffle."""
    ranked, group_sizes = _rank_sorted_rows(rows.withColumn(name, F.lit(0)), name)
    return ranked.withColumn(name, F.col("rank")).drop("rank"), group_sizes[0]


def bounded_sample(
    rows: DataFrame, row_size: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic, hash-based sample of the distinct ``rows`` for model fitting.

    The sample has at most ``max_rows`` rows and a total ``row_size`` of at most ``max_bytes``, in a
    single partition with a deterministic order. ``rows`` is scanned twice.
    """
    hashed = pack_rows(rows, draw=F.xxhash64("*"), size=row_size).filter(
        F.col("size") <= max_bytes
    )
    candidates = (
        hashed.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    sampled = (
        hashed.filter(F.col("draw") <= int(hashes[-1]))
        if len(hashes)
        else hashed.limit(0)
    )
    distinct = sampled.select("row", "draw").distinct()
    return unpack_rows(distinct.repartition(1).sortWithinPartitions("draw"))


def _rank_sorted_rows(
    sorted_rows: DataFrame, group_column: str
) -> tuple[DataFrame, Counter[int]]:
    ranked = stored(sorted_rows.withColumn("rank", F.monotonically_increasing_id()))
    partition = F.shiftright("rank", ROW_BITS).cast("int")

    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group_id, count in (
        ranked.groupBy(partition, group_column).count().collect()
    ):
        partition_sizes[partition_id] += count
        group_sizes[group_id] += count

    global_index = _start_offsets(partition_sizes)[partition] + F.col("rank") % (
        1 << ROW_BITS
    )
    return (
        ranked.withColumn(
            "rank", global_index - _start_offsets(group_sizes)[F.col(group_column)]
        ),
        group_sizes,
    )


def _start_offsets(sizes: Counter[int]) -> Column:
    offsets = accumulate((sizes[i] for i in range(max(sizes, default=0))), initial=0)
    return constant(list(offsets))
