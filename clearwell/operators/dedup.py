"""Deduplicate rows by key, keeping the first in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.scale.hot_keys import find_hot_keys
from clearwell.scale.tasks import has_enough_shuffle_partitions, repartition_by_keys
from clearwell.schema import RESULT_KEY, SAMPLE_KEY, SOURCE_ORDER


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = RESULT_KEY,
    order: Sequence[str | Column] = SOURCE_ORDER,
    *,
    source: DataFrame | None = None,
    row_count: int | None = None,
    gather: bool = False,
) -> DataFrame:
    """Keep the first row by ``order`` for each combination of ``keys``, treating nulls as equal.

    Each task sorts its whole partition, so input too large for the session's shuffle partitions is
    repartitioned according to its row count. ``gather`` forces this at any size. The partition key
    is the sample key if ``keys`` include it, which compresses much better, and ``keys`` otherwise.
    Hot keys too large for one task are deduplicated map-side before the shuffle.

    The input is counted eagerly unless ``row_count`` gives an estimate, and is sampled for hot keys
    when repartitioning. A cheaper ``source`` can be used for both passes. It must contain the
    partition key columns for these rows or a superset of them. Neither argument affects the result.
    """
    source = df if source is None else source
    row_count = source.count() if row_count is None else row_count
    if not gather and has_enough_shuffle_partitions(df.sparkSession, row_count):
        return _first_row_per_key(df, keys, order)
    partition_keys = SAMPLE_KEY if set(SAMPLE_KEY) <= set(keys) else keys
    hot_keys = find_hot_keys(source, partition_keys)
    non_skewed_df = df if hot_keys is None else hot_keys.outside(df)
    deduped_df = _first_row_per_key(
        repartition_by_keys(non_skewed_df, partition_keys, row_count), keys, order
    )
    return (
        deduped_df
        if hot_keys is None
        else deduped_df.unionByName(
            _first_row_per_key(hot_keys.within(df), keys, order)
        )
    )


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row by ``order`` for each key.

    Spark plans this as a window group limit. Unless ``df`` is already partitioned by key, the limit
    also runs before the shuffle, so each map task emits at most one row per key regardless of the
    number of duplicates. Unlike an aggregate over a struct, it still allows column pruning.
    """
    # Sorting by timestamp first avoids most string comparisons and orders each output file by time.
    window = Window.partitionBy(
        *sorted(keys, key=lambda key: key != "sampled_at")
    ).orderBy(*order)
    return (
        df.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )
