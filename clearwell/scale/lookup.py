"""Skew-tolerant many-to-one joins for inputs of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.scale.hot_keys import find_hot_keys, join_nulls_equal
from clearwell.scale.scratch import measured, stored
from clearwell.settings import BROADCAST_BYTES


class Lookup:
    """A materialised lookup table with at most one row per key, joined according to its size.

    A table within ``spark.clearwell.broadcastBytes`` is broadcast to avoid shuffling the large
    side. Otherwise only the entries for the large side's hot keys are broadcast, and the remaining,
    unskewed rows use a shuffle join.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], nulls_equal: bool = False
    ) -> None:
        materialised = measured(lookup_df)
        self.table = materialised.table
        self.row_count = materialised.row_count
        self.keys = list(keys)
        self._join = join_nulls_equal if nulls_equal else _plain_join
        self.is_broadcast = materialised.byte_count <= BROADCAST_BYTES.of(
            lookup_df.sparkSession
        )

    def join(
        self, rows: DataFrame, how: str = "inner", *, costly: bool = False
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. ``how`` is inner, left, left_semi or left_anti.

        Without a broadcast, ``rows`` is read up to three times; ``costly`` materialises it first.
        """
        join = partial(self._join, keys=self.keys, how=how)
        if self.is_broadcast:
            return join(rows, F.broadcast(self.table))
        rows = stored(rows) if costly else rows
        sort_merge_df = self.table.hint("merge")
        # A stream cannot be sampled, but its trigger limits the rows per key in each micro-batch.
        hot_keys = None if rows.isStreaming else find_hot_keys(rows, self.keys)
        if hot_keys is None:
            return join(rows, sort_merge_df)
        hot_joined_df = join(
            hot_keys.within(rows), F.broadcast(hot_keys.within(self.table))
        )
        return join(hot_keys.outside(rows), sort_merge_df).unionByName(hot_joined_df)


def join_local_lookup(
    rows: DataFrame, arrow_table: pa.Table, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :class:`Lookup` join against a driver-side Arrow table of known size."""
    lookup_df = rows.sparkSession.createDataFrame(arrow_table)
    if arrow_table.nbytes <= BROADCAST_BYTES.of(rows.sparkSession):
        return rows.join(F.broadcast(lookup_df), list(keys))
    return Lookup(lookup_df, keys).join(rows, costly=True)


def _plain_join(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(other, keys, how)
