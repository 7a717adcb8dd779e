"""Detect hot keys with too many rows for one task, and split their rows from the rest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from clearwell.functions.literals import quoted
from clearwell.settings import GROUP_ROWS

# Caps the broadcast list of hot keys. Only the most frequent are listed, so any other key has at
# most 1 / MAX_HOT_KEYS of the table's rows, which is no more than a typical partition.
MAX_HOT_KEYS = 100_000

_SAMPLES_PER_GROUP = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, which together account for about ``row_count`` rows.

    ``table`` stores string and binary keys as hashes to bound its size. A hash collision with a
    hot key sends all of the colliding key's rows down the hot path, which does not affect results.
    """

    table: DataFrame
    row_count: int

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that have a hot key."""
        return self._route(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that do not have a hot key."""
        return self._route(rows, "left_anti")

    def _route(self, rows: DataFrame, how: str) -> DataFrame:
        aliases = {key: f"_hot_{key}" for key in self.table.columns}
        conditions = [
            _hash_if_string(rows, key).eqNullSafe(F.col(quoted(alias)))
            for key, alias in aliases.items()
        ]
        return rows.join(
            F.broadcast(self.table.withColumnsRenamed(aliases)), conditions, how
        )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the values of ``keys`` with over ``spark.clearwell.groupRows`` rows, or ``None``.

    Group sizes are estimated from a sample. The estimate only affects the execution plan: every
    row takes either the hot path or the regular path, and both give the same result.
    """
    spark = rows.sparkSession
    max_group_rows = GROUP_ROWS.of(spark)
    fraction = min(1.0, _SAMPLES_PER_GROUP / max_group_rows)
    hot_keys_df = (
        rows.select(*(_hash_if_string(rows, key).alias(key) for key in keys))
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_draws"))
        .filter(f"_draws > {max_group_rows * fraction}")
        .orderBy(F.desc("_draws"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_arrow = hot_keys_df.toArrow()
    if hot_keys_arrow.num_rows == 0:
        return None
    row_count = int(hot_keys_arrow["_draws"].to_numpy().sum() / fraction)
    return HotKeys(
        spark.createDataFrame(hot_keys_arrow, hot_keys_df.schema).select(*keys),
        row_count,
    )


def join_nulls_equal(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how ``groupBy`` treats nulls."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    joined_df = rows.join(other.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def _hash_if_string(rows: DataFrame, key: str) -> Column:
    is_string_or_binary = rows.schema[key].dataType in (StringType(), BinaryType())
    return F.xxhash64(quoted(key)) if is_string_or_binary else F.col(quoted(key))
