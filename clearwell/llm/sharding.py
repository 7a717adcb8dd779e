"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has a capacity and owns many virtual nodes on a 64-bit hash ring. A row is assigned to
the first node clockwise from its hash whose shard has spare capacity. This guarantees balance,
and adding a shard or new rows reassigns few existing rows.

Each round processes all pending rows at once. A shard accepts rows in a deterministic
pseudo-random order, and only the overflow is retried, on a ring that excludes full shards. Groups
are assigned before single rows, while the most capacity is available.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.llm.frames import (
    long_array_literal,
    pack_rows,
    union_all,
    unpack_rows,
    with_rank,
)
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import measured

_QUEUE_ORDER = ("priority", "turn", "own_point")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    slack: float = 0.0,
    virtual_nodes: int = 256,
    id_column: str = "doc_id",
    group_column: str | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the zero-based row index within the shard.

    No shard exceeds the mean row count by more than the fraction ``slack``, rounded up. Without
    slack, row counts differ by at most one; with it, fewer rows move when the input changes.

    Rows with the same ``group_column`` value, including null, share a ring position, and larger
    groups are assigned first. A group is split only when it fills a shard, and its overflow moves
    clockwise together. Rows with duplicate or null ids, including fully duplicate rows, each get
    their own slot. Empty input returns no rows. Other columns are preserved regardless of size,
    unless their names collide with an output column.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    id_hash, group_hash = (
        F.xxhash64(quoted(c)) for c in (id_column, group_column or id_column)
    )
    packed = measured(pack_rows(df, own_point=id_hash, point=group_hash))
    capacities = _compute_shard_capacities(packed.row_count, num_shards, slack)
    candidates_df = packed.table.withColumns(
        {"turn": F.xxhash64("point"), "priority": F.lit(0)}
    )
    queues = [(candidates_df, packed.row_count)]
    if group_column is not None:
        queues = _split_grouped_and_single_rows(candidates_df, packed.row_count)

    loads = [0] * num_shards
    assigned_dfs = [
        candidates_df.limit(0).selectExpr("row", "0 AS shard", "0L AS slot")
    ]
    for pending_df, cumulative_count in queues:
        while sum(loads) < cumulative_count:
            available_shards = [
                shard for shard in range(num_shards) if loads[shard] < capacities[shard]
            ]
            target_shard = _find_ring_shard(
                F.col("point"), available_shards, virtual_nodes
            )
            ranked_df, incoming_counts = with_rank(
                pending_df.withColumn("shard", target_shard), "shard", _QUEUE_ORDER
            )
            ranked_df = ranked_df.withColumn(
                "slot", F.col("rank") + long_array_literal(loads)[F.col("shard")]
            )
            within_capacity = (
                F.col("slot") < long_array_literal(capacities)[F.col("shard")]
            )
            assigned_dfs.append(
                ranked_df.filter(within_capacity).select("row", "shard", "slot")
            )
            pending_df = ranked_df.filter(~within_capacity).select(*pending_df.columns)
            loads = [
                min(loads[s] + incoming_counts[s], capacities[s])
                for s in range(num_shards)
            ]
    return unpack_rows(
        union_all(assigned_dfs), shard=F.col("shard"), slot=F.col("slot")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in name order gives its
    rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    shard_ids: Sequence[int], virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return virtual nodes as sorted (position, shard) pairs, hashing each shard independently."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - (1 << 63), shard)
        for shard in shard_ids
        for node in range(virtual_nodes)
    )


def _compute_shard_capacities(
    row_count: int, num_shards: int, slack: float
) -> list[int]:
    base_capacity, remainder = divmod(
        row_count + math.floor(row_count * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _split_grouped_and_single_rows(
    df: DataFrame, row_count: int
) -> list[tuple[DataFrame, int]]:
    """Return the grouped rows and then the single rows, each with the cumulative row count."""
    group_sizes = Lookup(df.groupBy("point").count().filter("count > 1"), ["point"])
    grouped_df = (
        group_sizes.join(df).withColumn("priority", -F.col("count")).drop("count")
    )
    grouped_count = group_sizes.table.agg(F.sum("count")).first()[0] or 0
    return [(grouped_df, grouped_count), (group_sizes.join(df, "left_anti"), row_count)]


def _find_ring_shard(
    point: Column, shard_ids: Sequence[int], virtual_nodes: int
) -> Column:
    """Binary search the ring for the first node at or after ``point`` and return its shard."""
    positions, owners = zip(*build_hash_ring(shard_ids, virtual_nodes), strict=True)
    strides = [1 << bit for bit in reversed(range(len(positions).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        is_before_point = (
            F.get(long_array_literal(positions), (index + stride - 1).cast("int"))
            < point
        )
        return F.when(is_before_point, index + stride).otherwise(index)

    index = F.aggregate(long_array_literal(strides), F.lit(0).cast("long"), advance)
    return long_array_literal(owners)[(index % len(owners)).cast("int")].cast("int")
