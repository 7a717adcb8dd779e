"""Test shard balance, row movement on resharding and hash ring assignment."""

from bisect import bisect_left
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clearwell.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpora import make_documents, make_edge_case_documents


def make_doc_ids(spark, count):
    return spark.range(count, numPartitions=3).toDF("doc_id")


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_clockwise_probing_skips_only_full_shards(spark):
    assigned_df = assign_shards(
        make_doc_ids(spark, 1000), 5, slack=0.05, virtual_nodes=4
    )
    rows = assigned_df.withColumn("point", F.xxhash64("doc_id")).collect()

    shard_sizes = Counter(row.shard for row in rows)
    positions, owners = zip(*build_hash_ring(range(5), 4), strict=True)
    skipped_shards = set()
    for row in rows:
        probe_order = (owners * 2)[bisect_left(positions, row.point) :]
        skipped_shards.update(probe_order[: probe_order.index(row.shard)])
    assert (
        {shard_sizes[shard] for shard in skipped_shards}
        == {max(shard_sizes.values())}
        == {210}
    )
    assert_contiguous_slots(rows)


def test_adding_a_shard_moves_few_rows_and_preserves_balance(spark):
    assignments = (
        assign_shards(make_doc_ids(spark, 3001), n).drop("slot").collect()
        for n in (4, 5)
    )
    before, after = map(dict, assignments)

    assert sorted(Counter(before.values()).values()) == [750, 750, 750, 751]
    assert sorted(Counter(after.values()).values()) == [600, 600, 600, 600, 601]
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.27 * 3001


def compute_reference_ring_assignments(rows, num_shards):
    """Map each doc_id to its (shard, slot) using a linear scan of the hash ring for each row."""
    nodes = build_hash_ring(range(num_shards), 256)
    group_sizes = Counter(row.point for row in rows)
    capacities = [
        len(range(shard, len(rows), num_shards)) for shard in range(num_shards)
    ]
    assignments, loads = {}, Counter()
    sorted_rows = sorted(
        rows, key=lambda row: (-group_sizes[row.point], row.turn, row.own_point)
    )
    for _, batch in groupby(sorted_rows, lambda row: group_sizes[row.point] == 1):
        pending = list(batch)
        while pending := [row for row in pending if row.doc_id not in assignments]:
            ring = [node for node in nodes if loads[node[1]] < capacities[node[1]]]
            for row in pending:
                shard = next(
                    (s for position, s in ring if position >= row.point), ring[0][1]
                )
                if loads[shard] < capacities[shard]:
                    assignments[row.doc_id] = shard, loads[shard]
                    loads[shard] += 1
    return assignments


def test_groups_are_colocated_and_overflow_clockwise(spark, tmp_path):
    texts = ["hot"] * 260 + ["large"] * 51 + [f"group {i % 10}" for i in range(40)]
    docs = make_documents(spark, texts + list(map(str, range(800 - len(texts)))))
    assigned_df = assign_shards(docs, 8, group_column="text")
    write_shards(assigned_df, str(tmp_path / "shards"))

    hash_exprs = (
        "xxhash64(text) point",
        "xxhash64(xxhash64(text)) turn",
        "xxhash64(doc_id) own_point",
    )
    rows = assigned_df.selectExpr("*", *hash_exprs).collect()
    assert {
        row.doc_id: (row.shard, row.slot) for row in rows
    } == compute_reference_ring_assignments(rows, 8)

    hot_key_rows = [row for row in rows if row.text == "hot"]
    positions, owners = zip(*build_hash_ring(range(8), 256), strict=True)
    probe_order = list(
        dict.fromkeys((owners * 2)[bisect_left(positions, hot_key_rows[0].point) :])
    )
    hot_key_shards = {row.shard for row in hot_key_rows}
    assert len(hot_key_shards) in (3, 4) and hot_key_shards == set(
        probe_order[: len(hot_key_shards)]
    )
    assert len({row.shard for row in rows if row.text == "large"}) == 1
    for shard in range(8):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert pq.read_table(files)["slot"].to_pylist() == list(range(100))


def test_handles_edge_case_rows(spark):
    rows = assign_shards(
        make_edge_case_documents(spark), 2, group_column="text"
    ).collect()

    assert Counter(row.shard for row in rows) == {0: 5, 1: 4}
    assert {row.point for row in rows} == {"mine"}
    assert_contiguous_slots(rows)


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 8).count() == 0
