"""Near-duplicate detection using SimHash and the pigeonring principle (Qin and Xiao, 2018).

Split two fingerprints that differ in at most ``d`` bits into a ring of ``m = d + 1`` segments. Some
segment then starts a chain whose first ``k`` segments contain at most ``k * d / m`` differing
bits, for every ``k``. For ``k = 1`` this means an identical segment, which is used as the bucket
key. Longer chains prune a bucket's candidate pairs before the full Hamming distance check.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively, using a
new ring over the bits that may still differ, so the bucket size limit never drops a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.llm.frames import pack_rows, text_or_empty, union_all, unpack_rows
from clearwell.llm.linking import merge_roots, with_component_id
from clearwell.llm.pinned import left_join_lookup
from clearwell.llm.texts import as_bytes
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

_BITS = 64
_SEED = 42
_BATCH_SHINGLES = 60_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in over half the XXH64 hashes of the text's lower-cased shingles.
    Text shorter than a shingle is treated as one shingle, and text with no words returns zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    votes = np.zeros(_BITS, np.int64)
    while digests := b"".join(islice(hashes, _BATCH_SHINGLES)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def cluster_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero, which is
    matched like any other. Duplicate rows share a component. A row with a null id joins a component
    but cannot represent it. ``bucket_limit`` bounds the work per bucket and never affects the result.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    node = compute_fingerprints(text_or_empty(text_column)).alias("node")
    fingerprints_df = stored(docs_df.select(F.col(quoted(id_column)).alias("id"), node))
    edges_df = link_fingerprints(
        fingerprints_df.select("node"), max_distance, bucket_limit
    )
    return with_component_id(fingerprints_df, edges_df).toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the lowest-id row of each :func:`cluster_near_duplicates` component, with all columns.

    At most one row is kept per id, chosen deterministically. Rows with a null id cannot be
    distinguished, so all are kept. Text is shuffled only for rows with duplicate ids.
    """
    clusters_df = cluster_near_duplicates(docs_df, id_column=id_column, **options).toDF(
        "id", "_", "first_id"
    )
    duplicates_df = (
        clusters_df.groupBy("id")
        .agg(
            F.bool_or(F.col("id") == F.col("first_id")).alias("stays"),
            F.count("*").alias("n"),
        )
        .filter("id IS NOT NULL AND (NOT stays OR n > 1)")
        .drop("n")
    )
    duplicate_lookup = Lookup(duplicates_df, ["id"])
    flagged_df = left_join_lookup(
        pack_rows(docs_df, id=F.col(quoted(id_column))), duplicate_lookup
    )
    deduplicated_df = flagged_df.filter("stays IS NULL").drop("stays")
    if not duplicate_lookup.table.filter("stays").isEmpty():
        canonical_row = F.max_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("stays").groupBy("id").agg(canonical_row)
        )
    return unpack_rows(deduplicated_df)


def link_fingerprints(
    nodes_df: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each connected component of near-duplicate ``node`` values."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    if max_distance == 0:
        return nodes_df.selectExpr("node AS a", "node AS b").limit(0)

    num_segments = max_distance + 1
    pending_df = stored(nodes_df.distinct()).selectExpr(
        "node", "0L AS bucket", "node AS ring"
    )
    ring_bits, candidate_dfs = _BITS, []
    while True:
        chains_df = pending_df.select(
            "node", F.inline(_chain_starts(ring_bits, num_segments))
        )
        ring_bits -= ring_bits // num_segments
        bucket_sizes_df = chains_df.groupBy("bucket").count()
        oversized_buckets = Lookup(
            bucket_sizes_df.filter(F.col("count") > bucket_limit).select("bucket"),
            ["bucket"],
        )
        # If too few bits remain to form a ring, a bucket can hold only a few distinct fingerprints.
        if not oversized_buckets.row_count or ring_bits < num_segments:
            candidate_dfs.append(chains_df)
            break
        candidate_dfs.append(oversized_buckets.join(chains_df, "left_anti"))
        pending_df = stored(oversized_buckets.join(chains_df, "left_semi"))

    buckets_df = (
        union_all(candidate_dfs).repartition("bucket").sortWithinPartitions("bucket")
    )
    return buckets_df.mapInArrow(
        partial(_link_buckets, max_distance=max_distance), "a long, b long"
    )


def _chain_starts(ring_bits: int, num_segments: int) -> Column:
    """Return each ``ring`` segment's bucket key and the other bits, starting at the next segment."""
    segment_bits = ring_bits // num_segments
    segment_exprs = [
        f"(shiftrightunsigned(ring, {i * segment_bits}) & {(1 << segment_bits) - 1}L)"
        for i in range(num_segments)
    ]
    remainder_exprs = (
        [f"shiftrightunsigned(ring, {num_segments * segment_bits})"]
        if ring_bits % num_segments
        else []
    )
    struct_exprs = []
    for start, key in enumerate(segment_exprs):
        rotated_exprs = (
            segment_exprs[start + 1 :] + segment_exprs[:start] + remainder_exprs
        )
        ring_expr = " | ".join(
            f"shiftleft({expr}, {i * segment_bits})"
            for i, expr in enumerate(rotated_exprs)
        )
        bucket_expr = f"xxhash64(bucket, {start}, {key})"
        struct_exprs.append(
            f"struct({bucket_expr} AS bucket, {ring_expr} AS ring, {segment_bits} AS segment_bits)"
        )
    return F.expr(f"array({', '.join(struct_exprs)})")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matches within the buckets of a sorted partition."""
    rows = np.empty((4, 0), np.int64)
    for batch in filter(len, batches):
        columns = [
            batch[name].to_numpy()
            for name in ("bucket", "ring", "segment_bits", "node")
        ]
        carryover_rows = rows[:, rows[0] == columns[0][0]]
        rows = np.hstack([carryover_rows, np.stack(columns)])
        nodes, node_indices = np.unique(rows[3], return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_close_pairs(*rows.view(np.uint64), max_distance):
            roots = merge_roots(roots, node_indices[left], node_indices[right])
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})


def _find_close_pairs(
    buckets: np.ndarray,
    rings: np.ndarray,
    segment_bits: np.ndarray,
    nodes: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching row pairs within each bucket, by increasing row offset."""
    ends = np.append(np.flatnonzero(np.diff(buckets)), len(buckets) - 1)
    last_in_bucket = np.repeat(ends, np.diff(ends, prepend=-1))
    starts, offset = np.arange(len(buckets)), 1
    while len(starts := starts[starts + offset <= last_in_bucket[starts]]):
        left = starts
        for length in range(2, max_distance + 1):
            chain_mask = (
                np.uint64(1) << segment_bits[left] * np.uint64(length - 1)
            ) - np.uint64(1)
            distances = np.bitwise_count(
                (rings[left] ^ rings[left + offset]) & chain_mask
            )
            left = left[distances <= length * max_distance // (max_distance + 1)]
        left = left[
            np.bitwise_count(nodes[left] ^ nodes[left + offset]) <= max_distance
        ]
        yield left, left + offset
        offset += 1
