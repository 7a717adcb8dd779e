"""Exact substring deduplication with a distributed suffix array (Lee et al., 2022).

A substring is a duplicate if two suffixes share a prefix of ``min_bytes``. Such suffixes are
adjacent in a suffix array, which is built in buckets that never separate a matching pair. A suffix's
bucket key is its *anchor*, or minimizer: the minimum hash over the shorter n-grams in its first
``min_bytes``. Consecutive suffixes usually share an anchor and are shuffled as one *piece* of text.

1. Count the anchors without shuffling any text. Pieces in singleton buckets need no sorting.
2. Shuffle the other pieces by anchor and sort them with :mod:`suffix_sort`, first as whole pieces
   and then by suffix. Only this sort reports duplicates, and it verifies each one byte by byte.
3. Split skewed buckets, typically caused by boilerplate, using longer anchors.

The texts are materialised once and are never shuffled in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.llm.frames import SHUFFLE_CLEANUP_CONF, pack_rows, union_all, unpack_rows
from clearwell.llm.pinned import materialise_rows
from clearwell.llm.suffix_sort import HashedText, Suffixes
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored
from clearwell.settings import configured

Batches = Iterator[pa.RecordBatch]

_SPANS_SCHEMA = "number long, start long, stop long"
_ANCHOR_STATS_SCHEMA = f"{_SPANS_SCHEMA}, anchor long, is_shared boolean, salt long"
_PIECES_SCHEMA = f"{_SPANS_SCHEMA}, anchor long, content binary, is_repeated boolean, is_copy boolean"

# Sorting needs about 100 times the size of the pieces in memory, so keep batches small.
_BATCH_PIECES = 1 << 11
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2 * _BATCH_PIECES,
}
_BATCH_SUFFIXES = 1 << 16
_MAX_PIECE_SUFFIXES = 256
_SLACK_DIVISOR = 4


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    bucket_pieces: int = 1024,
    text_column: str = "text",
) -> DataFrame:
    """Add ``removed``, the maximal spans of duplicate bytes, and ``remaining``, all other bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also
    occurs elsewhere in the input: in another row, including a duplicate row, or in the same text,
    even if overlapping. Every occurrence is removed, and matches never cross text boundaries.
    ``removed`` lists each span's zero-based ``start`` and exclusive ``stop``. ``remaining`` is
    binary because a span may end inside a multi-byte character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts
    are searched in full. Empty input returns no rows. Other columns are preserved unless they share
    a name with an output column. ``bucket_pieces`` limits the work per task and does not affect
    the result.
    """
    if min_bytes < 1 or bucket_pieces < 1:
        raise ValueError("min_bytes and bucket_pieces must be positive")
    materialised = materialise_rows(pack_rows(docs))
    content = F.coalesce(F.col("row")[text_column].cast("string"), F.lit("")).cast(
        "binary"
    )
    anchoring = Anchoring(min_bytes, slack=2 * min_bytes // 3)

    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF):
        shared_pieces = _find_shared_pieces(
            materialised.rows.select("number", content.alias("content")), anchoring
        )
        candidates = materialised.with_findings(shared_pieces).filter(
            "pieces IS NOT NULL"
        )
        candidates = candidates.select("number", content.alias("content"), "pieces")
        pieces = candidates.mapInArrow(_extract_pieces, _PIECES_SCHEMA)
        merged_spans = stored(
            _merge_spans(_find_repeated_spans(pieces, anchoring, bucket_pieces))
        )

    # Bind the text to a lambda variable so it is evaluated once, rather than once per span.
    deduplicated = F.transform(
        F.array(content), lambda text: _remove_spans(text, F.col("removed"))
    )[0]
    return unpack_rows(
        materialised.with_findings(merged_spans),
        removed=F.coalesce("removed", F.array()),
        remaining=F.when(F.isnull("removed"), content).otherwise(deduplicated),
    )


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme over n-grams of ``min_bytes - slack`` bytes. Batch methods run on executors."""

    min_bytes: int
    slack: int

    def refinements(self) -> Iterator[Anchoring]:
        """Yield schemes with progressively longer anchors, up to ``min_bytes``.

        The last scheme is repeated: a bucket that is still oversized at that point contains only
        identical pieces, which one more pass deduplicates.
        """
        refined = self
        while refined.slack:
            refined = replace(refined, slack=refined.slack // _SLACK_DIVISOR)
            yield refined
        yield refined

    def survey(self, batches: Batches) -> Batches:
        """Yield the span and anchor of every piece in each text.

        If an anchor repeats within a batch, one piece keeps salt 0 so that it can match pieces in
        other batches. The rest are salted to avoid skew.
        """
        for batch in batches:
            row_indices, starts, stops, anchors, anchor_repeats = self._cut(
                batch["content"]
            )
            _, first_indices, inverse, counts = np.unique_all(anchors)
            row_ids = batch["number"].to_numpy()[row_indices]
            salts = row_ids + 1
            salts[first_indices] = 0
            columns = {
                "number": row_ids,
                "start": starts,
                "stop": stops,
                "anchor": anchors,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "is_shared": counts[inverse] + anchor_repeats > 1,
                    "salt": salts,
                }
            )

    def split(self, batches: Batches) -> Batches:
        """Re-split pieces from a coarser scheme using this scheme's anchors."""
        for pieces in batches:
            pieces = _match_identical_pieces(pieces)
            yield pieces.filter(pieces["is_copy"])
            pieces = pieces.filter(pc.invert(pieces["is_copy"]))
            yield from _build_piece_batches(pieces, *self._cut(pieces["content"])[:4])

    def sort(self, batches: Batches) -> Batches:
        """Yield the duplicate spans in the pieces, which must be sorted by anchor."""
        for pieces in _rebatch_by_bucket(batches):
            pieces = _match_identical_pieces(pieces)
            yield pieces.filter(pieces["is_repeated"]).select(
                ["number", "start", "stop"]
            )
            unmatched_anchors = pieces["anchor"].filter(
                pc.invert(pieces["is_repeated"])
            )
            needs_sort = pc.and_not(
                pc.is_in(pieces["anchor"], unmatched_anchors), pieces["is_copy"]
            )
            if len(unmatched_anchors):
                yield self._match_suffixes(pieces.filter(needs_sort))

    def _match_suffixes(self, pieces: pa.RecordBatch) -> pa.RecordBatch:
        offsets, content = _get_text_buffers(pieces["content"])
        text = HashedText(content)
        anchors = pieces["anchor"].to_numpy()
        sizes = np.diff(offsets)
        piece_indices, suffix_offsets = _expand_counts(sizes - self.min_bytes + 1)
        starts = offsets[piece_indices] + suffix_offsets

        # Matching suffixes have their anchor at the same offset, so include it in the bucket key.
        hashes = text.substring_hashes(self.min_bytes - self.slack)
        anchor_positions = np.flatnonzero(
            hashes == np.repeat(anchors, sizes)[: len(hashes)]
        )
        anchor_offsets = (
            anchor_positions[np.searchsorted(anchor_positions, starts)] - starts
        )
        buckets = (
            np.unique_inverse(anchors)[1][piece_indices] * (self.slack + 1)
            + anchor_offsets
        )

        suffixes = Suffixes(text, starts, np.broadcast_to(self.min_bytes, len(starts)))
        is_new_match = (
            _equal_neighbours(suffixes, buckets)[0]
            & ~_to_numpy_mask(pieces["is_repeated"])[piece_indices]
        )
        piece_indices = piece_indices[is_new_match]
        suffix_offsets = suffix_offsets[is_new_match]
        is_span_start = (np.diff(piece_indices, prepend=-1) != 0) | (
            np.diff(suffix_offsets, prepend=0) != 1
        )
        positions = pieces["start"].to_numpy()[piece_indices] + suffix_offsets
        spans = {
            "start": positions[is_span_start],
            "stop": positions[np.roll(is_span_start, -1)] + self.min_bytes,
        }
        return pa.record_batch(
            {"number": pieces["number"].take(piece_indices[is_span_start]), **spans}
        )

    def _cut(self, texts: pa.Array) -> np.ndarray:
        """Return each piece's text index, start, stop, anchor and whether the anchor repeats in it."""
        offsets, content = _get_text_buffers(texts)
        overlap = self.min_bytes - 1
        # Force a piece boundary at the start of each text and after its last full-length suffix.
        boundaries = np.sort(np.append(offsets, offsets - overlap))
        parts = [np.empty((5, 0), np.int64)]
        for chunk_start in range(0, len(content) - overlap, _BATCH_SUFFIXES):
            chunk = content[chunk_start : chunk_start + _BATCH_SUFFIXES + overlap]
            in_chunk = slice(
                *np.searchsorted(
                    boundaries, [chunk_start, chunk_start + len(chunk) - overlap]
                )
            )
            starts, stops, anchors, anchor_repeats = self._cut_chunk(
                chunk, boundaries[in_chunk] - chunk_start
            )
            row_indices = (
                np.searchsorted(offsets, starts + chunk_start, side="right") - 1
            )
            shifts = chunk_start - offsets[row_indices]
            columns = np.stack(
                [row_indices, starts + shifts, stops + shifts, anchors, anchor_repeats]
            )
            parts.append(columns[:, stops + chunk_start <= offsets[row_indices + 1]])
        return np.hstack(parts)

    def _cut_chunk(
        self, chunk: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hashes = HashedText(chunk).substring_hashes(self.min_bytes - self.slack)
        anchors = _sliding_minimum(hashes, self.slack + 1)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[boundaries] = True
        starts = np.flatnonzero(is_run_start)
        run_indices, piece_indices = _expand_counts(
            -(-np.diff(starts, append=len(anchors)) // _MAX_PIECE_SUFFIXES)
        )
        starts = starts[run_indices] + piece_indices * _MAX_PIECE_SUFFIXES

        # A piece can match itself only if the anchor is unchanged after its n-gram leaves the window.
        repeat_positions = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
        )
        anchor_repeats = np.zeros(len(starts), bool)
        anchor_repeats[np.searchsorted(starts, repeat_positions, side="right") - 1] = (
            True
        )
        stops = np.append(starts[1:], len(anchors)) + self.min_bytes - 1
        return starts, stops, anchors[starts], anchor_repeats


def _find_shared_pieces(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Collect each text's ``pieces`` whose anchor occurs more than once, omitting texts with none."""
    bucket_size = F.count("*").over(Window.partitionBy("anchor", "salt"))
    return (
        texts.mapInArrow(anchoring.survey, _ANCHOR_STATS_SCHEMA)
        .withColumn("in_bucket", bucket_size)
        .filter("is_shared OR in_bucket > 1")
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop", "anchor"))).alias(
                "pieces"
            )
        )
    )


def _find_repeated_spans(
    pieces: DataFrame, anchoring: Anchoring, bucket_pieces: int
) -> DataFrame:
    """Iteratively split oversized buckets, then sort all buckets to find the duplicate spans."""
    copy_dfs, sortable_dfs = [], []
    for refined in (*anchoring.refinements(), None):
        pieces = stored(pieces)
        copy_dfs.append(pieces.filter("is_copy").select("number", "start", "stop"))
        pieces = pieces.filter("NOT is_copy").withColumn(
            "slack", F.lit(anchoring.slack)
        )
        bucket_sizes = pieces.groupBy("anchor").count()
        hot_anchors = Lookup(
            bucket_sizes.filter(F.col("count") > bucket_pieces).select("anchor"),
            ["anchor"],
        )
        if not (refined and hot_anchors.row_count):
            sortable_dfs.append(pieces)
            break
        sortable_dfs.append(hot_anchors.join(pieces, "left_anti"))
        # Rebalancing co-locates identical pieces while letting Spark split skewed partitions.
        rebalanced = hot_anchors.join(pieces, "left_semi").hint("rebalance", "content")
        pieces = rebalanced.sortWithinPartitions("anchor", "content").mapInArrow(
            refined.split, _PIECES_SCHEMA
        )
        anchoring = refined

    def sort_partition(batches: Batches) -> Batches:
        parts = (
            b.filter(pc.equal(b["slack"], s))
            for b in batches
            for s in b["slack"].unique()
        )
        for slack, group in groupby(parts, lambda part: part["slack"][0].as_py()):
            yield from replace(anchoring, slack=slack).sort(group)

    bucketed = (
        union_all(sortable_dfs)
        .repartition("anchor")
        .sortWithinPartitions("slack", "anchor")
    )
    return union_all([bucketed.mapInArrow(sort_partition, _SPANS_SCHEMA), *copy_dfs])


def _extract_pieces(batches: Batches) -> Batches:
    """Extract the spans listed in ``pieces`` from each text."""
    for batch in batches:
        row_indices = pc.list_parent_indices(batch["pieces"]).to_numpy()
        piece_fields = (
            field.to_numpy() for field in batch["pieces"].flatten().flatten()
        )
        sources = batch.append_column("start", pa.repeat(0, len(batch)))
        sources = sources.append_column("is_repeated", pa.repeat(False, len(batch)))
        yield from _build_piece_batches(sources, row_indices, *piece_fields)


def _build_piece_batches(
    sources: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray,
) -> Batches:
    """Slice pieces from ``sources``, deduplicating each batch's content before the shuffle."""
    offsets, content = _get_text_buffers(sources["content"])
    for batch_start in range(0, len(row_indices), _BATCH_PIECES):
        batch_slice = slice(batch_start, batch_start + _BATCH_PIECES)
        rows, bounds = row_indices[batch_slice], np.stack(
            [starts[batch_slice], stops[batch_slice]]
        )
        start, stop = bounds + sources["start"].to_numpy()[rows]
        # Copy to bytes because PyArrow never releases a memoryview that it has converted.
        contents = [
            content[a:b].tobytes() for a, b in (bounds + offsets[rows]).T.tolist()
        ]
        pieces = {
            "number": sources["number"].take(rows),
            "start": start,
            "stop": stop,
            "anchor": anchors[batch_slice],
            "content": pa.array(contents, pa.binary()),
            "is_repeated": sources["is_repeated"].take(rows),
        }
        yield _match_identical_pieces(pa.record_batch(pieces))


def _match_identical_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Flag identical pieces by sorting only their first suffixes; if those match, all the rest do.

    One piece per group keeps its content for later comparisons. The others are marked ``is_copy``.
    """
    offsets, content = _get_text_buffers(pieces["content"])
    suffixes = Suffixes(HashedText(content), offsets[:-1], np.diff(offsets))
    has_duplicate, is_copy = _equal_neighbours(suffixes, pieces["anchor"].to_numpy())
    columns = {name: pieces[name] for name in ("number", "start", "stop", "anchor")}
    columns["content"] = pc.if_else(is_copy, None, pieces["content"])
    columns["is_repeated"] = has_duplicate | _to_numpy_mask(pieces["is_repeated"])
    return pa.record_batch({**columns, "is_copy": is_copy})


def _equal_neighbours(suffixes: Suffixes, buckets: np.ndarray) -> np.ndarray:
    """Return two masks: suffixes equal to either sorted neighbour, and to their predecessor."""
    order, lcp = suffixes.sort(buckets)
    equals_previous = lcp == suffixes.lengths[order]
    flags = np.empty((2, len(order)), bool)
    flags[:, order] = equals_previous | np.roll(equals_previous, -1), equals_previous
    return flags


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup sorted pieces into batches of bounded size without splitting any bucket."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_PIECES):
            chunk = batch.slice(offset, _BATCH_PIECES)
            anchors = chunk["anchor"].to_numpy()
            if last_bucket_start := int(np.searchsorted(anchors, anchors[-1])):
                yield pa.concat_batches([*pending, chunk[:last_bucket_start]])
                pending = []
            pending.append(chunk[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans and collect them into ``removed``."""
    window = Window.partitionBy("number").orderBy("start")
    previous_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_filter = "FILTER (WHERE reached IS NULL OR start > reached)"
    bounds = (
        spans.withColumn("reached", previous_max_stop)
        .groupBy("number")
        .agg(
            F.expr(f"sort_array(collect_list(start) {gap_filter}) AS start"),
            F.expr(
                f"sort_array(collect_list(reached) {gap_filter}) || array(max(stop)) AS stop"
            ),
        )
    )
    return bounds.select("number", F.arrays_zip("start", "stop").alias("removed"))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``content`` that lie outside ``spans``."""
    starts = F.array_prepend(spans.stop, 0)
    stops = F.array_append(spans.start, F.length(content))
    gaps = F.zip_with(
        starts, stops, lambda start, stop: F.substr(content, start + 1, stop - start)
    )
    # array_join runs in linear time but only accepts strings. The casts preserve the bytes.
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def _get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of non-null ``texts`` and a zero-copy view of their bytes."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, content = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
