"""Shuffle token-level integers as compressed payloads instead of one Spark row per token.

One row per token would be several times larger than the text. A payload holds everything one batch
sends to one address, in columnar form. When a large number of destinations would make payloads too
small, the shuffle runs in multiple hops, each resolving more bits of the address.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PAYLOAD_SCHEMA = "address long, parcel binary"

_BATCH_ROWS = 1 << 20


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle to ``destinations`` addresses, with a per-hop fan-out of at most ``2 ** hop_bits``.

    The addresses share at most ``max_tasks`` tasks, regardless of how many there are.
    """

    destinations: int
    hop_bits: int
    max_tasks: int

    @property
    def tasks(self) -> int:
        """The number of tasks that unsplit addresses are assigned to, round-robin."""
        return min(self.destinations, self.max_tasks)

    def send(
        self, addresses: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack the rows of ``columns`` into first-hop payloads by address. Runs on executors."""
        return _build_payload_batch([addresses, *columns], self._shifts()[0])

    def deliver(
        self, payloads_df: DataFrame, *direct_dfs: DataFrame, whole: bool
    ) -> DataFrame:
        """Shuffle payloads to their addresses, grouped for :func:`receive_columns`.

        If ``whole`` is true, all payloads for an address go to one task. Otherwise Spark splits
        skewed addresses across tasks. Payloads in ``direct_dfs``, built by
        :func:`serialise_payload`, skip the intermediate hops.
        """
        for shift in self._shifts()[1:]:
            payloads_df = _rebalance_by_address(payloads_df).mapInArrow(
                partial(_forward_payloads, shift=shift), PAYLOAD_SCHEMA
            )
        payloads_df = reduce(DataFrame.unionByName, direct_dfs, payloads_df)
        if whole:
            partition_id = (payloads_df["address"] % self.tasks).cast("int")
            return payloads_df.repartitionById(
                self.tasks, partition_id
            ).sortWithinPartitions("address")
        return _rebalance_by_address(payloads_df)

    def _shifts(self) -> range:
        return range(0, max((self.destinations - 1).bit_length(), 1), self.hop_bits)[
            ::-1
        ]


def receive_columns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each address and its columns in chunks of bounded size. Runs on executors."""
    return ((address, columns[1:]) for address, columns in _iter_chunks(batches))


def serialise_payload(columns: Sequence[np.ndarray]) -> bytes:
    """Serialise ``columns`` as a payload for a single address, which can be assigned later."""
    return compress_columns([np.zeros_like(columns[0]), *columns])


def deserialise_payload(payload: bytes) -> np.ndarray:
    """Decode the output of :func:`serialise_payload`, returning one array row per column."""
    return decompress_columns(payload)[1:]


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns of non-negative integers, one byte plane at a time."""
    header = [len(columns)]
    chunks = []
    compressor = zstandard.ZstdCompressor(1).compressobj()
    for column in columns:
        values = column.astype("<i8")
        if is_sorted := bool((values[1:] >= values[:-1]).all()):
            values[1:] = np.diff(values)
        width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
        header += [is_sorted, width]
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks.append(compressor.compress(plane.copy()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return bytes(header) + b"".join(chunks) + compressor.flush()


def decompress_columns(payload: bytes) -> np.ndarray:
    """Decode the output of :func:`compress_columns`, returning one array row per column."""
    layout = np.frombuffer(payload, np.uint8, 2 * payload[0], 1).reshape(-1, 2).tolist()
    content = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(payload[1 + 2 * payload[0] :])
    )
    planes = np.frombuffer(content, np.uint8).reshape(
        sum(width for _, width in layout), -1
    )
    columns = np.zeros((len(layout), planes.shape[1]), "<i8")
    plane_iter = iter(planes)
    for column, (is_sorted, width) in zip(columns, layout, strict=True):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(plane_iter)
        if is_sorted:
            np.cumsum(column, out=column)
    return columns


def _rebalance_by_address(payloads_df: DataFrame) -> DataFrame:
    return payloads_df.hint("rebalance", "address").sortWithinPartitions("address")


def _build_payload_batch(columns: Sequence[np.ndarray], shift: int) -> pa.RecordBatch:
    addresses = columns[0] >> shift
    bucket_ids = addresses - addresses.min()
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    bounds = pairwise(np.append(0, np.cumsum(np.bincount(bucket_ids))).tolist())
    payloads = {
        int(addresses[order[start]]): compress_columns(
            [column[order[start:stop]] for column in columns]
        )
        for start, stop in bounds
        if start < stop
    }
    arrays = [pa.array(payloads, pa.int64()), pa.array(payloads.values(), pa.binary())]
    return pa.record_batch(arrays, names=["address", "parcel"])


def _forward_payloads(
    batches: Iterator[pa.RecordBatch], shift: int
) -> Iterator[pa.RecordBatch]:
    return (
        _build_payload_batch(columns, shift) for _, columns in _iter_chunks(batches)
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    current_address, buffer, row_count = None, [], 0

    def flush_buffer() -> tuple[int, np.ndarray]:
        columns = np.hstack(buffer)
        buffer.clear()
        return current_address, columns

    for batch in batches:
        for address, payload in zip(
            batch["address"].to_pylist(), batch["parcel"], strict=True
        ):
            if buffer and (address != current_address or row_count >= _BATCH_ROWS):
                yield flush_buffer()
                row_count = 0
            current_address = address
            buffer.append(decompress_columns(payload.as_py()))
            row_count += buffer[-1].shape[1]
    if buffer:
        yield flush_buffer()
