"""Partitioned Elias-Fano encoding of non-decreasing integers (Ottaviano and Venturini, 2014).

Each value's low bits are stored verbatim and its high bits in unary, using about
``2 + log2(range / count)`` bits per value. The sequence is encoded in pages. A page directory lets
lookups skip directly to the relevant page, so only the requested pages are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_PAGE_BITS = 12
_PAGE_SIZE = 1 << _PAGE_BITS

# Low bits are read with one unaligned 64-bit load, which may start up to seven bits early.
_MAX_LOW_BITS = 56


class EliasFano(NamedTuple):
    """An Elias-Fano sequence stored as encoded ``pages`` and a page ``directory``.

    The directory holds each page's first and last value, size, low-bit width and byte range.
    """

    directory: np.ndarray
    pages: np.ndarray

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``, which must be in ascending order."""
        values = np.empty(len(positions), np.int64)
        page_ends = np.arange(
            _PAGE_SIZE - 1, len(self.directory) // 6 * _PAGE_SIZE, _PAGE_SIZE
        )
        for page, query_slice in _group_by_page(positions, page_ends):
            values[query_slice] = self._decode(
                page, positions[query_slice] & (_PAGE_SIZE - 1)
            )
        return values

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of the first entry greater than or equal to each target.

        ``targets`` must be in ascending order. Both results are -1 where no such entry exists.
        """
        positions, values = np.full((2, len(targets)), -1, np.int64)
        for page, query_slice in _group_by_page(
            targets, self.directory.reshape(-1, 6)[:, 1]
        ):
            entries = self._decode(page)
            indices = entries.searchsorted(targets[query_slice])
            positions[query_slice], values[query_slice] = (
                page * _PAGE_SIZE + indices,
                entries[indices],
            )
        return positions, values

    def _decode(self, page: int, index: np.ndarray | None = None) -> np.ndarray:
        first_value, _, size, width, start, stop = self.directory.reshape(-1, 6)[
            page
        ].tolist()
        low_bytes = (size * width + 7) // 8
        index = np.arange(size) if index is None else index
        (set_bit_positions,) = (
            np.unpackbits(self.pages[start + low_bytes : stop]).view(bool).nonzero()
        )
        unaligned_words = np.ndarray(low_bytes + 1, "<i8", self.pages, start, strides=1)
        bit_offsets = index * width
        low_bits = (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << width) - 1
        )
        return first_value + ((set_bit_positions[index] - index) << width) + low_bits


def encode_elias_fano(values: np.ndarray) -> EliasFano:
    """Encode ``values``, which must be non-negative and non-decreasing."""
    directory, pages = [], bytearray()
    for page_start in range(0, len(values), _PAGE_SIZE):
        page = values[page_start : page_start + _PAGE_SIZE].astype("<i8")
        offsets = page - page[0]
        width = min((int(offsets[-1]) // len(page) >> 1).bit_length(), _MAX_LOW_BITS)
        offset_bytes = offsets.view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(offset_bytes, axis=1, count=width, bitorder="little")
        set_bit_positions = (offsets >> width) + np.arange(len(page))
        unary = np.zeros(set_bit_positions[-1] + 1, bool)
        unary[set_bit_positions] = True

        byte_start = len(pages)
        pages += (
            np.packbits(low_bits, bitorder="little").tobytes()
            + np.packbits(unary).tobytes()
        )
        directory += [page[0], page[-1], len(page), width, byte_start, len(pages)]
    return EliasFano(
        np.array(directory, np.int64), np.frombuffer(pages + bytes(8), np.uint8)
    )


def _group_by_page(
    sorted_queries: np.ndarray, page_ends: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Yield the index of each queried page with the slice of ``sorted_queries`` that it covers."""
    ranges = pairwise([0, *sorted_queries.searchsorted(page_ends, "right").tolist()])
    return (
        (page, slice(*bounds))
        for page, bounds in enumerate(ranges)
        if bounds[0] < bounds[1]
    )
