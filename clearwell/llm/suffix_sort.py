"""Mergesort suffixes, comparing them with polynomial prefix hashes.

Precomputed prefix hashes allow any two substrings to be tested for equality in constant time (Karp
and Rabin, 1987). A binary search finds the longest common prefix (LCP) of two suffixes, and the next
byte determines their order. Hashes can collide, so the final order is verified against the bytes.

This module runs on executors and is vectorised over the suffixes of many buckets at once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Base of the polynomial hash modulo 2 ** 64. It is odd, so it has a modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_COMPARISON_BATCH_BYTES = 1 << 20

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class HashedText:
    """A byte array with a precomputed polynomial hash for each prefix."""

    def __init__(self, content: np.ndarray) -> None:
        self.content = content
        self._powers = _powers(_HASH_BASE, len(content))
        self._prefixes = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(content * self._powers, out=self._prefixes[1:])

    def substring_hashes(self, length: int) -> np.ndarray:
        """Return a position-independent hash for every substring of ``length`` bytes."""
        hashes = self._prefixes[length:] - self._prefixes[:-length]
        hashes *= _powers(pow(_HASH_BASE, -1, 1 << 64), len(hashes))
        return hashes.view(np.int64)

    def hashed_extension(
        self, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the LCP lengths of the suffixes at ``a`` and ``b``, assuming no hash collisions."""
        scale_a = self._powers[b]
        scale_b = self._powers[a]

        def hash_difference(length: np.ndarray) -> np.ndarray:
            return (
                self._prefixes[a + length] * scale_a
                - self._prefixes[b + length] * scale_b
            )

        lcp = np.zeros(len(a), np.int64)
        expected_difference = hash_difference(lcp)
        for bit in reversed(range(int(max_lengths.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lengths)
            lcp = np.where(
                hash_difference(candidate) == expected_difference, candidate, lcp
            )
        return lcp

    def exact_extension(
        self, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return exact LCP lengths by comparing bytes, in linear rather than logarithmic time."""
        width = int(max_lengths.max(initial=0)) + 1
        suffixes = sliding_window_view(np.pad(self.content, (0, width)), width)
        lcp = np.empty(len(a), np.int64)
        batch_size = _COMPARISON_BATCH_BYTES // width + 1
        for batch_start in range(0, len(a), batch_size):
            batch_slice = slice(batch_start, batch_start + batch_size)
            mismatches = suffixes[a[batch_slice]] != suffixes[b[batch_slice]]
            mismatches[:, -1] = True
            lcp[batch_slice] = mismatches.argmax(axis=1)
        return np.minimum(lcp, max_lengths)


class SuffixArray(NamedTuple):
    """Sorted suffix indices (``order``) and each one's LCP length with its predecessor (``common``)."""

    order: np.ndarray
    common: np.ndarray


class Suffixes(NamedTuple):
    """The suffixes of ``text`` at ``starts``, truncated to the corresponding ``lengths``."""

    text: HashedText
    starts: np.ndarray
    lengths: np.ndarray

    def sort(self, buckets: np.ndarray) -> SuffixArray:
        """Stably sort the suffixes by bucket and then lexicographically.

        The first suffix in each bucket has an LCP length of 0. If a hash collision produces the
        wrong order, the sort is retried with exact byte comparisons.
        """
        order = np.argsort(buckets, kind="stable")
        successors = np.flatnonzero(buckets[order[1:]] == buckets[order[:-1]]) + 1
        bucket_starts = np.arange(len(order))
        bucket_starts[successors] = 0
        bucket_positions = np.arange(len(order)) - np.maximum.accumulate(bucket_starts)

        lcp = np.zeros(len(order), np.int64)
        for lcp_fn in (self.text.hashed_extension, self.text.exact_extension):
            merged = self._mergesort(order, bucket_positions, lcp_fn)
            neighbours = merged[successors - 1], merged[successors]
            is_ordered, lcp[successors] = self._compare(
                *neighbours, self.text.exact_extension
            )
            if is_ordered.all():
                break
        return SuffixArray(merged, lcp)

    def _mergesort(
        self, order: np.ndarray, bucket_positions: np.ndarray, lcp_fn: Extension
    ) -> np.ndarray:
        """Run a bottom-up mergesort on all buckets at once.

        Each suffix in a right run is placed by binary search in the left run. The left run's
        suffixes then fill the remaining slots.
        """
        for level in range(int(bucket_positions.max(initial=0)).bit_length()):
            width = 1 << level
            in_right = (bucket_positions & width) > 0
            right = np.flatnonzero(in_right)
            right_suffixes = order[right]
            left_start = right - bucket_positions[right] % (2 * width)
            ranks = np.zeros(len(right), np.int64)
            for stride in (*(width >> shift for shift in range(1, level + 1)), 1):
                probes = order[left_start + ranks + stride - 1]
                ranks += stride * self._compare(probes, right_suffixes, lcp_fn)[0]
            merged = np.full(len(order), -1)
            merged[right - width + ranks] = right_suffixes
            merged[merged < 0] = order[~in_right]
            order = merged
        return order

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lcp_fn: Extension
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each suffix pair, whether ``left <= right`` and the LCP length."""
        a, b = self.starts[left], self.starts[right]
        length_a = self.lengths[left]
        length_b = self.lengths[right]
        lcp = lcp_fn(a, b, np.minimum(length_a, length_b))
        next_a, next_b = (
            self.text.content.take(start + lcp, mode="clip") for start in (a, b)
        )
        return (lcp == length_a) | ((lcp < length_b) & (next_a < next_b)), lcp


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
