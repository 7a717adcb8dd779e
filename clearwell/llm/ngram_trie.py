"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The first level holds the shard's vocabulary. Each subsequent level holds the children of the
previous level's nodes, grouped by context. Its pointers, the start offsets of each context's
children, are monotone. Its word ids are made monotone by offsetting them by the last value of the
previous context. A child lookup is then one successor search for the word id plus that offset.

Probabilities are quantised to one byte. Each shard is one record batch of a multi-shard Arrow
file, and its arrays are accessed without copying.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from clearwell.llm.elias_fano import EliasFano, encode_elias_fano

# Padding code for n-grams truncated by the end of the text.
NO_WORD = 1

# Dequantisation table. Resolution is highest near 1, and the last entry is 0.
_MIN_LOG2 = -48
_ZERO_PROBABILITY_CODE = 255
PROBABILITIES = np.append(
    np.exp2(_MIN_LOG2 * np.linspace(0, 1, _ZERO_PROBABILITY_CODE) ** 2), 0.0
)


class Smoothing(NamedTuple):
    """Interpolated absolute discounting, where ``strength`` increases backoff for rare contexts.

    ``P(word | context) = share(context, word) + backoff(context) * P(word | shorter context)``
    """

    discount: float = 0.9
    strength: float = 10.0

    def shares(self, counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
        """Return the quantised discounted probability of each n-gram."""
        return _quantise((counts - self.discount) / (context_counts + self.strength))

    def backoffs(
        self, child_counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        """Return each context's quantised backoff weight, given its distinct next-word count."""
        backoff_mass = self.strength + self.discount * child_counts
        return _quantise(backoff_mass / (context_counts + self.strength))


class Level(NamedTuple):
    """The n-grams of one order. ``pointers`` and ``backoffs`` are indexed by context."""

    pointers: EliasFano
    words: EliasFano
    backoffs: np.ndarray
    shares: np.ndarray

    def children(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the child node for each (context, symbol) pair, or -1 if there is none."""
        contexts, symbols, inverse = _factorise_pairs(contexts, symbols)
        is_first = np.diff(contexts, prepend=-1) > 0
        parents = contexts[is_first]
        parent_indices = np.cumsum(is_first) - 1
        starts, stops = (
            self.pointers.take(np.add.outer(parents, [0, 1]).ravel()).reshape(-1, 2).T
        )
        targets = self.words.take(starts)[parent_indices] + symbols + 1
        # A target can exceed a later one only if its word is not a child, so clamping it is safe.
        positions, values = self.words.successor(
            np.minimum.accumulate(targets[::-1])[::-1].copy()
        )
        is_child = (values == targets) & (positions <= stops[parent_indices])
        return np.where(is_child, positions - 1, -1)[inverse]


class Trie(NamedTuple):
    """A shard's vocabulary codes, cumulative unigram counts and higher-order levels."""

    alphabet: EliasFano
    totals: EliasFano
    levels: Sequence[Level]

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up each n-gram, given as a column of word codes.

        Returns the first word's count and, per level, the backoff weight and discounted
        probability. These decode to 1 for an unseen context and 0 for an unseen n-gram.
        """
        codes, inverse = _factorise_codes(ngrams)
        positions, values = self.alphabet.successor(codes)
        known = values == codes
        counts = np.zeros(len(codes), np.int64)
        counts[known] = self.totals.take(positions[known] + 1) - self.totals.take(
            positions[known]
        )
        symbols = np.where(known, positions, -1).astype(np.int32)[inverse]

        shape = len(self.levels), ngrams.shape[1]
        backoffs = np.zeros(shape, np.uint8)
        shares = np.full(shape, _ZERO_PROBABILITY_CODE, np.uint8)
        active, nodes = np.arange(shape[1]), symbols[0]
        for depth, level in enumerate(self.levels):
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            backoffs[depth, active] = level.backoffs[nodes]
            next_symbols = symbols[depth + 1, active]
            active = active[next_symbols >= 0]
            nodes = level.children(
                nodes[next_symbols >= 0], next_symbols[next_symbols >= 0]
            )
            shares[depth, active[nodes >= 0]] = level.shares[nodes[nodes >= 0]]
        return counts[inverse[0]], backoffs, shares

    def as_batch(self) -> pa.RecordBatch:
        """Serialise the trie as a single-row record batch with one column per array."""
        arrays = [*self.alphabet, *self.totals]
        for level in self.levels:
            arrays += [*level.pointers, *level.words, level.backoffs, level.shares]
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        return pa.record_batch(
            columns, names=[str(index) for index in range(len(columns))]
        )


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    smoothing: Smoothing,
) -> Trie:
    """Build a trie from the columns of ``ngrams`` and their ``counts``, summing duplicates.

    ``context_counts`` has one row per context length. It holds the global count of each context
    that is split across shards, and zero for all others.
    """
    alphabet, symbols = _factorise_codes(ngrams)
    rows, nodes, node_count = np.arange(len(counts)), symbols[0], len(alphabet)
    word_counts = np.bincount(nodes, counts, node_count)
    levels = []
    for depth in range(1, len(ngrams)):
        has_word = ngrams[depth, rows] != NO_WORD
        rows, contexts = rows[has_word], nodes[has_word]
        parents, words, nodes = _factorise_pairs(contexts, symbols[depth, rows])
        ngram_counts = np.bincount(nodes, counts[rows])
        child_counts, totals = (
            np.bincount(parents, weights, node_count)
            for weights in (None, ngram_counts)
        )
        is_split = context_counts[depth - 1, rows] > 0
        totals[contexts[is_split]] = context_counts[depth - 1, rows[is_split]]

        deltas = np.where(
            np.diff(parents, prepend=-1) > 0, words + 1, np.diff(words, prepend=0)
        )
        values = smoothing.backoffs(child_counts, totals), smoothing.shares(
            ngram_counts, totals[parents]
        )
        levels.append(
            Level(
                _encode_cumulative_sum(child_counts),
                _encode_cumulative_sum(deltas),
                *values,
            )
        )
        node_count = len(words)
    return Trie(
        encode_elias_fano(alphabet), _encode_cumulative_sum(word_counts), levels
    )


def empty_trie(order: int) -> Trie:
    """Return a trie of the given order with no n-grams."""
    empty = np.empty((order, 0), np.int64)
    return build_trie(empty, empty[0], empty, Smoothing())


@contextmanager
def trie_writer(location: str, order: int) -> Iterator[Callable[[int, Trie], None]]:
    """Yield a function that writes tries at increasing batch indices, padding with empty tries.

    Writes to a temporary path first, so a failed task leaves no partial file at ``location``.
    """
    fs, path = _resolve_file_system(location)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    empty_batch = empty_trie(order).as_batch()
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, empty_batch.schema
    ) as writer:

        def write_trie(batch_index: int, trie: Trie) -> None:
            for _ in range(writer.stats.num_record_batches, batch_index):
                writer.write(empty_batch)
            writer.write(trie.as_batch())

        yield write_trie
    fs.move(temp_path, path)


def open_trie(location: str, batch_index: int) -> Trie | None:
    """Memory-map the trie at ``batch_index``, or return None if that is past the end of the file.

    Object stores do not support memory mapping, so only the requested trie is read from them.
    """
    fs, path = _resolve_file_system(location)
    with fs.open_input_file(path) as source:
        reader = pa.ipc.open_file(source)
        if batch_index >= reader.num_record_batches:
            return None
        arrays = (column.values.to_numpy() for column in reader.get_batch(batch_index))
    alphabet, totals, *pairs = zip(arrays, arrays, strict=True)
    levels = [
        Level(EliasFano(*pointers), EliasFano(*words), *values)
        for pointers, words, values in zip(
            pairs[::3], pairs[1::3], pairs[2::3], strict=True
        )
    ]
    return Trie(EliasFano(*alphabet), EliasFano(*totals), levels)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return LocalFileSystem(use_mmap=True), location.removeprefix(
            "file:"
        ).removeprefix("//")
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _factorise_codes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes, and ``ngrams`` encoded as indices into them."""
    encoded = pa.array(ngrams.ravel()).dictionary_encode()
    codes, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return codes, inverse.astype(np.int32)[encoded.indices.to_numpy()].reshape(
        ngrams.shape
    )


def _factorise_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs as two arrays, and each input pair's index into them."""
    width = int(second.max(initial=0)).bit_length()
    pairs, inverse = _unique_with_inverse(first.astype(np.int64) << width | second)
    return pairs >> width, pairs & ((1 << width) - 1), inverse


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique`` with its inverse, 3x faster by sorting packed (value, index) pairs."""
    width = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + width > 63:
        return np.unique(values, return_inverse=True)
    packed = values.astype(np.int64) << width | np.arange(len(values))
    packed.sort()
    is_new = np.diff(packed >> width, prepend=-1) > 0
    inverse = np.empty(len(values), np.int32)
    inverse[packed & ((1 << width) - 1)] = np.cumsum(is_new, dtype=np.int32) - 1
    return packed[is_new] >> width, inverse


def _encode_cumulative_sum(deltas: np.ndarray) -> EliasFano:
    return encode_elias_fano(np.append(0, np.cumsum(deltas.astype(np.int64))))


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    scaled = np.sqrt(np.clip(np.log2(probabilities) / _MIN_LOG2, 0, 1))
    return np.rint(scaled * (_ZERO_PROBABILITY_CODE - 1)).astype(np.uint8)
