"""Executor-side helpers for processing Arrow text batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tokenising needs over ten times the size of the text in memory, so limit the bytes per chunk.
_SPLIT_BYTES = 3 << 20


class TokenisedTexts(NamedTuple):
    """Texts encoded as a flat array of ``tokens`` that index into a shared ``vocabulary``."""

    vocabulary: list[bytes]
    tokens: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)


def iter_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    batch_ids = (np.cumsum(sizes) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenisedTexts:
    """Tokenise non-null ``texts`` into words, lowercasing ASCII letters only.

    Words are delimited by ASCII whitespace and any additional ASCII ``separators``.
    """
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    encoded_chunks = []
    lengths = [np.empty(0, np.int64)]
    for span in iter_batch_slices(texts, _SPLIT_BYTES):
        chunk = texts[span]
        if separators:
            chunk = pa.array(
                [text.translate(translation_table) for text in as_bytes(chunk)]
            ).view(pa.string())
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(chunk))
        is_non_empty = pc.not_equal(pc.binary_length(word_lists.flatten()), 0)
        encoded_chunks.append(
            word_lists.flatten()
            .filter(is_non_empty)
            .cast(pa.binary())
            .dictionary_encode()
        )
        text_indices = (
            pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        )
        lengths.append(np.bincount(text_indices, minlength=len(word_lists)))
    dictionary_type = pa.dictionary(pa.int32(), pa.binary())
    encoded = (
        pa.chunked_array(encoded_chunks, dictionary_type)
        .unify_dictionaries()
        .combine_chunks()
    )
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return TokenisedTexts(
        vocabulary, encoded.indices.to_numpy(), np.concatenate(lengths)
    )


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the raw bytes of each text without validating them as UTF-8."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uniformly distributed values with the SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
