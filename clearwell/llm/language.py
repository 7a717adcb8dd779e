"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. An n-gram vector *binds* its letter vectors by
rotating each by its position and multiplying them element-wise. A text's profile *bundles* its
n-gram vectors by summing them, and a language's prototype bundles all its training texts. The
predicted language is the one whose prototype has the highest cosine similarity to the profile.

Letter vectors depend only on the code point, so any script works without a shared alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.llm.frames import pack_rows, text_or_empty, unpack_rows
from clearwell.llm.texts import as_bytes, splitmix64, iter_batch_slices

UNDETERMINED = "und"

_SEPARATOR_CODE_POINT = ord(" ")
_BATCH_BYTES = 1 << 20
_BATCH_NGRAMS = 4096


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profiles of ``dimensions`` integers, using n-grams of length ``letters``.

    Encoding is case-insensitive, and consecutive non-letters collapse into a single separator.
    """

    dimensions: int = 2048
    letters: int = 3

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or self.letters < 1:
            raise ValueError(
                "dimensions must be a multiple of 64, and letters at least 1"
            )

    def profile(self, texts: Sequence[bytes]) -> np.ndarray:
        """Sum the n-gram vectors of all ``texts``. Returns zeros if they contain no letters."""
        total = np.zeros(self.dimensions, np.int64)
        alphabet, encoded_texts = _encode_characters(texts, self.letters)
        if not encoded_texts:
            return total
        ngrams, counts = _count_ngrams(encoded_texts, self.letters, len(alphabet))
        letter_vectors = self._letter_vectors(alphabet)
        rotated = [
            np.roll(letter_vectors, position, axis=1)
            for position in range(self.letters)
        ]
        for start in range(0, len(counts), _BATCH_NGRAMS):
            batch = slice(start, start + _BATCH_NGRAMS)
            # A set bit represents -1, so element-wise multiplication is an XOR.
            ngram_vectors = rotated[0][ngrams[0][batch]]
            for vectors, char_ids in zip(rotated[1:], ngrams[1:], strict=True):
                ngram_vectors ^= vectors[char_ids[batch]]
            total_weight = counts[batch].sum()
            weights = counts[batch].astype(np.min_scalar_type(total_weight))
            negative_counts = np.einsum(
                "i,ij->j", weights, np.unpackbits(ngram_vectors, axis=1)
            )
            total += total_weight - 2 * negative_counts.astype(np.int64)
        return total

    def _letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        num_words = self.dimensions // 64
        return splitmix64(code_points[:, None] * num_words + np.arange(num_words)).view(
            np.uint8
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier with one L2-normalised prototype for each of ``languages``."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the best-matching language and its cosine similarity, clipped to [0, 1]."""
        profile = self.encoder.profile([text])
        if not self.languages or not profile.any():
            return UNDETERMINED, 0.0
        similarities = self.prototypes @ (profile / np.linalg.norm(profile))
        return self.languages[similarities.argmax()], min(
            max(float(similarities.max()), 0.0), 1.0
        )

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and a ``score`` in [0, 1] to every row, without a shuffle.

        Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if
        the model has no languages. Ties go to the language that sorts first. Texts are never
        truncated, and empty input returns no rows. Input columns are preserved unless they share a
        name with an output column.
        """
        result_type = pa.struct([("language", pa.string()), ("score", pa.float64())])

        @F.arrow_udf("struct<language: string, score: double>")
        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.identify(text) for text in as_bytes(texts)], result_type
            )

        scored = pack_rows(docs, nearest=predict_batch(text_or_empty(text_column)))
        return unpack_rows(
            scored, lang_pred=F.col("nearest.language"), score=F.col("nearest.score")
        )


def train_language_profiles(
    docs: DataFrame,
    encoder: Encoder = Encoder(),
    *,
    max_languages: int = 1000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Train one prototype per language from all of ``docs``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Only partial sums are shuffled. The prototypes are sent to every task, so exceeding
    ``max_languages`` raises ``ValueError``.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                chunks = (
                    list(as_bytes(texts[span]))
                    for span in iter_batch_slices(texts, _BATCH_BYTES)
                )
                if (profile := sum(map(encoder.profile, chunks))).any():
                    yield pa.record_batch(
                        {"language": [language.as_py()], "profile": [profile]}
                    )

    language = F.col(quoted(language_column)).cast("string")
    sums = (
        docs.select(
            language.alias("language"), text_or_empty(text_column).alias("text")
        )
        .dropna()
        .mapInArrow(sum_profiles, "language string, profile array<long>")
        .select("language", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("language", "dimension")
        .agg(F.sum("value").cast("double").alias("value"))
        .limit(max_languages * encoder.dimensions + 1)
        .toArrow()
        .sort_by([("language", "ascending"), ("dimension", "ascending")])
    )
    if sums.num_rows > max_languages * encoder.dimensions:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    prototypes = sums["value"].to_numpy().reshape(-1, encoder.dimensions)
    prototypes = prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(
        encoder, tuple(sums["language"].unique().to_pylist()), prototypes
    )


def _encode_characters(
    texts: Sequence[bytes], min_length: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the alphabet (separator first) and each text that has letters as indices into it."""
    padded = (f" {text.decode(errors='replace').lower()} " for text in texts)
    code_points = [np.frombuffer(text.encode("utf-32-le"), np.int32) for text in padded]
    unique_codes = np.flatnonzero(np.bincount(np.concatenate(code_points)))
    alphabet = np.array(
        [
            _SEPARATOR_CODE_POINT,
            *(code for code in unique_codes.tolist() if chr(code).isalpha()),
        ]
    )
    code_to_id = np.zeros(unique_codes[-1] + 1, np.int64)
    code_to_id[alphabet] = np.arange(len(alphabet))

    encoded_texts = []
    for char_ids in map(code_to_id.take, code_points):
        encoded = char_ids[np.concatenate([[True], (char_ids[1:] | char_ids[:-1]) > 0])]
        if len(encoded) > 1:
            pad_width = min_length - len(encoded)
            encoded_texts.append(
                np.pad(encoded, (0, pad_width)) if pad_width > 0 else encoded
            )
    return alphabet, encoded_texts


def _count_ngrams(
    encoded_texts: Sequence[np.ndarray], length: int, alphabet_size: int
) -> tuple[Sequence[np.ndarray], np.ndarray]:
    """Return the distinct n-grams, as one array of character ids per position, and their counts."""
    windows = [sliding_window_view(encoded, length) for encoded in encoded_texts]
    if alphabet_size**length >= 1 << 63:
        ngrams, counts = np.unique(np.concatenate(windows), axis=0, return_counts=True)
        return ngrams.T, counts
    shape = (alphabet_size,) * length
    keys = np.concatenate(
        [np.ravel_multi_index(tuple(window.T), shape) for window in windows]
    )
    downcast_keys = keys.astype(np.int32) if alphabet_size**length < 1 << 31 else keys
    unique_keys, counts = np.unique(downcast_keys, return_counts=True)
    return np.unravel_index(unique_keys, shape), counts
