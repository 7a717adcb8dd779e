"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and another on non-toxic (``ordinary``) text. Each
window of a document is compressed with both, and its *saving* is the number of bytes saved by using
the toxic dictionary. Held-out documents are used to calibrate the saving threshold for a toxic
window and to fit a logistic regression that maps the counts of such windows to a probability.

Toxic documents consist mostly of non-toxic prose, which would make the two dictionaries similar.
The toxic dictionary is therefore trained only on words that are overrepresented in toxic documents.

An unreliable filter could delete much of a corpus, so scores are scaled by the model's *confidence*:
the probability that it actually separates the classes, estimated on held-out documents.
"""

from __future__ import annotations

import string
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.llm.frames import (
    bounded_sample,
    pack_rows,
    text_or_empty,
    union_all,
    unpack_rows,
)
from clearwell.llm.memory import release_memory
from clearwell.llm.texts import (
    TokenisedTexts,
    splitmix64,
    iter_batch_slices,
    split_words,
)
from clearwell.scale.scratch import stored

_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 32 << 10
_MIN_TRAINING_SAMPLES = 16
_PUNCTUATION = string.punctuation.encode()

# zstandard stores very short inputs uncompressed. This padding makes it compress every window.
_COMPRESSIBLE_TAIL = bytes(32)

# A word is used for the toxic dictionary if one of its byte n-grams occurs in several toxic
# documents and is much more likely there than in non-toxic ones.
_FRAGMENT_BYTES = (4, 6, 8)
_MIN_TOXIC_DOCUMENTS = 4
_MIN_LIKELIHOOD_RATIO = 20

# Number of one-byte bins in the savings histogram. The first bin holds savings of zero or less.
_SAVING_BINS = 16
_THRESHOLD_COUNT = 3
_SHORT_TEXT_WINDOWS = 50
_RIDGE_PENALTY = 0.05

_PASSAGE_WINDOWS = 200
_CHANCE_ALLOWANCE = 2

_BATCH_BYTES = 3 << 20
_FRAGMENT_CHUNKS = 16
_WINDOW_CACHE_SIZE = 1 << 18
_LONG_WINDOW_BYTES = 64

_VOTER_SCHEMA = "toxic binary, ordinary binary, threshold long, coefficients array<double>, evidence double"


@dataclass(frozen=True)
class DictionaryPair:
    """A pair of zstandard dictionaries trained on toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes

    def saving(self) -> Callable[[bytes], int]:
        """Return a function that computes the bytes saved on a window by the toxic dictionary."""
        compress_toxic, compress_non_toxic = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.toxic, self.ordinary)
        )

        def compute_saving(window: bytes) -> int:
            padded = b" " + window + b" " + _COMPRESSIBLE_TAIL
            return len(compress_non_toxic(padded)) - len(compress_toxic(padded))

        return compute_saving


@dataclass(frozen=True)
class CalibratedScorer:
    """A dictionary pair with a fitted threshold and logistic regression coefficients.

    ``evidence`` is the log-likelihood gain over a constant baseline on held-out documents.
    """

    dictionaries: DictionaryPair
    threshold: int
    coefficients: np.ndarray
    evidence: float = 0.0

    def log_odds(self, histograms: np.ndarray) -> np.ndarray:
        """Return the log odds that each text is toxic, given its savings histogram."""
        return _build_features(histograms, self.threshold) @ self.coefficients


@dataclass(frozen=True)
class ToxicityModel:
    """An ensemble of scorers calibrated on different folds. ``voters`` is empty if untrained."""

    voters: tuple[CalibratedScorer, ...]
    window_words: int

    @property
    def confidence(self) -> float:
        """The maximum possible score: 0 if untrained, approaching 1 with enough labels."""
        # Subtract one unit per fitted coefficient, as in the Akaike information criterion (AIC).
        penalised_evidence = sum(
            voter.evidence - len(voter.coefficients) for voter in self.voters
        )
        return float(_sigmoid(penalised_evidence)) if self.voters else 0.0

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that scores non-null texts, using an LRU cache of window results."""
        saving_fns = [voter.dictionaries.saving() for voter in self.voters]

        @lru_cache(_WINDOW_CACHE_SIZE)
        def compute_bins(window: bytes) -> bytes:
            return bytes(_saving_to_bin(saving_fn(window)) for saving_fn in saving_fns)

        def score_texts(texts: pa.Array) -> np.ndarray:
            if not self.voters:
                return np.zeros(len(texts))
            windows = _split_into_windows(
                split_words(texts, _PUNCTUATION), self.window_words
            )
            bin_table = np.frombuffer(
                b"".join(map(compute_bins, windows.vocabulary)), np.uint8
            )
            # Languages written without spaces produce long, unique windows that would fill memory.
            if sum(map(len, windows.vocabulary)) > _LONG_WINDOW_BYTES * len(
                windows.vocabulary
            ):
                compute_bins.cache_clear()
            voter_bins = zip(
                self.voters, bin_table.reshape(-1, len(saving_fns)).T, strict=True
            )
            passages, text_starts = _split_into_passages(windows)
            text_log_odds = passage_log_odds = 0
            for voter, bins in voter_bins:
                histograms = _build_histograms(passages, bins)
                text_log_odds += voter.log_odds(
                    np.add.reduceat(histograms, text_starts)
                ) / len(saving_fns)
                passage_log_odds += voter.log_odds(histograms) / len(saving_fns)
            # Correct for multiple comparisons: more passages make a false positive more likely.
            penalty = _CHANCE_ALLOWANCE * np.log(
                np.diff(text_starts, append=len(passage_log_odds))
            )
            log_odds = np.maximum(
                text_log_odds,
                np.maximum.reduceat(passage_log_odds, text_starts) - penalty,
            )
            return np.where(
                windows.lengths > 0, self.confidence * _sigmoid(log_odds), 0.0
            )

        return score_texts

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text is toxic, without a shuffle.

        Passages are also scored individually, so a long clean text cannot dilute a toxic paragraph.
        Null texts and texts without words score 0, as do all texts if the model is untrained.
        Identical texts and duplicate rows get the same score, and empty input returns no rows.
        An existing ``score`` column is replaced, and all other columns are preserved.
        """

        @F.arrow_udf("double")
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_texts = self.scorer()
            for texts in batches:
                scores = [
                    score_texts(texts[span])
                    for span in iter_batch_slices(texts, _BATCH_BYTES)
                ]
                yield pa.array(np.concatenate([np.empty(0), *scores]))
            del score_texts
            release_memory()

        return unpack_rows(
            pack_rows(docs, score=score_udf(text_or_empty(text_column))),
            score=F.col("score"),
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged.

        If there were too few labels for any score to reach the threshold, warn and return all rows.
        """
        if not self.voters or self.confidence < min(threshold, 1):
            warnings.warn(
                "Too few labels to tell toxic texts; all are kept", stacklevel=2
            )
            return docs
        scored = self.score(pack_rows(docs, text=text_or_empty(text_column)))
        return unpack_rows(scored.filter(F.col("score") < threshold))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    window_words: int = 1,
    folds: int = 3,
    sample_documents: int = 4000,
    sample_bytes: int = 12 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train and calibrate a model on the documents labelled 1 (toxic) or 0 in ``labels``.

    Each class is randomly sampled to at most ``sample_documents`` distinct, untruncated texts and
    ``sample_bytes`` bytes. Null labels and ids are ignored, and a text with both labels counts as an
    example of each class. A window has ``window_words`` words; the default suits single-word abuse.
    The model is left untrained unless each class has a text with at least one word.
    """
    if window_words < 1 or folds < 2:
        raise ValueError("window_words must be at least 1, and folds at least 2")
    join_key = F.col(quoted(id_column)).alias("id")
    valid_labels = labels.select(
        join_key, F.col(quoted(label_column)).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    prior = valid_labels.agg(F.avg("label")).first()[0] or 0.0

    class_filters = [F.col("label") == label for label in (0, 1)]
    sampled_labels = union_all(
        valid_labels.filter(condition).orderBy(F.xxhash64("id")).limit(sample_documents)
        for condition in class_filters
    )
    texts = docs.select(join_key, text_or_empty(text_column).alias("text"))
    examples = stored(texts.join(F.broadcast(sampled_labels), "id").drop("id"))
    sample = union_all(
        bounded_sample(
            examples.filter(condition),
            F.octet_length("text"),
            sample_documents,
            sample_bytes,
        )
        for condition in class_filters
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            (batch["text"].cast(pa.string()), batch["label"].to_numpy())
            for batch in batches
        ]
        non_toxic, toxic = (
            pa.chunked_array(
                [text.filter(chunk_labels == label) for text, chunk_labels in chunks],
                pa.string(),
            )
            for label in (0, 1)
        )
        chunks.clear()
        toxic = toxic.combine_chunks()
        non_toxic = non_toxic.combine_chunks()
        for voter in fit_toxicity_model(
            toxic, non_toxic, prior, window_words, folds
        ).voters:
            calibration = dict(vars(voter))
            yield pa.RecordBatch.from_pylist(
                [vars(calibration.pop("dictionaries")) | calibration]
            )
        del toxic, non_toxic
        release_memory()

    voter_rows = sample.coalesce(1).mapInArrow(fit_partition, _VOTER_SCHEMA).collect()
    voters = (
        CalibratedScorer(
            DictionaryPair(*dictionaries), threshold, np.array(coefficients), evidence
        )
        for *dictionaries, threshold, coefficients, evidence in voter_rows
    )
    return ToxicityModel(tuple(voters), window_words)


def fit_toxicity_model(
    toxic: pa.Array, non_toxic: pa.Array, prior: float, window_words: int, folds: int
) -> ToxicityModel:
    """Fit a model on sampled texts, where ``prior`` is the toxic fraction of the corpus.

    If there are too few texts for a held-out set, fit one voter on all of them with zero evidence.
    """
    words = split_words(pa.chunked_array([toxic, non_toxic]), _PUNCTUATION)
    windows = _split_into_windows(words, window_words)
    is_toxic = np.arange(len(words.lengths)) < len(toxic)
    is_usable = _deduplicate_by_minhash(words, is_toxic)
    if len(set(is_toxic[is_usable])) < 2:
        return ToxicityModel((), window_words)
    fold_ids = np.cumsum(is_usable) % folds
    splits = [
        (is_usable & (fold_ids != k), is_usable & (fold_ids == k)) for k in range(folds)
    ]
    splits = [
        split
        for split in splits
        if all(len(set(is_toxic[mask])) == 2 for mask in split)
    ]
    splits = splits or [(is_usable, is_usable)]
    word_masks = _select_discriminative_words(
        words, is_toxic, [training for training, _ in splits]
    )

    voters = []
    for (training, held_out), is_discriminative in zip(splits, word_masks, strict=True):
        toxic_mask = np.repeat(training & is_toxic, words.lengths)
        non_toxic_mask = np.repeat(training & ~is_toxic, words.lengths)
        dictionaries = DictionaryPair(
            _train_dictionary(words, toxic_mask & is_discriminative[words.tokens]),
            _train_dictionary(words, non_toxic_mask & ~is_discriminative[words.tokens]),
        )
        window_ids = np.unique(windows.tokens[np.repeat(held_out, windows.lengths)])
        bins, saving_fn = (
            np.zeros(len(windows.vocabulary), np.uint8),
            dictionaries.saving(),
        )
        bins[window_ids] = [
            _saving_to_bin(saving_fn(windows.vocabulary[index]))
            for index in window_ids.tolist()
        ]
        histograms = _build_histograms(windows, bins)[held_out]
        voter = _calibrate(dictionaries, histograms, is_toxic[held_out], prior)
        voters.append(
            replace(voter, evidence=0.0) if (training & held_out).any() else voter
        )
    return ToxicityModel(tuple(voters), window_words)


def _split_into_windows(words: TokenisedTexts, length: int) -> TokenisedTexts:
    """Split each text into non-overlapping windows of ``length`` words. The last may be shorter."""
    if length == 1:
        return words
    window_ids: dict[bytes, int] = {}
    tokens = [
        window_ids.setdefault(b" ".join(text[start : start + length]), len(window_ids))
        for text in _iter_selected_tokens(words, np.ones(len(words.tokens), bool))
        for start in range(0, len(text), length)
    ]
    return TokenisedTexts(
        list(window_ids), np.array(tokens, np.int32), -(-words.lengths // length)
    )


def _split_into_passages(windows: TokenisedTexts) -> tuple[TokenisedTexts, np.ndarray]:
    """Return passages of roughly equal length and the index of each text's first passage."""
    counts = np.maximum(windows.lengths // _PASSAGE_WINDOWS, 1)
    text_starts = np.cumsum(counts) - counts
    lengths = np.repeat(windows.lengths // counts, counts)
    lengths[text_starts] += windows.lengths % counts
    return windows._replace(lengths=lengths), text_starts


def _iter_selected_tokens(
    words: TokenisedTexts, token_mask: np.ndarray
) -> Iterator[list[bytes]]:
    """Yield each text's tokens selected by ``token_mask``, skipping texts with none."""
    boundaries = np.flatnonzero(np.diff(words.owners()[token_mask])) + 1
    vocabulary = np.array(words.vocabulary, dtype=object)
    tokens_by_text = np.split(words.tokens[token_mask], boundaries)
    return (vocabulary[tokens].tolist() for tokens in tokens_by_text if len(tokens))


def _deduplicate_by_minhash(words: TokenisedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask keeping one text per class and MinHash signature, so duplicates cannot dominate."""
    first_by_signature = {}
    for index, tokens in enumerate(np.split(words.tokens, np.cumsum(words.lengths))):
        if len(tokens):
            bigrams = (tokens.astype(np.int64) << 32) + np.roll(tokens, 1)
            signature = np.sort(splitmix64(bigrams))[:3]
            first_by_signature.setdefault((is_toxic[index], signature.tobytes()), index)
    return np.isin(np.arange(len(is_toxic)), list(first_by_signature.values()))


def _iter_byte_ngrams(
    vocabulary: Sequence[bytes], length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and n-gram ids for every n-gram of ``length`` bytes in each space-padded word.

    Results are yielded in chunks, and identical n-grams are always in the same chunk.
    """
    content = b" " + b"  ".join(vocabulary) + b" " * 8
    word_ids = np.repeat(
        np.arange(len(vocabulary), dtype=np.int32), [len(w) + 2 for w in vocabulary]
    )
    within_word = word_ids[: 1 - length] == word_ids[length - 1 :]
    chunk_ids = np.frombuffer(content, np.uint8, len(within_word)) % _FRAGMENT_CHUNKS
    sliding_view = np.ndarray(len(within_word), "<u8", content, strides=1)
    for chunk_id in range(_FRAGMENT_CHUNKS):
        starts = np.flatnonzero(within_word & (chunk_ids == chunk_id))
        ngrams = sliding_view[starts] << np.uint64(64 - 8 * length)
        yield word_ids[starts], np.unique(ngrams, return_inverse=True)[1]


def _document_frequencies(words: TokenisedTexts, text_mask: np.ndarray) -> np.ndarray:
    """Return each word's document frequency among the texts selected by ``text_mask``."""
    counts = np.zeros(len(words.vocabulary), np.int32)
    for tokens in compress(np.split(words.tokens, np.cumsum(words.lengths)), text_mask):
        # NumPy increments a repeated index only once, so each word counts once per text.
        counts[tokens] += 1
    return counts


def _select_discriminative_words(
    words: TokenisedTexts, is_toxic: np.ndarray, subsets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return, per subset, a mask of the words with an n-gram overrepresented in its toxic texts.

    The threshold is capped at the highest word score, so at least one word is always selected.
    """
    class_masks = [(subset & is_toxic, subset & ~is_toxic) for subset in subsets]
    counts = [
        [_document_frequencies(words, mask) for mask in masks] for masks in class_masks
    ]
    ratios = [
        _MIN_LIKELIHOOD_RATIO * toxic.sum() / non_toxic.sum()
        for toxic, non_toxic in class_masks
    ]
    word_scores = np.zeros((len(subsets), len(words.vocabulary)))
    for word_ids, ngram_ids in chain(
        *(_iter_byte_ngrams(words.vocabulary, n) for n in _FRAGMENT_BYTES)
    ):
        for subset_scores, class_counts, ratio in zip(
            word_scores, counts, ratios, strict=True
        ):
            toxic_counts, non_toxic_counts = (
                np.bincount(ngram_ids, count[word_ids]) for count in class_counts
            )
            min_counts = np.maximum(
                ratio * (non_toxic_counts + 0.5), _MIN_TOXIC_DOCUMENTS
            )
            np.maximum.at(
                subset_scores, word_ids, (toxic_counts / min_counts)[ngram_ids]
            )
    return word_scores >= np.minimum(word_scores.max(axis=1, keepdims=True), 1)


def _train_dictionary(words: TokenisedTexts, token_mask: np.ndarray) -> bytes:
    samples = [
        b" " + b" ".join(text) + b" "
        for text in _iter_selected_tokens(words, token_mask)
    ] or [b"   "]
    # The zstandard trainer fails with too few samples, so repeat them to reach the minimum.
    samples *= -(-_MIN_TRAINING_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=64, d=6, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _saving_to_bin(saving: int) -> int:
    return 0 if saving < 0 else min(saving, _SAVING_BINS - 1)


def _build_histograms(windows: TokenisedTexts, bins: np.ndarray) -> np.ndarray:
    nonzero_indices = np.flatnonzero(bins[windows.tokens])
    text_indices = np.searchsorted(
        np.cumsum(windows.lengths), nonzero_indices, side="right"
    )
    counts = np.zeros((len(windows.lengths), _SAVING_BINS), np.int64)
    np.add.at(counts, (text_indices, bins[windows.tokens[nonzero_indices]]), 1)
    counts[:, 0] = windows.lengths - counts.sum(axis=1)
    return counts


def _build_features(histograms: np.ndarray, threshold: int) -> np.ndarray:
    """Return log counts of windows reaching successive thresholds, log length and an intercept."""
    tail_counts = np.cumsum(histograms[:, ::-1], axis=1)[:, ::-1]
    log_counts = np.log1p(tail_counts[:, threshold : threshold + _THRESHOLD_COUNT])
    length = np.log1p(tail_counts[:, 0] / _SHORT_TEXT_WINDOWS)
    return np.column_stack([log_counts, length, np.ones(len(histograms))])


def _calibrate(
    dictionaries: DictionaryPair,
    histograms: np.ndarray,
    is_toxic: np.ndarray,
    prior: float,
) -> CalibratedScorer:
    """Fit the threshold and coefficients that minimise log loss, weighting classes to match ``prior``."""
    toxic_rate = is_toxic.mean()
    weights = np.where(is_toxic, prior / toxic_rate, (1 - prior) / (1 - toxic_rate))

    def log_loss(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, np.where(is_toxic, -1, 1) * log_odds)

    candidates = (
        CalibratedScorer(
            dictionaries,
            threshold,
            _fit_logistic(_build_features(histograms, threshold), is_toxic, weights),
        )
        for threshold in range(1, _SAVING_BINS - _THRESHOLD_COUNT + 1)
    )
    best = min(
        candidates, key=lambda voter: weights @ log_loss(voter.log_odds(histograms))
    )
    # Evidence is unweighted, so shift the log odds from the corpus prior to the sample's base rate.
    sample_log_odds, prior_log_odds = (np.log(p / (1 - p)) for p in (toxic_rate, prior))
    gains = log_loss(sample_log_odds) - log_loss(
        best.log_odds(histograms) + sample_log_odds - prior_log_odds
    )
    return replace(best, evidence=float(gains.sum()))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    penalty = _RIDGE_PENALTY * np.eye(len(coefficients))
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels)) + penalty @ coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
