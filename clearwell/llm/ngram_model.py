"""Score texts with a sharded n-gram language model that is too large for a single machine.

All training n-grams are stored in fixed-size shards, each an Elias-Fano trie. N-grams are
partitioned by their first word. If that word is a hot key, too frequent for one shard, its n-grams
are partitioned by their first two words, and so on. Shards are assigned to at most one task per
shuffle partition, and each task writes its shards to a single file in the shared folder.

During scoring, each block of texts sends its distinct n-grams to their shards. The lookup results
are shuffled back to the block, copied to duplicate n-grams and interpolated across adjacent
positions. Only two bounded tables are sent to every task: short codes for frequent words, and
statistics for hot contexts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    text_or_empty,
    union_all,
    with_row_number,
)
from clearwell.llm.ngram_trie import (
    NO_WORD,
    PROBABILITIES,
    Smoothing,
    Trie,
    build_trie,
    empty_trie,
    open_trie,
    trie_writer,
)
from clearwell.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRoute,
    decompress_columns,
    receive_columns,
    serialise_payload,
    compress_columns,
    deserialise_payload,
)
from clearwell.llm.texts import splitmix64, iter_batch_slices, split_words
from clearwell.scale.scratch import create_scratch_folder, scratch_scope, stored
from clearwell.settings import configured

Batches = Iterator[pa.RecordBatch]
Chunks = Iterator[tuple[int, np.ndarray]]

# End-of-text token, also used as the context for the first word of the next text.
END = 0

# Maximum entries, per context length, in each of the two tables sent to every task.
MAX_TABLE_ROWS = 1 << 20

_HASH_BITS = 61
_SLOTS_PER_KEY = 16
_SCORES_SCHEMA = "block long, n_tokens array<long>, n_known array<long>, "
_SCORES_SCHEMA += "base_score array<double>, score array<double>"

# Sentinel outside the range of quantised probability codes. It marks a duplicate n-gram's result,
# whose count field holds the position to copy from.
_REPEAT_MARKER = len(PROBABILITIES)

# Large inputs are scored in this many waves. Each frees its shuffle files before the next starts.
_WAVES = 3
_MIN_WAVE_BLOCKS = 48


class SizingConfig(NamedTuple):
    """Partitioning and size settings. These affect performance but never the scores."""

    block_bytes: int = 6 << 20
    shard_tokens: int = 750_000
    short_codes: int = MAX_TABLE_ROWS
    hop_bits: int = 10


class Lexicon(NamedTuple):
    """Maps the sorted ``hashes`` of frequent words to short ``codes``."""

    hashes: np.ndarray
    codes: np.ndarray

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's short code, falling back to its hash."""
        # Search in sorted order for better CPU cache locality on the large table.
        sort_order = np.argsort(hashes)
        found, positions = _search_sorted(self.hashes, hashes[sort_order])
        codes = hashes.copy()
        codes[sort_order[found]] = self.codes[positions]
        return codes


class HotContexts(NamedTuple):
    """Sorted keys, prefix keys and counts of the frequent contexts that span multiple shards."""

    keys: np.ndarray
    prefixes: np.ndarray
    counts: np.ndarray

    def including(self, *additions: np.ndarray) -> HotContexts:
        """Return a copy merged with ``additions``, given as key, prefix and count arrays."""
        columns = [np.concatenate(pair) for pair in zip(self, additions, strict=True)]
        return HotContexts(*(column[np.argsort(columns[0])] for column in columns))

    def follow(
        self, ngrams: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return each n-gram's partition key: the key of its shortest prefix that is not hot.

        For each context length, also return the indices of the n-grams that start with a hot
        context and the indices of the matching entries in this table.
        """
        keys = _extend_context_keys(0, ngrams[0])
        rows = np.arange(ngrams.shape[1])
        matches = []
        for words in ngrams[1:]:
            found, entries = _search_sorted(self.keys, keys[rows])
            rows = rows[found]
            matches.append((rows, entries))
            keys[rows] = _extend_context_keys(keys[rows], words[rows])
        return keys, matches


@dataclass(frozen=True)
class ShardMetadata:
    """Model metadata sent to tasks. ``folder`` holds one file per task flagged in ``filled``."""

    order: int
    smoothing: Smoothing
    sizing: SizingConfig
    train_tokens: int
    distinct_tokens: int
    busy: HotContexts
    folder: str
    max_tasks: int
    filled: np.ndarray | None = None
    busy_fan_outs: np.ndarray | None = None

    @property
    def route(self) -> ShuffleRoute:
        """The shuffle route that delivers records to the shards."""
        num_shards = self.train_tokens // self.sizing.shard_tokens + 1
        return ShuffleRoute(num_shards, self.sizing.hop_bits, self.max_tasks)

    def _path(self, task: int) -> str:
        return f"{self.folder}/tries-{task:06d}.arrow"

    def count(self, batches: Batches) -> Batches:
        """Count each block's distinct n-grams and route them to their shards."""
        return _run_sequentially(self._count_block, zip(_iter_token_blocks(batches)))

    def build(self, batches: Batches) -> Batches:
        """Write each shard's trie and yield its fan-out (distinct next words) per hot context."""
        if (first_batch := next(batches, None)) is None:
            return
        shards = groupby(receive_columns(chain([first_batch], batches)), itemgetter(0))
        task = first_batch["address"][0].as_py() % self.route.tasks
        with trie_writer(self._path(task), self.order) as write_trie:
            yield from _run_sequentially(partial(self._build_shard, write_trie), shards)

    def ask(self, batches: Batches) -> Batches:
        """Route a lookup request for each n-gram to its shard, skipping duplicates in a block."""
        for batch in batches:
            duplicates = (
                deserialise_payload(payload.as_py())[0] >> 1
                for payload in batch["repeats"]
            )
            blocks = zip(
                batch["block"].to_pylist(),
                _iter_token_blocks([batch]),
                duplicates,
                strict=True,
            )
            yield from _run_sequentially(self._ask_block, blocks)

    def answer(self, batches: Batches, home: ShuffleRoute) -> Batches:
        """Look up n-grams and return their statistics to the requesting blocks via ``home``."""
        backoffs = self.smoothing.backoffs(self.busy_fan_outs, self.busy.counts)
        children, parents = _search_sorted(self.busy.keys, self.busy.prefixes)
        shares = np.zeros(len(self.busy.keys), np.uint8)
        shares[children] = self.smoothing.shares(
            self.busy.counts[children], self.busy.counts[parents]
        )
        return _run_sequentially(
            partial(self._answer_shard, home, backoffs, shares),
            receive_columns(batches),
        )

    def add_up(self, batches: Batches) -> Batches:
        """Aggregate each block's lookup results into per-text scores."""
        return _run_sequentially(
            self._score_block, groupby(receive_columns(batches), itemgetter(0))
        )

    def _count_block(self, tokens: np.ndarray) -> pa.RecordBatch:
        ngrams = _extract_ngrams(tokens, self.order)
        duplicates, originals = _find_repeats(ngrams)
        unique_positions = np.delete(np.arange(len(tokens)), duplicates)
        counts = np.bincount(originals, minlength=len(tokens))[unique_positions] + 1
        ngrams = ngrams.take(unique_positions, axis=1)
        keys, _ = self.busy.follow(ngrams)
        return self.route.send(keys % self.route.destinations, [*ngrams, counts])

    def _build_shard(
        self, write_trie: Callable[[int, Trie], None], shard: int, chunks: Chunks
    ) -> pa.RecordBatch:
        columns = reduce(
            lambda *pair: _sum_by_key(np.hstack(pair)), map(itemgetter(1), chunks)
        )
        ngrams, counts = columns[:-1], columns[-1]
        keys, matches = self.busy.follow(ngrams)
        context_counts = np.zeros((self.order - 1, len(counts)), np.int64)
        longest_hot = np.full(len(counts), -1, np.int32)
        for depth, (rows, entries) in enumerate(matches):
            context_counts[depth, rows], longest_hot[rows] = (
                self.busy.counts[entries],
                entries,
            )
        is_hot = longest_hot >= 0
        branches = _sum_by_key([longest_hot[is_hot], keys[is_hot], counts[is_hot]])
        entries, fan_outs = np.unique(branches[0], return_counts=True)

        trie_index, task = divmod(shard, self.route.tasks)
        write_trie(
            trie_index, build_trie(ngrams, counts, context_counts, self.smoothing)
        )
        return pa.record_batch(
            {"task": [task], "entry": [entries], "fan_out": [fan_outs]}
        )

    def _ask_block(
        self, block: int, tokens: np.ndarray, duplicates: np.ndarray
    ) -> pa.RecordBatch:
        unique = np.delete(np.arange(len(tokens)), duplicates)
        ngrams = _extract_ngrams(tokens, self.order).take(unique, axis=1)
        keys, _ = self.busy.follow(ngrams)
        block_ids = np.broadcast_to(block, len(unique))
        positions = _mark_text_starts(unique, tokens)
        return self.route.send(
            keys % self.route.destinations, [block_ids, positions, *ngrams]
        )

    def _answer_shard(
        self,
        home: ShuffleRoute,
        hot_backoffs: np.ndarray,
        hot_shares: np.ndarray,
        shard: int,
        columns: np.ndarray,
    ) -> pa.RecordBatch:
        block_ids = columns[0]
        positions = columns[1]
        ngrams = columns[2:]
        trie_index, task = divmod(shard, self.route.tasks)
        trie = self.filled[task] and open_trie(self._path(task), trie_index)
        counts, backoffs, shares = (trie or empty_trie(self.order)).look_up(ngrams)
        for depth, (rows, entries) in enumerate(self.busy.follow(ngrams)[1]):
            backoffs[depth, rows] = hot_backoffs[entries]
            if depth:
                shares[depth - 1, rows] = hot_shares[entries]
            else:
                counts[rows] = self.busy.counts[entries]
        return home.send(block_ids, [positions, counts, *backoffs, *shares])

    def _score_block(self, block: int, chunks: Chunks) -> pa.RecordBatch:
        results = reduce(lambda *pair: np.hstack(pair), map(itemgetter(1), chunks))
        result_indices = np.empty(results.shape[1], np.int64)
        result_indices[results[0] >> 1] = np.arange(len(result_indices))
        duplicates, originals = results[:2, results[2] == _REPEAT_MARKER]
        result_indices[duplicates >> 1] = result_indices[originals]
        backoffs, shares = np.split(
            results[2:].astype(np.uint8).take(result_indices, axis=1), 2
        )

        # Position i predicts token i + 1. The last position wraps around to the END at position 0.
        counts = np.roll(results[1, result_indices], -1)
        prob = base_prob = (counts + 0.5) / (
            self.train_tokens + 0.5 * (self.distinct_tokens + 1)
        )
        for offset, pair in enumerate(zip(backoffs, shares, strict=True)):
            backoff, share = (PROBABILITIES[np.roll(codes, offset)] for codes in pair)
            prob = share + backoff * prob

        starts = np.sort(results[0, results[0] & 1 == 1] >> 1)
        terms = {
            "n_tokens": np.ones_like(counts),
            "n_known": np.sign(counts),
            "base_score": np.log10(base_prob),
            "score": np.log10(np.minimum(prob, 1)),
        }
        sums = {
            name: [np.add.reduceat(values, starts)] for name, values in terms.items()
        }
        return pa.record_batch({"block": [block], **sums})


@dataclass(frozen=True)
class NgramModel:
    """A trained, sharded n-gram language model."""

    lexicon: Lexicon
    shards: ShardMetadata

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.shards.train_tokens

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each input row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Texts are tokenised into ASCII-lowercased words plus one end token; a null text has only the
        end token. ``score`` is the text's log10 probability. ``base_score`` is the same under the
        unigram model, with add-0.5 smoothing over the vocabulary and one unknown token.
        Ids are passed through, so they may be null or duplicated. Texts are never truncated, other
        columns are ignored, and an empty input returns no rows.
        """
        shards = self.shards
        projected = docs.select(
            F.col(quoted(id_column)).alias("id"), text_or_empty(text_column)
        )
        texts = projected.toDF("id", "text")
        encode_repeats = partial(_encode_repeats, order=shards.order)
        encoded = _encode_blocks(
            texts, self.lexicon, shards.sizing, repeats=encode_repeats
        )
        blocks, block_count = with_row_number(encoded, "block")
        wave_size = max(math.ceil(block_count / _WAVES), _MIN_WAVE_BLOCKS)
        block_route = ShuffleRoute(
            max(min(wave_size, block_count), 1),
            shards.sizing.hop_bits,
            shards.max_tasks,
        )

        scores = []
        for start in range(0, max(block_count, 1), wave_size):
            wave_blocks = blocks.filter(
                F.col("block").between(start, start + wave_size - 1)
            )
            wave_blocks = wave_blocks.selectExpr(
                f"block - {start} AS block", "tokens", "repeats"
            )
            requests = wave_blocks.mapInArrow(shards.ask, PAYLOAD_SCHEMA)
            by_shard = shards.route.deliver(requests, whole=False)
            results = by_shard.mapInArrow(
                partial(shards.answer, home=block_route), PAYLOAD_SCHEMA
            )
            duplicate_refs = wave_blocks.selectExpr(
                "block AS address", "repeats AS parcel"
            )
            by_block = block_route.deliver(results, duplicate_refs, whole=True)
            with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
                wave_scores = stored(by_block.mapInArrow(shards.add_up, _SCORES_SCHEMA))
            scores.append(wave_scores.withColumn("block", F.col("block") + start))
        per_text = F.arrays_zip("id", "n_tokens", "n_known", "base_score", "score")
        joined = blocks.select("block", "id").join(union_all(scores), "block")
        return joined.select(F.inline(per_text)).withColumnRenamed("id", id_column)


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    *,
    smoothing: Smoothing = Smoothing(),
    sizing: SizingConfig = SizingConfig(),
    text_column: str = "text",
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in ``docs`` and build the sharded tries.

    Rows are not deduplicated, and null texts are treated as empty. With an empty input, every token
    maps to the unknown token and has probability 1. Words are identified by a 61-bit hash.
    The tries are written to scratch files, which tasks must be able to open with PyArrow.
    """
    if order < 2 or not 0 <= smoothing.discount < 1 or smoothing.strength <= 0:
        raise ValueError(
            "order must be at least 2, discount below 1, and strength positive"
        )
    spark = docs.sparkSession
    texts = docs.select(F.lit(0).alias("id"), text_or_empty(text_column).alias("text"))
    folder = create_scratch_folder(spark, "ngrams")
    with scratch_scope(), configured(spark, SHUFFLE_CLEANUP_CONF):
        partial_counts = texts.mapInArrow(
            partial(_count_words, sizing=sizing), "hash long, n long"
        )
        words = stored(partial_counts.groupBy("hash").agg(F.sum("n").alias("n")))
        train_tokens, distinct_tokens, lexicon = _summarise_vocabulary(
            words, sizing.short_codes
        )
        blocks = stored(_encode_blocks(texts, lexicon, sizing).select("tokens"))
        hot_threshold = max(sizing.shard_tokens // 4, train_tokens // MAX_TABLE_ROWS)
        hot_contexts = _find_hot_contexts(words, blocks, lexicon, order, hot_threshold)

        max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        totals = train_tokens, distinct_tokens
        shards = ShardMetadata(
            order, smoothing, sizing, *totals, hot_contexts, folder, max_tasks
        )
        counts = shards.route.deliver(
            blocks.mapInArrow(shards.count, PAYLOAD_SCHEMA), whole=True
        )
        stats_schema = "task long, entry array<long>, fan_out array<long>"
        stats = stored(counts.mapInArrow(shards.build, stats_schema))

        has_file = np.zeros(shards.route.tasks, bool)
        has_file[stats.select("task").distinct().toArrow()["task"].to_numpy()] = True
        shards = replace(
            shards, filled=has_file, busy_fan_outs=_count_fan_outs(stats, hot_contexts)
        )
    return NgramModel(lexicon, shards)


def _count_words(batches: Batches, sizing: SizingConfig) -> Batches:
    for batch in batches:
        for span in iter_batch_slices(batch["text"], sizing.block_bytes):
            words = split_words(batch["text"][span])
            counts = np.append(np.bincount(words.tokens), len(words.lengths))
            yield pa.record_batch(
                {"hash": np.append(_hash_words(words.vocabulary), END), "n": counts}
            )


def _summarise_vocabulary(words: DataFrame, max_codes: int) -> tuple[int, int, Lexicon]:
    """Return the total and distinct token counts, and a lexicon of the most frequent words."""
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct frequencies.
    histogram = words.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    counts, word_counts = (column.to_numpy() for column in histogram.columns)
    cutoff = counts[np.cumsum(word_counts) > min(max_codes, MAX_TABLE_ROWS)].max(
        initial=0
    )
    frequent = words.filter(f"n > {cutoff} AND hash != {END}").toArrow()
    hashes = frequent.sort_by([("n", "descending"), ("hash", "ascending")])[
        "hash"
    ].to_numpy()
    ranks = np.argsort(hashes)
    lexicon = Lexicon(hashes[ranks], (ranks + NO_WORD + 1).astype(np.int32))
    return int(counts @ word_counts), int(word_counts.sum()), lexicon


def _encode_blocks(
    texts: DataFrame,
    lexicon: Lexicon,
    sizing: SizingConfig,
    **encoders: Callable[[np.ndarray], bytes],
) -> DataFrame:
    """Encode each block of whole texts as one row of ids and token codes, with END before each text.

    Each function in ``encoders`` derives an extra binary column from the token codes.
    """

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for span in iter_batch_slices(batch["text"], sizing.block_bytes):
                words = split_words(batch["text"][span])
                codes = lexicon.encode(_hash_words(words.vocabulary))[words.tokens]
                tokens = np.insert(codes, np.cumsum(words.lengths) - words.lengths, END)
                ids = pa.ListArray.from_arrays(
                    [0, len(words.lengths)], batch["id"][span]
                )
                extras = {name: [encoder(tokens)] for name, encoder in encoders.items()}
                yield pa.record_batch(
                    {"id": ids, "tokens": [compress_columns([tokens])], **extras}
                )

    binary_fields = ", ".join(f"{name} binary" for name in ("tokens", *encoders))
    return texts.mapInArrow(encode, f"id array<{texts.dtypes[0][1]}>, {binary_fields}")


def _encode_repeats(tokens: np.ndarray, order: int) -> bytes:
    """Serialise back-references from a block's duplicate n-grams to their first occurrences."""
    duplicates, originals = _find_repeats(_extract_ngrams(tokens, order))
    markers = np.broadcast_to(_REPEAT_MARKER, (2 * (order - 1), len(duplicates)))
    return serialise_payload(
        [_mark_text_starts(duplicates, tokens), originals, *markers]
    )


def _find_repeats(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending positions of duplicate n-grams and where each first occurs.

    Candidates are matched by hash and verified word by word, so a collision can cause a missed
    duplicate but never a false match.
    """
    index_bits = ngrams.shape[1].bit_length()
    packed = reduce(_extend_context_keys, ngrams, 0) << index_bits | np.arange(
        ngrams.shape[1]
    )
    packed.sort()
    matches = np.flatnonzero(np.diff(packed >> index_bits) == 0) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(matches, prepend=-1) > 1, matches - 1, 0)
    )
    pairs = packed[np.stack([matches, run_starts])] & ((1 << index_bits) - 1)
    duplicates, originals = pairs[:, np.argsort(pairs[0])]
    is_equal = (ngrams.take(duplicates, axis=1) == ngrams.take(originals, axis=1)).all(
        axis=0
    )
    return duplicates[is_equal], originals[is_equal]


def _mark_text_starts(positions: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Shift ``positions`` left by one bit and set the low bit where a text starts."""
    return 2 * positions + (tokens[positions] == END)


def _find_hot_contexts(
    words: DataFrame, blocks: DataFrame, lexicon: Lexicon, order: int, threshold: int
) -> HotContexts:
    """Find the contexts that occur more than ``threshold`` times.

    Each multi-word candidate extends a shorter hot context with a hot word.
    """
    hot_words = words.filter(F.col("n") > threshold).toArrow()
    keys = _extend_context_keys(0, lexicon.encode(hot_words["hash"].to_numpy()))
    contexts = HotContexts(*np.empty((3, 0), np.int64))
    contexts = contexts.including(keys, np.zeros_like(keys), hot_words["n"].to_numpy())

    def count_contexts(batches: Batches, busy: HotContexts, length: int) -> Batches:
        for tokens in _iter_token_blocks(batches):
            ngrams = _extract_ngrams(tokens, length)
            keys, (*_, (rows, entries)) = busy.follow(ngrams)
            eligible, _ = _search_sorted(
                busy.keys, _extend_context_keys(0, ngrams[-1, rows])
            )
            eligible = eligible[ngrams[-1, rows[eligible]] != END]
            columns = [
                keys[rows[eligible]],
                busy.keys[entries[eligible]],
                np.ones_like(eligible),
            ]
            yield pa.record_batch(
                list(_sum_by_key(columns)), names=["key", "prefix", "n"]
            )

    for length in range(2, order):
        count_candidates = partial(count_contexts, busy=contexts, length=length)
        hot_df = (
            blocks.mapInArrow(count_candidates, "key long, prefix long, n long")
            .groupBy("key", "prefix")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > threshold)
        )
        contexts = contexts.including(
            *(column.to_numpy() for column in hot_df.toArrow().columns)
        )
    return contexts


def _count_fan_outs(shard_stats: DataFrame, busy: HotContexts) -> np.ndarray:
    """Count each hot context's distinct next words: per-shard fan-outs plus its hot extensions."""
    reported = shard_stats.select(F.inline(F.arrays_zip("entry", "fan_out"))).filter(
        "entry >= 0"
    )
    entries, counts = reported.groupBy("entry").sum("fan_out").toArrow().columns
    fan_outs = np.bincount(
        _search_sorted(busy.keys, busy.prefixes)[1], minlength=len(busy.keys)
    )
    fan_outs[entries.to_numpy()] += counts.to_numpy()
    return fan_outs


def _run_sequentially(
    func: Callable[..., pa.RecordBatch], arguments: Iterable[tuple]
) -> Batches:
    """Apply ``func`` to each tuple in ``arguments``, releasing unused Arrow memory between calls."""
    for result in starmap(func, arguments):
        pa.default_memory_pool().release_unused()
        yield result


def _iter_token_blocks(batches: Batches) -> Iterator[np.ndarray]:
    return (
        decompress_columns(tokens.as_py())[0]
        for batch in batches
        for tokens in batch["tokens"]
    )


def _extract_ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram starting at each token as a column, padded with NO_WORD past a text's end."""
    ngrams = np.stack([np.roll(tokens, -offset) for offset in range(order)])
    for offset in range(2, order):
        ngrams[offset, ngrams[offset - 1] <= NO_WORD] = NO_WORD
    return ngrams


def _sum_by_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the last of ``columns``, grouping by the others."""
    keys = [str(index) for index in range(len(columns) - 1)]
    table = pa.table(list(columns), names=[*keys, "n"])
    sums = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return np.stack([sums[name].to_numpy() for name in (*keys, "n_sum")])


def _hash_words(words: list[bytes]) -> np.ndarray:
    """Hash each word to a value above the range of short codes."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
    return (digests >> np.uint64(64 - _HASH_BITS)).astype(np.int64) | 1 << _HASH_BITS


def _extend_context_keys(keys: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """Return the key of each context extended by one word. The empty context has key 0."""
    return splitmix64(keys ^ words).view(np.int64)


def _search_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in the sorted ``table``, and their table indices."""
    if not len(table):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    num_slots = 1 << (_SLOTS_PER_KEY * len(table)).bit_length()
    if num_slots > len(values):
        positions = np.searchsorted(table[:-1], values)
    else:
        # Keys are hashes, so index by their low bits and binary search only the rare collisions.
        slots = table & (num_slots - 1)
        hash_index = np.zeros(num_slots, np.int64)
        hash_index[slots] = np.where(
            np.bincount(slots)[slots] == 1, np.arange(len(table)), -1
        )
        positions = hash_index[values & (num_slots - 1)]
        collisions = np.flatnonzero(positions < 0)
        positions[collisions] = np.searchsorted(table[:-1], values[collisions])
    found = np.flatnonzero(table[positions] == values)
    return found, positions[found]
