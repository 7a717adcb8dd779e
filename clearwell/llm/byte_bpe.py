"""Byte-level BPE encoding and decoding, implemented with Spark's higher-order functions.

Text is split into words. Each word starts as an array of byte token ids, and ``aggregate`` applies
the merges in rank order, looking up pairs in a literal map. The most frequent words in a corpus are
encoded once and cached in literal lookup tables; only rare words are encoded inline. Documents are
never shuffled, and no Python runs on the executors.

Spark map lookups are linear scans, so each literal map is stored as an array of small maps,
bucketed by a hash of the key.
"""

from __future__ import annotations

import base64
import heapq
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.llm.frames import pack_rows, text_or_empty, unpack_rows
from clearwell.llm.unicode_classes import to_java_regex, build_latin_1_class
from clearwell.scale.scratch import stored

# Matches contractions, runs of letters, digits or symbols (optional leading space), and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fast path that covers most SPLIT_PATTERN matches without the slower Unicode character classes.
_LETTER = build_latin_1_class(str.isalpha)
_NO_LETTER = build_latin_1_class(lambda char: not char.isalpha())
_FAST_PATH_PATTERN = rf" ?{_LETTER}+(?={_NO_LETTER})|[.,](?=[ \n])|"

_PAIR_HASH_FACTOR = 40503

# The lowest ranks account for half of all merges in prose and are cheapest as string replacements.
_EARLY_MERGES = 48

# Words shorter than this are merged as bit-packed cells. From high bits to low, a cell holds the
# rank of the token's merge with the next token, the token's end position, and the token id.
_LONG_WORD_BYTES = 63
_RANK_SHIFT, _PLACE_SHIFT = 32, 24
_NO_MERGE = 1 << 62

# Number of trailing tokens in each window of a long run that are re-encoded with the next window.
_HOLDBACK_TOKENS = 8
_WINDOW_GROWTH = 4
_SHORT_LIST_BYTES = 1 << 14


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary that maps token ids to bytes, and id pairs to their merged id."""

    pieces: tuple[bytes | None, ...]
    merges: Mapping[tuple[int, int], int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a vocabulary from a local file with one base64 token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(piece_b64): int(rank) for piece_b64, _, rank in lines}
        return cls.from_ranks(ranks, pattern)

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Build a vocabulary from a mapping of token bytes to rank.

        ``ranks`` must contain every byte, and longer tokens must be merges of lower-ranked ones.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a rank for every byte")
        pieces_by_rank = {rank: piece for piece, rank in ranks.items()}
        merges = {
            _find_last_merge(piece, ranks): rank
            for piece, rank in ranks.items()
            if piece[1:]
        }
        return cls(
            tuple(map(pieces_by_rank.get, range(max(pieces_by_rank) + 1))),
            merges,
            pattern,
        )

    def encode(
        self,
        docs: DataFrame,
        *,
        text_column: str = "text",
        common_words: int = 1 << 19,
        sample_documents: int = 30_000,
    ) -> DataFrame:
        """Add a ``token_ids`` column, empty for null or empty text. No special tokens are used.

        Up to ``common_words`` words are pre-encoded, chosen by frequency in a random sample of
        about ``sample_documents`` documents. Both settings affect performance only, never the ids.
        Letters and digits follow Unicode 16. Texts and words are never truncated.
        Duplicate rows get the same ids, and empty input returns no rows. Other columns are
        preserved, except that an existing ``token_ids`` column is replaced.
        """
        spark = docs.sparkSession
        pattern = (
            _FAST_PATH_PATTERN + self.pattern
            if self.pattern == SPLIT_PATTERN
            else self.pattern
        )
        words = F.regexp_extract_all(
            text_or_empty(text_column), F.lit(to_java_regex(pattern)), 0
        )
        with ExitStack() as stack:
            table_builders = (
                self._symbol_table,
                self._seam_table,
                self._merge_table,
                self._width_table,
            )
            encode_sql = self._fold(
                *(
                    stack.enter_context(_session_variable(build(spark)))
                    for build in table_builders
                )
            )
            common_df = _find_common_words(docs, words, common_words, sample_documents)
            encoded_df = stored(
                common_df.selectExpr("word", "count", f"{encode_sql} AS ids")
            )
            # Map lookups are faster, while string lookups take a third of the space.
            sorted_df = encoded_df.orderBy(F.desc("count"), "word")
            head_size = common_words // 4
            map_lookup = stack.enter_context(
                _map_lookup_sql(sorted_df.limit(head_size), head_size // 2)
            )
            tail_df = sorted_df.limit(common_words).offset(head_size)
            string_lookup = stack.enter_context(_string_lookup_sql(tail_df, head_size))
            ids_sql = f"coalesce({map_lookup}, {string_lookup}, {encode_sql})"
            token_ids = F.expr(f"flatten(transform(words, word -> {ids_sql}))")
            return unpack_rows(pack_rows(docs, words=words), token_ids=token_ids)

    def decode(self, df: DataFrame, *, ids_column: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` column of concatenated token bytes, which may not be valid UTF-8.

        A null array decodes to null. A null or out-of-vocabulary id fails the job.
        """
        vocab_df = _create_single_value_df(df.sparkSession, self.pieces, pa.binary())
        # array_join runs in linear time but only accepts strings; the casts preserve the bytes.
        with _session_variable(
            vocab_df.select(F.col("value").cast("array<string>"))
        ) as pieces:
            piece_sql = f"coalesce(get({pieces}, id), raise_error('Unknown token id'))"
            decoded = F.expr(
                f"CAST(array_join(transform(ids, id -> {piece_sql}), '') AS BINARY)"
            )
            return unpack_rows(
                pack_rows(df, ids=F.col(quoted(ids_column))), decoded=decoded
            )

    @property
    def _slot_mask(self) -> int:
        return (1 << len(self.pieces).bit_length()) - 1

    def _early_merges(self) -> list[tuple[int, int]]:
        return heapq.nsmallest(_EARLY_MERGES, self.merges, key=self.merges.get)

    def _symbols(self) -> list[int]:
        """Return token ids indexed by code point: the 256 bytes, then the early merges."""
        ids_by_piece = {piece: rank for rank, piece in enumerate(self.pieces)}
        byte_ids = [ids_by_piece[bytes([byte])] for byte in range(256)]
        return byte_ids + [self.merges[pair] for pair in self._early_merges()]

    def _symbol_table(self, spark: SparkSession) -> DataFrame:
        return _create_single_value_df(spark, self._symbols(), pa.int64())

    def _seam_table(self, spark: SparkSession) -> DataFrame:
        """Build a matrix of safe split points: symbol pairs whose boundary no token can span."""
        byte_bigrams = {
            pair for piece in filter(None, self.pieces) for pair in pairwise(piece)
        }
        symbol_bytes = [self.pieces[symbol] for symbol in self._symbols()]
        can_split = [
            [(left[-1], right[0]) not in byte_bigrams for right in symbol_bytes]
            for left in symbol_bytes
        ]
        return _create_single_value_df(spark, can_split, pa.list_(pa.bool_()))

    def _merge_table(self, spark: SparkSession) -> DataFrame:
        """Build a hash table of merge ranks, each stored in the upper 32 bits of a long.

        Entries are keyed by left id alone, since the bucket and left id determine the right id.
        """
        buckets = [[] for _ in range(self._slot_mask + 1)]
        for (left, right), rank in self.merges.items():
            bucket = (left * _PAIR_HASH_FACTOR + right) & self._slot_mask
            buckets[bucket].append((left, rank << _RANK_SHIFT))
        return _create_single_value_df(spark, buckets, pa.map_(pa.int64(), pa.int64()))

    def _width_table(self, spark: SparkSession) -> DataFrame:
        """Build a lookup of each token's length in symbols."""
        widths = [1] * len(self.pieces)
        for left, right in sorted(self.merges, key=self.merges.get)[_EARLY_MERGES:]:
            widths[self.merges[left, right]] = widths[left] + widths[right]
        return _create_single_value_df(spark, widths, pa.int32())

    def _fold(self, symbols: str, can_split: str, merges: str, widths: str) -> str:
        """Build SQL that encodes ``word``. Long words are first split where no merge can cross."""

        def build_rank_sql(left: str, right: str) -> str:
            bucket = f"({left} * {_PAIR_HASH_FACTOR}L + {right}) & {self._slot_mask}"
            return f"coalesce({merges}[{bucket}][{left}], {_NO_MERGE})"

        chars_by_id = {
            token_id: chr(code_point)
            for code_point, token_id in enumerate(self._symbols())
        }

        def to_literal(*ids: int) -> str:
            return f"string(X'{''.join(map(chars_by_id.get, ids)).encode().hex()}')"

        text = "decode(CAST(word AS BINARY), 'ISO-8859-1')"
        for pair in self._early_merges():
            text = (
                f"replace({text}, {to_literal(*pair)}, {to_literal(self.merges[pair])})"
            )

        def build_encode_sql(chars: str, merge_sql: str) -> str:
            return _let_binding_sql(
                "pieces", f"transform({chars}, x -> {symbols}[ascii(x)])", merge_sql
            )

        split_points = f"""filter(sequence(0, size(letters)), cut -> cut IN (0, size(letters))
            OR {can_split}[ascii(letters[cut - 1])][ascii(letters[cut])])"""
        pair_merge = _merge_pairs_sql(build_rank_sql)
        window_merge = f"if(size(pieces) < {_LONG_WORD_BYTES}, {pair_merge}, {_merge_runs_sql(build_rank_sql)})"
        segment_merge = f"if(size(pieces) < {_LONG_WORD_BYTES}, {pair_merge}, {_merge_windows_sql(window_merge, widths)})"
        segment_ids = build_encode_sql(
            _array_slice_sql("letters", "cuts[part]", "stop"), segment_merge
        )
        flattened_ids = f"flatten(transform(slice(cuts, 2, size(cuts)), (stop, part) -> {segment_ids}))"
        short_word_ids = build_encode_sql("letters", pair_merge)
        long_word_ids = _let_binding_sql("cuts", split_points, flattened_ids)
        word_ids = (
            f"if(size(letters) < {_LONG_WORD_BYTES}, {short_word_ids}, {long_word_ids})"
        )
        return _let_binding_sql("letters", f"split({text}, '')", word_ids)


def _merge_pairs_sql(build_rank_sql: Callable[[str, str], str]) -> str:
    """Build SQL that merges one pair per step and looks up only the two newly formed pairs.

    The minimum cell is the leftmost pair with the lowest rank. ``ends`` is a bitmask of cell end
    positions, so counting the set bits below a cell's position gives its array index.
    """
    id_mask = (1 << _PLACE_SHIFT) - 1
    non_rank_mask = (1 << _RANK_SHIFT) - 1
    initial_rank = build_rank_sql("id", "get(pieces, place + 1)")
    initial_cell = f"{initial_rank} + (shiftleft(place, {_PLACE_SHIFT}) + id)"
    merged_id = f"shiftright(best, {_RANK_SHIFT})"
    previous_cell = f"""{build_rank_sql(f"(state.cells[ahead - 1] & {id_mask})", merged_id)}
        | (state.cells[ahead - 1] & {non_rank_mask})"""
    merged_cell = f"""{build_rank_sql(merged_id, "get(state.cells, ahead + 2)")}
        | (state.cells[ahead + 1] & {non_rank_mask - id_mask}) | {merged_id}"""
    trailing_cells = f"slice(state.cells, ahead + 3, {_LONG_WORD_BYTES})"
    cells = f"""if(ahead = 0,
        concat(array({merged_cell}), {trailing_cells}),
        concat(slice(state.cells, 1, ahead - 1), array({previous_cell}, {merged_cell}), {trailing_cells}))"""
    end_bit = f"shiftleft(1L, int(shiftright(best & {non_rank_mask}, {_PLACE_SHIFT})))"
    merge_sql = _let_binding_sql(
        "ahead", f"bit_count(state.ends & ({end_bit} - 1))", cells
    )
    next_state = f"""if(best >= {_NO_MERGE},
        named_struct('cells', state.cells, 'ends', 0L),
        named_struct('cells', {merge_sql}, 'ends', state.ends ^ {end_bit}))"""
    return f"""aggregate(
        pieces,
        named_struct('cells', transform(pieces, (id, place) -> {initial_cell}), 'ends', -1L),
        (state, turn) -> if(state.ends = 0, state, {_let_binding_sql("best", "array_min(state.cells)", next_state)}),
        state -> transform(state.cells, cell -> int(cell & {id_mask})))"""


def _merge_runs_sql(build_rank_sql: Callable[[str, str], str]) -> str:
    """Build SQL that merges all occurrences of the lowest-ranked pair in each step.

    This keeps the number of steps small for periodic runs.
    """
    rank = build_rank_sql("id", "get(ids, place + 1)")
    ranked_pairs = f"transform(ids, (id, place) -> {rank} + place)"
    position = f"int(best & {(1 << _RANK_SHIFT) - 1})"
    merge_sql = f"""binary(replace(
        string(state.listed),
        format_string(' %s  %s ', ids[{position}], ids[{position} + 1]),
        format_string(' %s ', shiftright(best, {_RANK_SHIFT}))))"""
    next_state = f"""if(best >= {_NO_MERGE},
        named_struct('listed', state.listed, 'done', true),
        named_struct('listed', {merge_sql}, 'done', false))"""
    step_sql = _let_binding_sql(
        "ids",
        _deserialise_ids_sql("state.listed"),
        _let_binding_sql("best", f"array_min({ranked_pairs})", next_state),
    )
    return f"""aggregate(
        pieces,
        named_struct('listed', {_serialise_ids_sql("pieces")}, 'done', false),
        (state, turn) -> if(state.done, state, {step_sql}),
        state -> {_deserialise_ids_sql("state.listed")})"""


def _merge_windows_sql(merge_sql: str, widths: str) -> str:
    """Build SQL that encodes a long run in linear time using a sliding window.

    A token sequence is correct if each adjacent pair is the encoding of its own bytes. Each window
    starts at a token held back by the previous window, so if it reproduces that token first, every
    adjacent pair comes from a single window. Otherwise, the whole run is encoded as one window. A
    window that yields too few tokens is retried with a larger width.
    """
    initial_state = {
        "older": "X''",
        "newer": "X''",
        "at": 0,
        "width": _LONG_WORD_BYTES - 1,
        "first": "int(NULL)",
    }

    def build_state_sql(**overrides: str | int) -> str:
        fields = (
            f"'{name}', {overrides.get(name, f'walk.{name}')}" for name in initial_state
        )
        return f"named_struct({', '.join(fields)})"

    emitted_ids = f"slice(ids, 1, size(ids) - {_HOLDBACK_TOKENS})"
    # Each append copies the list, so buffer tokens in a short list and flush it to the long one.
    is_buffer_full = f"length(walk.newer) > {_SHORT_LIST_BYTES}"
    advanced_state = build_state_sql(
        older=f"if({is_buffer_full}, walk.older || walk.newer, walk.older)",
        newer=f"if({is_buffer_full}, X'', walk.newer) || {_serialise_ids_sql(emitted_ids)}",
        at=f"aggregate({emitted_ids}, walk.at, (at, id) -> at + {widths}[id])",
        width=initial_state["width"],
        first=f"element_at(ids, -{_HOLDBACK_TOKENS})",
    )
    final_state = build_state_sql(
        newer=f"walk.newer || {_serialise_ids_sql('ids')}", width=0
    )
    next_state = f"""CASE
        WHEN ids[0] != walk.first THEN {build_state_sql(**initial_state | {"width": "size(pieces)"})}
        WHEN walk.at + walk.width >= size(pieces) THEN {final_state}
        WHEN size(ids) <= {_HOLDBACK_TOKENS} THEN {build_state_sql(width=f"walk.width * {_WINDOW_GROWTH}")}
        ELSE {advanced_state} END"""
    window = _array_slice_sql(
        "pieces", "walk.at", "least(walk.at + walk.width, size(pieces))"
    )
    step_sql = _let_binding_sql(
        "ids", _let_binding_sql("pieces", window, merge_sql), next_state
    )
    # A window is widened fewer times than its tokens have symbols, so 2 * size iterations suffice.
    return f"""aggregate(
        sequence(0, 2 * size(pieces)),
        {build_state_sql(**initial_state)},
        (walk, turn) -> if(walk.width = 0, walk, {step_sql}),
        walk -> {_deserialise_ids_sql("walk.older || walk.newer")})"""


def _serialise_ids_sql(ids: str) -> str:
    """Build SQL that serialises ``ids`` as space-delimited text in a binary value.

    ``aggregate`` copies any non-binary state on every iteration.
    """
    return f"binary(' ' || array_join(CAST({ids} AS ARRAY<STRING>), '  ') || ' ')"


def _deserialise_ids_sql(serialised_ids: str) -> str:
    return f"CAST(split(trim(string({serialised_ids})), '  ') AS ARRAY<INT>)"


def _array_slice_sql(items: str, start: str, stop: str) -> str:
    """Build SQL for a non-empty array slice. Avoids ``slice``, which copies the whole array."""
    return f"transform(sequence({start}, {stop} - 1), place -> {items}[place])"


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def _find_last_merge(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Find the unique id pair that merges into ``piece`` by replaying lower-ranked merges."""
    piece_rank = ranks[piece]
    parts = [piece[start : start + 1] for start in range(len(piece))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, piece_rank) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) >= piece_rank:
            raise ValueError(
                f"The piece {piece!r} does not merge from pieces of lower rank"
            )
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _find_common_words(
    docs: DataFrame, words: Column, limit: int, sample_documents: int
) -> DataFrame:
    sampled_df = docs.sample(min(1.0, sample_documents / max(docs.count(), 1)), seed=0)
    return (
        sampled_df.select(F.explode(words).alias("word"))
        .filter(F.octet_length("word") < _LONG_WORD_BYTES)
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), F.octet_length("word"), "word")
        .limit(limit)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "word")
    )


@contextmanager
def _map_lookup_sql(folded: DataFrame, slots: int) -> Iterator[str]:
    """Yield SQL that looks up the pre-encoded ids of ``word`` in ``folded``, stored as maps."""
    with _hash_lookup_sql(
        folded, slots, "map_from_arrays(entries.word, entries.ids)"
    ) as bucket:
        yield f"{bucket}[word]"


@contextmanager
def _string_lookup_sql(folded: DataFrame, slots: int) -> Iterator[str]:
    """Yield SQL that looks up the pre-encoded ids of ``word`` in ``folded``, stored as strings."""
    # These bytes are safe delimiters because they never occur in UTF-8.
    entry_sep = "string(X'FF')"
    value_sep = "string(X'FE')"
    entry = f"concat({entry_sep}, entry.word, {value_sep}, array_join(entry.ids::ARRAY<STRING>, ' '))"
    with _hash_lookup_sql(
        folded, slots, f"array_join(transform(entries, entry -> {entry}), '')"
    ) as bucket:
        suffix = (
            f"substring_index({bucket}, concat({entry_sep}, word, {value_sep}), -1)"
        )
        ids_sql = "if(listed = '', NULL, split(listed, ' ')::ARRAY<INT>)"
        yield _let_binding_sql(
            "listed", f"substring_index({suffix}, {entry_sep}, 1)", ids_sql
        )


@contextmanager
def _hash_lookup_sql(folded: DataFrame, slots: int, content: str) -> Iterator[str]:
    """Yield SQL that reads the hash bucket for ``word``.

    Each bucket stores ``content`` evaluated over its ``entries``, sorted by descending frequency.
    """
    mask = (1 << max(slots - 1, 0).bit_length()) - 1
    entries_df = folded.selectExpr(
        f"hash(word) & {mask} AS slot", "struct(count, word, ids) AS entry"
    )
    all_buckets_df = folded.sparkSession.range(mask + 1).selectExpr("int(id) AS slot")
    lookup_df = (
        entries_df.unionByName(all_buckets_df, allowMissingColumns=True)
        .groupBy("slot")
        .agg(F.sort_array(F.collect_list("entry"), asc=False).alias("entries"))
        .selectExpr(f"collect_list(struct(slot, {content} AS value)) AS slots")
        .selectExpr("array_sort(slots, (a, b) -> a.slot - b.slot).value AS value")
    )
    with _session_variable(lookup_df) as name:
        yield f"{name}[hash(word) & {mask}]"


def _create_single_value_df(
    spark: SparkSession, items: list | tuple, item_type: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"value": pa.array([items], pa.list_(item_type))})
    )


@contextmanager
def _session_variable(value: DataFrame) -> Iterator[str]:
    """Store a DataFrame's single value in a temporary session variable and yield its name.

    Plans built inside the context embed the value as a literal in Spark's compact binary format.
    Inlined as SQL, a vocabulary would be a hundred thousand expressions to parse, analyse and send
    to each task.
    """
    spark = value.sparkSession
    name = f"clearwell_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} {value.dtypes[0][1]}")
    try:
        spark.sql(f"SET VARIABLE {name} = (SELECT * FROM {{value}})", value=value)
        yield name
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")
