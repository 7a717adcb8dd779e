"""Reassemble multiline CSV records while still reading file splits in parallel.

Whether a line starts inside a quoted field depends on all preceding lines. Each split is therefore
parsed speculatively in a single read, for both start states: outside and inside a quoted field.
The two results for each split then determine the actual start state of the next. Only the lines of
multiline records are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.csv_text import ends_inside_quotes
from clearwell.scale.lookup import join_local_lookup
from clearwell.scale.scratch import stored
from clearwell.settings import RECORD_BYTES

# Pickle the UDF by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_KEYS = ["file_name", "split"]

# Bit-packed parser state of a line: two quote flags, with the count of started records above them.
_ENDS_INSIDE = 1
_STARTS_INSIDE = 2
_STATE_BITS = 2

# Minimum memory needed to collect a line, regardless of its length.
_MIN_LINE_BYTES = 32


def rejoin_lines(lines_df: DataFrame) -> DataFrame:
    """Combine the output of ``read_lines`` into one row per CSV record.

    ``record`` is the index within the file (0 for the header), and ``line_bytes`` keeps embedded
    line breaks. Empty lines between records are dropped. Raises ``ValueError``, before collecting
    any lines, if a file ends inside a quoted field or one exceeds ``spark.clearwell.recordBytes``.
    """
    line_bytes = F.col("line_bytes")
    scan_udf = F.arrow_udf(
        _scan_split_quote_states, "struct<states: array<long>, sizes: array<long>>"
    )
    candidate_states = scan_udf.asNondeterministic()(
        F.xxhash64(*SPLIT_KEYS),
        ends_inside_quotes(line_bytes),
        ends_inside_quotes(F.concat(F.lit(b'"'), line_bytes)),
        line_bytes.isin(b"", b"\r"),
        F.greatest(F.length(line_bytes) + 1, F.lit(_MIN_LINE_BYTES)),
    )
    scanned_df = stored(lines_df.withColumn("guesses", candidate_states))

    resolved_df = (
        join_local_lookup(
            scanned_df, _compute_split_start_states(scanned_df), SPLIT_KEYS
        )
        .withColumn("state", F.expr("guesses.states[int(entry)]"))
        .withColumn("record", F.col("carried") + F.shiftright("state", _STATE_BITS))
    )
    is_multiline = F.col("state").bitwiseAND(_STARTS_INSIDE | _ENDS_INSIDE) > 0
    sorted_lines = F.expr(
        "sort_array(collect_list(struct(split, line, string(line_bytes) AS text)))"
    )
    record_bytes = (
        F.array_join(sorted_lines["text"], "\n").cast("binary").alias("line_bytes")
    )
    multiline_df = (
        resolved_df.filter(is_multiline)
        .groupBy("file_name", "record")
        .agg(record_bytes)
    )
    single_line_df = resolved_df.filter(
        ~is_multiline & ~line_bytes.isin(b"", b"\r")
    ).select(*multiline_df.columns)
    return single_line_df.union(multiline_df)


def _compute_split_start_states(scanned_df: DataFrame) -> pa.Table:
    """Return whether each split starts inside a quoted field, and the record index at that point."""
    max_bytes = RECORD_BYTES.of(scanned_df.sparkSession)

    def build_summary_sql(start_state: int) -> str:
        state = f"guesses.states[{start_state}]"
        size = f"guesses.sizes[{start_state}]"
        records_started = f"shiftright({state}, {_STATE_BITS})"
        is_continuation = f"{state} & {_STARTS_INSIDE} > 0"
        return f"""array(
            max_by({state}, line),
            max_by({size}, line),
            max(if({records_started} = 0 AND {is_continuation}, {size}, 0)),
            min(if({size} > {max_bytes} AND {is_continuation}, {records_started}, NULL)))"""

    # Safe to collect: one row per file split, and the driver already listed those to plan the scan.
    summaries = (
        scanned_df.groupBy(*SPLIT_KEYS)
        .agg(F.expr(f"array({build_summary_sql(0)}, {build_summary_sql(1)})"))
        .toArrow()
    )
    sorted_summaries = sorted(zip(*summaries.to_pydict().values(), strict=True))
    start_states = []
    for file_name, splits in groupby(sorted_summaries, itemgetter(0)):
        in_quotes, record_index, record_start_split, size = 0, -1, 0, 0
        for _, split, summary_by_state in splits:
            start_states.append((file_name, split, in_quotes, record_index))
            last_state, last_size, continuation_size, oversized_record_offset = (
                summary_by_state[in_quotes]
            )
            if in_quotes and size + continuation_size > max_bytes:
                raise _unclosed_quote_error(
                    file_name, record_index, record_start_split, max_bytes
                )
            if oversized_record_offset:
                raise _unclosed_quote_error(
                    file_name, record_index + oversized_record_offset, split, max_bytes
                )
            in_quotes, records_started = (
                last_state & _ENDS_INSIDE,
                last_state >> _STATE_BITS,
            )
            record_start_split, size = (
                (split, last_size)
                if records_started
                else (record_start_split, size + continuation_size)
            )
            record_index += records_started
        if in_quotes:
            raise ValueError(
                f"{file_name} ends inside a quoted field, which record {record_index} opens"
            )
    return pa.table(
        list(zip(*start_states, strict=True)), names=[*SPLIT_KEYS, "entry", "carried"]
    )


def _unclosed_quote_error(
    file_name: str, record_index: int, split_offset: int, max_bytes: int
) -> ValueError:
    return ValueError(
        f"Record {record_index} of {file_name}, from byte {split_offset} or later, has a quoted field that runs on "
        f"for more than {max_bytes} bytes. Close the quote, or raise {RECORD_BYTES.key}"
    )


def _scan_split_quote_states(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Yield each line's parser state for both split start states: outside and inside quotes.

    Each state is paired with the cumulative size of the line's record within the split.
    """
    current_split, running_states = None, None
    for batch in batches:
        split_ids, *line_flags, lengths = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        states, sizes = results = np.empty((2, len(split_ids), 2), np.int64)
        for indices in np.split(
            np.arange(len(split_ids)), np.flatnonzero(np.diff(split_ids)) + 1
        ):
            if split_ids[indices[0]] != current_split:
                current_split = split_ids[indices[0]]
                running_states = [(0, 0), (_ENDS_INSIDE, 0)]
            for start_state, (state, size) in enumerate(running_states):
                states[indices, start_state] = _propagate_quote_state(
                    state, *(flag[indices] for flag in line_flags)
                )
                end_offsets = size + np.cumsum(lengths[indices])
                record_starts = np.where(
                    states[indices, start_state] & _STARTS_INSIDE,
                    0,
                    end_offsets - lengths[indices],
                )
                sizes[indices, start_state] = end_offsets - np.maximum.accumulate(
                    record_starts
                )
            running_states = results[:, indices[-1]].T
        pairs = (
            pa.FixedSizeListArray.from_arrays(values.ravel(), 2) for values in results
        )
        list_arrays = [pair.cast(pa.list_(pa.int64())) for pair in pairs]
        yield pa.StructArray.from_arrays(list_arrays, ["states", "sizes"])


def _propagate_quote_state(
    prev_state: int,
    opens_quote: np.ndarray,
    stays_open: np.ndarray,
    is_empty: np.ndarray,
) -> np.ndarray:
    """Compute the parser states of consecutive lines from the state of the preceding line.

    ``opens_quote`` and ``stays_open`` indicate whether a line ends inside a quoted field when it
    starts outside or inside one, respectively. Each line thus resets, toggles or keeps the state.
    """
    in_quotes = prev_state & _ENDS_INSIDE
    toggle_parity = np.cumsum(opens_quote & ~stays_open) & 1
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(opens_quote)), -1)
    )
    ends_inside = (
        np.where(last_reset >= 0, (opens_quote ^ toggle_parity)[last_reset], in_quotes)
        ^ toggle_parity
    )
    starts_inside = np.append(in_quotes, ends_inside[:-1])
    records_started = (prev_state >> _STATE_BITS) + np.cumsum(
        (starts_inside == 0) & ~is_empty
    )
    return (
        (records_started << _STATE_BITS)
        + starts_inside * _STARTS_INSIDE
        + ends_inside * _ENDS_INSIDE
    )
