"""Bloom filter that prunes non-matching rows before a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.settings import BROADCAST_BYTES

_KEYS_PER_WORD = 4
_ENTRY_BYTES = 16


class BloomFilter:
    """A null-safe Bloom filter on the ``keys`` of a DataFrame with ``row_count`` rows.

    The filter is broadcast and capped at ``spark.clearwell.broadcastBytes``. It has no false
    negatives and a false positive rate of about 1%, which rises once the size cap is reached.
    The key columns of the probe side must have the same types as those of the build side.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], row_count: int) -> None:
        max_words = BROADCAST_BYTES.of(df.sparkSession) // _ENTRY_BYTES
        num_words = max(1, min(row_count // _KEYS_PER_WORD, max_words))
        key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        word = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
        mask = F.expr(" | ".join(bits))
        self._words = df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        self._passes = (word == F.col("_word")) & (
            mask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(F.broadcast(self._words), self._passes, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(F.broadcast(self._words), self._passes, "left_anti")
