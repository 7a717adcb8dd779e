"""Select which tests a dataset includes: frequent tests, a fixed panel, or all tests.

Selection uses the raw test names, before standardisation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import is_in
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.lookup import Lookup

MIN_TEST_COUNT = 50


class Selection(ABC):
    """A set of tests, matched against the ``test`` column."""

    @abstractmethod
    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose test is in the set."""

    @abstractmethod
    def mark(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``is_selected`` column without dropping any rows."""


class AllTests(Selection):
    """Selects all rows, including those with no test name."""

    def keep(self, df: DataFrame) -> DataFrame:
        return df

    def mark(self, df: DataFrame) -> DataFrame:
        return df.withColumn("is_selected", F.lit(True))


@dataclass(frozen=True)
class ListedTests(Selection):
    """Selects the tests in ``names``, regardless of frequency."""

    names: Sequence[str]

    def keep(self, df: DataFrame) -> DataFrame:
        return df.filter(is_in("test", self.names))

    def mark(self, df: DataFrame) -> DataFrame:
        return df.withColumn("is_selected", is_in("test", self.names).eqNullSafe(True))


class FrequentTests(Selection):
    """Selects the tests whose ``raw_count`` in ``counts_df`` is at least ``min_count``."""

    def __init__(self, counts_df: DataFrame, min_count: int = MIN_TEST_COUNT) -> None:
        self._lookup = Lookup(
            counts_df.filter(F.col("raw_count") >= min_count), ["test"]
        )

    def keep(self, df: DataFrame) -> DataFrame:
        return self._lookup.join(df, "left_semi")

    def keep_with_counts(self, df: DataFrame) -> DataFrame:
        return self._lookup.join(df)

    def mark(self, df: DataFrame) -> DataFrame:
        joined_df = self._lookup.join(df, "left")
        return joined_df.withColumn("is_selected", F.isnotnull("raw_count")).drop(
            "raw_count"
        )


ALL_TESTS = AllTests()


def count_raw_tests(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, weight_col: Column | None = None
) -> DataFrame:
    """Count rows, or sum ``weight_col``, per test name before any filtering or standardisation."""
    return (
        raw.groupBy(F.col("test_definition").alias("test"))
        .agg(
            (F.count("*") if weight_col is None else F.sum(weight_col)).alias(
                "raw_count"
            )
        )
        .filter(F.isnotnull("test") & ~is_in("test", rules.missing_tokens))
    )
