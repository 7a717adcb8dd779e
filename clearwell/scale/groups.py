"""Exact window aggregates and percentiles over groups of any size.

A Spark window or ``percentile`` processes each group in one task. That is fastest for most groups,
but does not scale to hot keys, such as a single logger that produces a third of all rows.
:func:`apply_per_group` therefore runs the same transformation twice: on regular groups with
:class:`WholeGroups`, and on oversized ones with :class:`SlicedGroups`.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.literals import constant
from clearwell.scale.hot_keys import MAX_HOT_KEYS, find_hot_keys, join_nulls_equal
from clearwell.scale.scratch import measured, stored
from clearwell.settings import GROUP_ROWS

_SAMPLES_PER_SLICE = 16

# Maps each running aggregate to its Spark function and a combiner for two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over all rows strictly before or after a row in its group.

    The result is null when the window frame has no non-null values.
    """

    function: Literal["sum", "min", "max"]
    value: Column
    side: Literal["before", "after"] = "before"

    def total(self, value: Column) -> Column:
        """Apply the aggregate function to ``value``."""
        return _RUNNING_AGGREGATES[self.function][0](value)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates."""
        return _RUNNING_AGGREGATES[self.function][1](left, right)

    def over(self, value: Column, keys: Sequence[str], order: str) -> Column:
        """Aggregate ``value`` over the preceding or following rows, according to ``side``."""
        # An unbounded following frame takes quadratic time, so reverse the sort order instead.
        direction = F.asc if self.side == "before" else F.desc
        window = Window.partitionBy(*keys).orderBy(direction(order))
        return self.total(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


@dataclass(frozen=True)
class Groups(ABC):
    """Interface for aggregate and window operations on rows grouped by ``keys``."""

    keys: Sequence[str]

    def subdivided(self, column: str) -> Groups:
        """Return a copy that also groups by a low-cardinality ``column``, such as a year."""
        return replace(self, keys=[*self.keys, column])

    @abstractmethod
    def attach(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""

    @abstractmethod
    def attach_median(self, rows: DataFrame, value: str, output_col: str) -> DataFrame:
        """Add the group's exact median of ``value`` to each row."""

    @abstractmethod
    def quantiles(
        self,
        rows: DataFrame,
        value: str,
        probabilities: Mapping[str, float],
        **aggregates: Column,
    ) -> DataFrame:
        """Return one row per group with exact interpolated quantiles and any extra aggregates."""

    @abstractmethod
    def scan(
        self, rows: DataFrame, order: Column, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates ordered by ``order``, which must be unique within a group."""


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the groups of ``rows``, choosing the strategy by group size.

    ``rows`` is scanned more than once, so it should come from a materialised table.
    """
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return transform(rows, WholeGroups(keys))
    slice_rows = max(
        GROUP_ROWS.of(rows.sparkSession), math.ceil(hot_keys.row_count / MAX_HOT_KEYS)
    )
    regular_df = transform(hot_keys.outside(rows), WholeGroups(keys))
    return regular_df.unionByName(
        transform(hot_keys.within(rows), SlicedGroups(keys, slice_rows))
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    **aggregates: Column,
) -> DataFrame:
    """Compute :meth:`Groups.quantiles` for every group of ``rows``."""
    return apply_per_group(
        rows,
        keys,
        lambda df, groups: groups.quantiles(df, value, probabilities, **aggregates),
    )


def with_global_row_number(
    rows: DataFrame, order: Column, output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order``, to a DataFrame of any size."""

    def count_preceding_rows(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.scan(df, order, _ahead=RunningAggregate("sum", F.lit(1)))

    counted_df = apply_per_group(
        stored(rows.withColumn("_all", F.lit(0))), ["_all"], count_preceding_rows
    )
    row_number = F.expr("CAST(coalesce(_ahead, 0) + 1 AS INT)")
    return counted_df.withColumn(output_col, row_number).drop("_all", "_ahead")


@dataclass(frozen=True)
class WholeGroups(Groups):
    """Strategy for groups that each fit in one task. Successive steps share a single shuffle."""

    def attach(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def attach_median(self, rows: DataFrame, value: str, output_col: str) -> DataFrame:
        return self.attach(rows, **{output_col: F.median(value)})

    def quantiles(
        self,
        rows: DataFrame,
        value: str,
        probabilities: Mapping[str, float],
        **aggregates: Column,
    ) -> DataFrame:
        percentiles = F.percentile(value, constant(list(probabilities.values())))
        quantile_exprs = {
            name: percentiles[index] for index, name in enumerate(probabilities)
        }
        return rows.groupBy(*self.keys).agg(
            *_alias_columns(quantile_exprs | aggregates)
        )

    def scan(
        self, rows: DataFrame, order: Column, **aggregates: RunningAggregate
    ) -> DataFrame:
        result_exprs = {
            name: agg.over(agg.value, self.keys, "_order")
            for name, agg in aggregates.items()
        }
        return rows.withColumn("_order", order).withColumns(result_exprs).drop("_order")


@dataclass(frozen=True)
class SlicedGroups(Groups):
    """Strategy that range-partitions each group into slices of about ``slice_rows`` rows.

    There are at most ``MAX_HOT_KEYS`` groups and about twice as many slices, which bounds the size
    of every table broadcast here.
    """

    slice_rows: int

    def attach(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return self._spread(
            rows, rows.groupBy(*self.keys).agg(*_alias_columns(aggregates)), self.keys
        )

    def attach_median(self, rows: DataFrame, value: str, output_col: str) -> DataFrame:
        return self._spread(
            rows, self.quantiles(rows, value, {output_col: 0.5}), self.keys
        )

    def quantiles(
        self,
        rows: DataFrame,
        value: str,
        probabilities: Mapping[str, float],
        **aggregates: Column,
    ) -> DataFrame:
        totals_df = stored(
            rows.groupBy(*self.keys).agg(
                *_alias_columns({"_n": F.count(value)} | aggregates)
            )
        )
        value_counts_df = (
            rows.filter(F.isnotnull(value))
            .groupBy(*self.keys, F.col(value).cast("double").alias("_value"))
            .agg(F.count("*").alias("_ties"))
        )
        ranked_df = self.scan(
            value_counts_df,
            F.col("_value"),
            _below=RunningAggregate("sum", F.col("_ties")),
        )
        quantiles_df = (
            join_nulls_equal(ranked_df, F.broadcast(totals_df), self.keys, "inner")
            .groupBy(*self.keys, "_n")
            .agg(
                *(
                    _interpolate_quantile(probability).alias(name)
                    for name, probability in probabilities.items()
                )
            )
        )
        joined_df = join_nulls_equal(
            totals_df, F.broadcast(quantiles_df), self.keys, "left"
        )
        return joined_df.select(*self.keys, *probabilities, *aggregates)

    def scan(
        self, rows: DataFrame, order: Column, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Compute running aggregates per slice, then merge in earlier or later slices' totals."""
        sliced_df = self._slice(rows.withColumn("_order", order))
        slice_keys = [*self.keys, "_slice"]
        total_exprs = {}
        carry_exprs = {}
        result_exprs = {}
        for name, aggregate in aggregates.items():
            carry_col = f"_carry_{name}"
            total_exprs[carry_col] = aggregate.total(aggregate.value)
            carry_exprs[carry_col] = aggregate.over(
                F.col(carry_col), self.keys, "_slice"
            )
            within_slice = aggregate.over(aggregate.value, slice_keys, "_order")
            result_exprs[name] = aggregate.combine(F.col(carry_col), within_slice)
        carry_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(*_alias_columns(total_exprs))
            .withColumns(carry_exprs)
        )
        result_df = self._spread(sliced_df, carry_df, slice_keys).withColumns(
            result_exprs
        )
        return result_df.drop("_order", "_slice", *carry_exprs)

    def _slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, a range partition index that increases with ``_order``.

        Boundaries are sampled once and materialised, so task retries assign the same slices.
        """
        materialised = measured(rows)
        samples_per_slice = min(_SAMPLES_PER_SLICE, self.slice_rows)
        window = Window.partitionBy(*self.keys).orderBy("_order")
        boundaries_df = (
            materialised.table.select(*self.keys, "_order")
            .sample(samples_per_slice / self.slice_rows, seed=0)
            .withColumn("_draw", F.row_number().over(window))
            .groupBy(*self.keys)
            .agg(
                F.expr(
                    f"sort_array(collect_list(if(_draw % {samples_per_slice} = 0, _order, NULL))) _cuts"
                )
            )
        )
        sliced_df = self._spread(
            materialised.table, boundaries_df, self.keys
        ).withColumn("_slice", F.lit(0))
        # Binary search for the number of boundaries below the row's sort key, one bit at a time.
        for bit in reversed(
            range((2 * materialised.row_count // self.slice_rows).bit_length())
        ):
            probe_sql = f"_slice + {1 << bit}"
            step_sql = (
                f"if(try_element_at(_cuts, {probe_sql}) < _order, {probe_sql}, _slice)"
            )
            sliced_df = sliced_df.withColumn("_slice", F.expr(step_sql))
        return sliced_df.drop("_cuts")

    @staticmethod
    def _spread(
        rows: DataFrame, summary_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return join_nulls_equal(rows, F.broadcast(stored(summary_df)), keys, "left")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _interpolate_quantile(probability: float) -> Column:
    """Interpolate a group's quantile from its distinct values and the row count below each."""
    position = f"(DOUBLE('{probability}') * (_n - 1))"
    lower = f"max(if(coalesce(_below, 0) <= floor({position}), _value, NULL))"
    upper = f"max(if(coalesce(_below, 0) <= ceil({position}), _value, NULL))"
    weight = f"({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )
