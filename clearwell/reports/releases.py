"""Compare two releases of the clean dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.numbers import is_close
from clearwell.scale.scratch import measured
from clearwell.scale.sieve import BloomFilter
from clearwell.scale.tasks import repartition_by_keys
from clearwell.schema import RESULT_KEY, SAMPLE_KEY, SERIES_KEY

COMPARED_COLUMNS = (
    "result",
    "unit",
    "source_year",
    "outlier_flag",
    "latitude",
    "longitude",
)


def release_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row for each result that was ``added``, ``removed`` or ``changed``.

    Results are matched on site, sample type, time and test using null-safe equality. This key is
    unique within a release, so a sample has at most one row per test. Floating-point rounding
    differences are ignored, as are columns present in only one release.
    """
    dtypes = dict(old_df.dtypes)
    value_cols = [
        name for name in COMPARED_COLUMNS if name in dtypes and name in new_df.columns
    ]

    diff_exprs = []
    for name in value_cols:
        old_value = F.col(f"old.{name}")
        new_value = F.col(f"new.{name}")
        is_equal = (
            is_close(old_value, new_value)
            if dtypes[name] == "double"
            else old_value.eqNullSafe(new_value)
        )
        diff_exprs.append(F.when(~is_equal, name))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    output_cols = ("old.result", "old.unit", "new.result", "new.unit")
    return (
        _join_changed_samples(old_df, new_df, value_cols)
        .select(
            *RESULT_KEY,
            change_type.alias("change"),
            F.when(change_type == "changed", F.concat_ws(", ", *diff_exprs)).alias(
                "changed_columns"
            ),
            *(F.col(name).alias(name.replace(".", "_")) for name in output_cols),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def _join_changed_samples(
    old_df: DataFrame, new_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return the full outer join of changed samples, with values in ``old`` and ``new`` structs.

    Uses a union and a window because a join would scatter a sample's results across partitions.
    Co-located results share their site, time and coordinates, which compress well in the shuffle.
    """
    tagged_old_df, tagged_new_df = (
        df.select(*RESULT_KEY, *value_cols, F.lit(is_new).alias("is_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    )
    combined_df = repartition_by_keys(
        _prune_unchanged_samples(tagged_old_df.unionByName(tagged_new_df)),
        SAMPLE_KEY,
        old_df.count() + new_df.count(),
    )
    key_window = Window.partitionBy("sampled_at", *SERIES_KEY)
    is_new = F.col("is_new")
    values = F.struct(*value_cols)
    matched_df = combined_df.select(
        *RESULT_KEY,
        F.when(is_new, values).alias("new"),
        F.collect_list(F.when(~is_new, values)).over(key_window).alias("earlier"),
        F.max(is_new).over(key_window).alias("remains"),
    )
    return matched_df.filter("new IS NOT NULL OR NOT remains").select(
        *RESULT_KEY, F.explode_outer("earlier").alias("old"), "new"
    )


def _prune_unchanged_samples(combined_df: DataFrame) -> DataFrame:
    """Filter out most samples that are identical in both releases.

    The 64-bit checksums of an unchanged sample's old and new rows cancel out. The high and low
    32 bits are summed separately to avoid overflow.
    """
    columns = combined_df.drop("is_new").columns
    # xxhash64 skips nulls, so include a null indicator for each column.
    checksum = F.xxhash64(*columns, *map(F.isnull, columns))
    sign = F.expr("if(is_new, 1, -1)")
    keyed_df = combined_df.withColumn("sample", F.xxhash64(*SAMPLE_KEY))
    checksum_deltas_df = keyed_df.groupBy("sample").agg(
        F.sum(sign * F.shiftrightunsigned(checksum, 32)).alias("high"),
        F.sum(sign * checksum.bitwiseAND(0xFFFFFFFF)).alias("low"),
    )
    changed_samples = measured(
        checksum_deltas_df.filter("high != 0 OR low != 0").select("sample")
    )
    return (
        BloomFilter(changed_samples.table, ["sample"], changed_samples.row_count)
        .within(keyed_df)
        .drop("sample")
    )
