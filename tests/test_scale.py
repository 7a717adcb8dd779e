"""Test that skew-safe operators are exact on either plan and spread hot keys across partitions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clearwell.scale.components import with_connected_component
from clearwell.scale.groups import (
    RunningAggregate,
    exact_quantiles,
    with_global_row_number,
    apply_per_group,
)
from clearwell.scale.hot_keys import find_hot_keys
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import measured
from clearwell.settings import BROADCAST_BYTES, GROUP_ROWS, configured
from clearwell.sources.tables import create_small_dataframe
from tests.support import plan_of, values

NO_COALESCE_CONFIG = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed():
    """Generate rows with two hot keys (one null), a few rare keys, many ties and some null values."""
    rng = random.Random(1)
    keys = ["hot"] * 400 + [None] * 150 + ["a"] * 7 + ["b", "c", "c"]
    rng.shuffle(keys)
    return [
        (
            index,
            key,
            rng.choice([None, 0.0, -0.0, 5.0, 5.0, rng.gauss(0, 9), rng.gauss(0, 9)]),
        )
        for index, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, skewed):
    return create_small_dataframe(spark, skewed, "record_id LONG, key STRING, x DOUBLE")


def get_largest_partition_fraction(df):
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("out")).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_detects_hot_keys(rows, oversized):
    hot_keys = find_hot_keys(rows, ["key"])
    assert {row.key for row in hot_keys.within(rows).collect()} == {"hot", None}
    assert (hot_keys.within(rows).count(), hot_keys.outside(rows).count()) == (550, 10)


def test_long_hot_keys_are_stored_compactly(spark, oversized):
    df = spark.range(100).selectExpr(
        "repeat(string(least(id, 50)), 50000) AS key", "1 AS part"
    )
    hot_keys = find_hot_keys(df, ["key", "part"])
    assert hot_keys.table.toArrow().nbytes < 32
    assert (hot_keys.within(df).count(), hot_keys.outside(df).count()) == (50, 50)


def test_quantiles_are_exact(rows, skewed, any_size):
    fractions = {"least": 0.0, "p10": 0.1, "middle": 0.5, "p97": 0.97, "most": 1.0}
    actual_rows = exact_quantiles(
        rows, ["key"], "x", fractions, size=F.count("*")
    ).collect()

    assert len(actual_rows) == 5
    for key, *quantiles, size in actual_rows:
        group = [x for _, row_key, x in skewed if row_key == key]
        non_null = [x for x in group if x is not None]
        assert size == len(group)
        expected = (
            np.quantile(non_null, [*fractions.values()]) if non_null else [None] * 5
        )
        assert quantiles == pytest.approx(list(expected))


def test_running_aggregates_span_slice_boundaries(rows, skewed, any_size):
    def add_aggregates(df, groups):
        x = F.col("x")
        running_df = groups.scan(
            df,
            F.col("record_id"),
            before=RunningAggregate("sum", x),
            after=RunningAggregate("min", x, "after"),
        )
        return groups.attach_median(
            groups.attach(running_df, top=F.max("x")), "x", "middle"
        )

    actual_rows = values(
        apply_per_group(rows, ["key"], add_aggregates),
        "before",
        "after",
        "top",
        "middle",
    )

    for (index, key, _), actual in zip(skewed, actual_rows, strict=True):
        group = {i: x for i, row_key, x in skewed if row_key == key and x is not None}
        preceding = [x for i, x in group.items() if i < index]
        assert actual == pytest.approx(
            (
                sum(preceding) if preceding else None,
                min((x for i, x in group.items() if i > index), default=None),
                max(group.values(), default=None),
                np.median([*group.values()]) if group else None,
            )
        )


def test_global_row_numbers_follow_sort_order(rows, skewed, any_size):
    row_numbers = values(
        with_global_row_number(rows, -F.col("record_id"), "place"), "place"
    )
    assert row_numbers == list(range(len(skewed), 0, -1))


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    thresholds = {GROUP_ROWS.key: 1000, BROADCAST_BYTES.key: 0}

    def count_preceding_rows(df, groups):
        return groups.scan(df, F.col("id"), out=RunningAggregate("sum", F.lit(1)))

    with configured(spark, thresholds | NO_COALESCE_CONFIG):
        assert (
            get_largest_partition_fraction(
                apply_per_group(skewed_df, ["key"], count_preceding_rows)
            )
            < 0.1
        )
        lookup = Lookup(
            spark.range(-1, 5000).selectExpr("id AS key", "id AS out"), ["key"]
        )
        assert get_largest_partition_fraction(lookup.join(skewed_df, "left")) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(
    spark, rows, oversized, how
):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("a", 2), ("z", 3)], "key STRING, entry INT"
    )
    joined_df = Lookup(lookup_df, ["key"]).join(rows, how)

    assert "SortMergeJoin" in plan_of(joined_df)
    expected_df = rows.join(lookup_df, ["key"], how)
    assert values(joined_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_byte_count_includes_strings_and_arrays(spark):
    df = create_small_dataframe(
        spark, [("é" * 50, [1, 2]), (None, None)], "name STRING, parts ARRAY<LONG>"
    )
    size = measured(df)
    assert (size.row_count, size.byte_count) == (2, 100 + 4 * 8)
    assert measured(df.where("name = 'x'")).byte_count == 0


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain_edges = [(i, i + 1) for i in range(120)]
    star_edges = [(500, leaf) for leaf in range(501, 560)] + [(501, 500), (600, 600)]
    nodes = [*range(121), *range(500, 560), 600, 700]
    labelled_df = with_connected_component(
        create_small_dataframe(spark, [(node,) for node in nodes], "node INT"),
        create_small_dataframe(spark, chain_edges + star_edges, "a INT, b INT"),
    )

    components = pd.DataFrame(labelled_df.collect()).groupby(1)[0].agg(["min", "size"])
    assert sorted(map(tuple, components.values)) == [
        (0, 121),
        (500, 60),
        (600, 1),
        (700, 1),
    ]
