"""Tests that task size and shuffle volume stay small as tables grow. All test data is synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clearwell import MaintainedDataset, release_differences
from clearwell.analysis.chemistry import build_sample_matrix
from clearwell.catalog import QUERIES
from clearwell.functions.literals import constant
from clearwell.operators.dedup import deduplicate
from clearwell.plans.options import DATASET_ONLY
from clearwell.reports.profiling import profile_fields
from clearwell.rules import PANEL_TESTS
from clearwell.scale.scratch import stored
from clearwell.scale.sieve import BloomFilter
from clearwell.schema import INPUT_SCHEMAS, RAW_FIELDS
from clearwell.settings import BROADCAST_BYTES, GROUP_ROWS, configured
from clearwell.sinks.keyed_table import KeyedTable
from clearwell.sources.tables import read_measurements
from tests.events import events_of, shuffled_bytes
from tests.support import (
    VALID_ROW,
    START,
    assert_tables_equal,
    make_dataframe,
    make_late_messages,
    make_raw_measurements,
    save_parquet,
)

ROWS, FILES = 12_000, 12
MINIMAL_OPTIONS = replace(DATASET_ONLY, min_test_count=0)
NO_BROADCAST_CONFIG = {
    BROADCAST_BYTES.key: 1600,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# With these settings, Spark alone would assign all files, or an entire shuffle, to one task.
LOW_PARALLELISM_CONFIG = {
    "spark.sql.files.minPartitionNum": 1,
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    "spark.sql.shuffle.partitions": FILES,
    "spark.clearwell.taskBytes": 20_000,
}

# The target is about 1,000 rows per task, but a plain shuffle would give each task half the input.
FEW_PARTITIONS_CONFIG = {"spark.sql.shuffle.partitions": 2, GROUP_ROWS.key: 500}


def readings(spark):
    """Generate measurements with ten results per sample."""
    return spark.range(ROWS, numPartitions=FILES).withColumns(
        {
            "site": F.expr("concat('SITE ', id div 10)"),
            "sample_type": F.lit("CANAL WATER"),
            "sampled_at": F.expr("TIMESTAMP_NTZ '2020-06-15 10:00:00'"),
            "test": F.get(constant(PANEL_TESTS), F.expr("int(id % 10)")),
            "result": F.expr("5 + id / 1e4"),
            "unit": F.lit("mg/l"),
        }
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    columns = {name: F.lit(VALID_ROW.get(name)) for name in RAW_FIELDS}
    columns |= {"site_label": F.col("site"), "test_definition": F.col("test")}
    columns["measurement_uri"] = F.expr("concat('https://example.invalid/', id)")
    readings(spark).select(
        F.col("id").alias("record_id"),
        F.lit(2020).alias("file_year"),
        *(column.cast("string").alias(name) for name, column in columns.items()),
    ).write.parquet(str(tables_dir / "measurements.parquet"))
    return str(tables_dir)


def make_withdrawals(spark, record_ids):
    defaults = {"revised_at": START, "change_kind": "withdraw"}
    rows = (
        {**defaults, "revision_id": record_id, "record_id": record_id}
        for record_id in record_ids
    )
    return make_dataframe(spark, INPUT_SCHEMAS["result_revisions"], rows)


def tasks(events):
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_shuffled_rows(events):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in tasks(events)
    )


def get_max_buffered_input_rows(events):
    """Return the maximum number of rows a single task read from files to sort or aggregate."""
    buffering_tasks = (task for task in tasks(events) if task["Peak Execution Memory"])
    shuffle_write_tasks = (
        t
        for t in buffering_tasks
        if t["Shuffle Write Metrics"]["Shuffle Records Written"] > 500
    )
    return max(task["Input Metrics"]["Records Read"] for task in shuffle_write_tasks)


def get_max_shuffle_read_rows(events):
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks(events)
    )


@pytest.mark.parametrize(("room", "most"), [(0, ROWS), (1600, ROWS // 15)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, room, most):
    df = spark.range(ROWS).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key % 40 = 0")
    with configured(spark, {BROADCAST_BYTES.key: room}):
        bloom_filter = BloomFilter(keys_df, ["key"], ROWS // 40)

    assert bloom_filter.outside(keys_df).isEmpty()
    assert (
        ROWS - bloom_filter.outside(df).count()
        == bloom_filter.within(df).count()
        <= most
    )


def test_release_diff_shuffles_only_changed_samples(spark):
    old_df = readings(spark).selectExpr(
        "*", "51d AS latitude", "double(NULL) AS longitude"
    )
    swap_exprs = {
        "latitude": F.expr("if(id = 25, longitude, latitude)"),
        "longitude": F.expr("if(id = 25, latitude, longitude)"),
        "result": F.expr("5 + if(id IN (41, 42), 83 - id, id) / 1e4"),
    }
    with events_of(spark) as events:
        diff_rows = release_differences(
            old_df, old_df.where("id != 7").withColumns(swap_exprs)
        ).collect()

    assert sorted((row.site, row.change, row.changed_columns) for row in diff_rows) == [
        ("SITE 0", "removed", None),
        ("SITE 2", "changed", "latitude, longitude"),
        *[("SITE 4", "changed", "result")] * 2,
    ]
    assert count_shuffled_rows(events) < ROWS / 4


def test_revisions_above_broadcast_threshold_do_not_shuffle_full_ledger(
    spark, tables, tmp_path
):
    dataset = MaintainedDataset.create(read_measurements(spark, tables), str(tmp_path))
    with configured(spark, NO_BROADCAST_CONFIG), events_of(spark) as events:
        dataset.apply_revisions(make_withdrawals(spark, range(0, ROWS, 40)))

    assert dataset.read().count() == ROWS - ROWS // 40
    assert count_shuffled_rows(events) < ROWS


def test_dataset_bucketed_by_full_key_still_supports_updates(spark, tmp_path):
    raw_df = make_raw_measurements(spark, {}, {"result_text": "6"})
    MaintainedDataset(spark, str(tmp_path), MINIMAL_OPTIONS, 8, by_sample=False)._fill(
        raw_df
    )
    (tmp_path / "options.json").write_text(
        json.dumps({"min_test_count": 0, "buckets": 8})
    )

    dataset = MaintainedDataset.open(spark, str(tmp_path))
    dataset.merge_late(make_late_messages(spark, {"result_text": "7"}))
    dataset.apply_revisions(make_withdrawals(spark, [0]))

    assert [
        row.result for as_of in (1, 2) for row in dataset.read(as_of).collect()
    ] == [5, 6]


def test_changes_above_broadcast_threshold_do_not_shuffle_full_snapshot(
    spark, tmp_path
):
    df = spark.range(ROWS, numPartitions=2).selectExpr(
        "nullif(id, 0) AS key", "hash(id) AS x"
    )
    is_changed = F.expr("key IS NULL OR key % 40 = 0")
    expected_df = df.withColumn("x", F.when(is_changed, 0).otherwise(F.col("x")))
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.create(0, df.where("key IS DISTINCT FROM 80"))
    table.merge(1, expected_df.where(is_changed), F.expr("key <=> 40"))

    with configured(spark, NO_BROADCAST_CONFIG), events_of(spark) as events:
        actual = table.read().toArrow()

    assert_tables_equal(actual, expected_df.where("key IS DISTINCT FROM 40"))
    assert count_shuffled_rows(events) < ROWS / 4


def test_deduplication_uses_small_input_splits(spark, tables):
    with configured(spark, LOW_PARALLELISM_CONFIG), events_of(spark) as events:
        assert QUERIES["dedup_keep_first"](spark, tables).toArrow().num_rows == ROWS

    assert get_max_buffered_input_rows(events) <= ROWS / 4


def test_sample_matrix_shuffles_unclustered_rows_before_pivoting(spark):
    long_df = stored(readings(spark).drop("id", "unit").repartition(50, "test"))
    with configured(spark, {"spark.sql.files.openCostInBytes": 1 << 30}):
        with shuffled_bytes(spark) as baseline_bytes:
            long_df.repartition("site").toArrow()
        with shuffled_bytes(spark) as pivot_bytes:
            matrix = build_sample_matrix(long_df).toPandas()

    assert matrix.iloc[:, 3:].count(axis=1).tolist() == [10] * (ROWS // 10)
    assert sum(pivot_bytes) < 1.05 * sum(baseline_bytes)


def test_profiling_counts_distinct_values_in_small_tasks(spark, tables):
    with configured(spark, LOW_PARALLELISM_CONFIG), events_of(spark) as events:
        profile_df = profile_fields(read_measurements(spark, tables))
        distinct_counts = {
            row.column_name: row.distinct_count for row in profile_df.collect()
        }

    shuffle_read_counts = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks(events)
    ]
    assert (distinct_counts["measurement_uri"], distinct_counts["site_label"]) == (
        ROWS,
        ROWS // 10,
    )
    assert max(get_max_buffered_input_rows(events), *shuffle_read_counts) <= ROWS / 4
    assert profile_df.sparkSession is spark


@pytest.mark.parametrize("size", [ROWS // 3, ROWS])
def test_deduplication_parallelism_scales_with_row_count(spark, tables, tmp_path, size):
    raw_df = read_measurements(spark, tables).where(f"record_id < {size}")
    save_parquet(raw_df, tmp_path / "measurements.parquet")
    with configured(spark, FEW_PARTITIONS_CONFIG), events_of(spark) as events:
        actual = QUERIES["dedup_keep_first"](spark, str(tmp_path)).toArrow()

    assert get_max_shuffle_read_rows(events) <= 1500
    assert actual.num_rows == size
    assert_tables_equal(actual, QUERIES["dedup_keep_first"](spark, str(tmp_path)))


def test_deduplication_bounds_task_size_for_skewed_key(spark):
    skewed_key = F.expr("if(id % 2 = 0, id, NULL)")
    df = spark.range(ROWS, numPartitions=FILES).withColumn("key", skewed_key)
    with configured(spark, FEW_PARTITIONS_CONFIG), events_of(spark) as events:
        actual = deduplicate(df, ["key"], [F.desc("id")]).toArrow()

    assert get_max_shuffle_read_rows(events) <= 1500
    assert_tables_equal(actual, df.where(f"key IS NOT NULL OR id = {ROWS - 1}"))


def test_large_updates_produce_same_dataset_with_higher_parallelism(
    spark, tables, tmp_path
):
    late_df = make_late_messages(
        spark, *({"site_label": f"SITE {index % 3000}"} for index in range(4000))
    )

    def build_updated_dataset(path):
        dataset = MaintainedDataset.create(read_measurements(spark, tables), str(path))
        dataset.merge_late(stored(late_df))
        dataset.apply_revisions(stored(make_withdrawals(spark, range(0, ROWS, 3))))
        return dataset.read().toArrow()

    with configured(spark, FEW_PARTITIONS_CONFIG):
        actual = build_updated_dataset(tmp_path / "gathered")

    assert_tables_equal(actual, build_updated_dataset(tmp_path / "plain"))
