"""Tests for incremental updates to stored tables. All test data is synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clearwell import BuildOptions, MaintainedDataset
from clearwell.schema import INPUT_SCHEMAS
from clearwell.settings import GROUP_ROWS, configured
from clearwell.sinks.keyed_table import KeyedTable
from clearwell.sources.tables import read_measurements, create_small_dataframe
from tests.events import scans_of
from tests.support import (
    START,
    make_dataframe,
    make_late_messages,
    make_raw_measurements,
)

MIN_THREE_ROWS_OPTIONS = BuildOptions(min_test_count=3)


def make_record(site, test, result, **overrides):
    return {
        "site_label": site,
        "test_definition": test,
        "result_text": result,
        **overrides,
    }


def make_revisions(spark, *entries):
    """Build a revisions DataFrame from (record ID, day offset, change kind, new result) tuples."""
    rows = (
        {
            "revision_id": 10 * day + record_id,
            "record_id": record_id,
            "change_kind": change_kind,
        }
        | {
            "revised_at": START + timedelta(days=day),
            "result_text": result_text,
            "unit_label": "mg/l",
        }
        for record_id, day, change_kind, result_text in entries
    )
    return make_dataframe(spark, INPUT_SCHEMAS["result_revisions"], rows)


def collect_results(dataset, as_of=None):
    return {(row.site, row.test, row.result) for row in dataset.read(as_of).collect()}


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_pending=2)

    def merge(version, *rows):
        table.merge(
            version,
            create_small_dataframe(spark, rows, "key STRING, x INT"),
            F.isnull("x"),
        )

    def collect_rows(as_of=None):
        return sorted(map(tuple, table.read(as_of).collect()), key=str)

    merge(0, ("a", 1), ("b", 2), (None, 3), ("never", None))
    merge(1, ("a", None), (None, 4))
    table.compact()
    assert table.superseded_paths() == []
    merge(2, ("a", 5), ("b", None))
    # Simulate an uncommitted partial write left by a killed writer.
    (tmp_path / "changes" / "0000000003").mkdir()
    (tmp_path / "changes" / "0000000003" / "part-0").write_text("half a file")

    assert table.latest_version() == 2
    assert collect_rows() == [("a", 5), (None, 4)]
    table.compact()
    assert collect_rows() == [("a", 5), (None, 4)]
    assert collect_rows(1) == [("b", 2), (None, 4)]
    assert [Path(path).is_dir() for path in table.superseded_paths()] == [True] * 3
    merge(3, ("c", 6))
    assert collect_rows() == [("a", 5), ("c", 6), (None, 4)]
    for out_of_order_version in (0, 2, 5):
        with pytest.raises(ValueError, match="next version"):
            merge(out_of_order_version, ("d", 7))


def test_small_changes_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_pending=6)
    table.create(0, spark.range(200_000).selectExpr("id", "xxhash64(id) AS x"))

    for version in range(1, 41):
        changes_df = create_small_dataframe(
            spark, [(0, version), (version, None)], "id LONG, x LONG"
        )
        table.merge(version, changes_df.coalesce(1), F.isnull("x"))
        table.compact()

    committed_dirs = [path.parent for path in tmp_path.glob("*/*/_COMMITTED")]
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["0000000000"]
    assert len(committed_dirs) - len(table.superseded_paths()) <= 8
    assert table.read().filter("id <= 40").collect() == [(0, 40)]
    assert table.read().count() == 200_000 - 40
    assert table.read(as_of=15).filter("id <= 15").collect() == [(0, 15)]


def test_small_update_scans_small_fraction_of_ledger(spark, data_dir, tmp_path):
    raw_df = read_measurements(spark, data_dir)
    with configured(spark, {GROUP_ROWS.key: raw_df.count() // 100}):
        dataset = MaintainedDataset.create(raw_df, str(tmp_path / "store"))
    record_id = raw_df.filter("test_definition = 'pH'").first().record_id

    with scans_of(spark, "/store/") as scan_row_counts:
        dataset.apply_revisions(make_revisions(spark, (record_id, 1, "withdraw", None)))
        dataset.merge_late(make_late_messages(spark, make_record("NEW", "pH", "7")))

    assert dataset.version == 2
    assert (
        0 < sum(scan_row_counts) < raw_df.count() / 4
        and scan_row_counts[0] < raw_df.count() / 25
    )


def test_revisions_update_delete_and_insert(spark, tmp_path, oversized):
    duplicates = [make_record("A", "pH", str(7 + index / 100)) for index in range(30)]
    raw_df = make_raw_measurements(
        spark,
        *(make_record(site, "Y", "1") for site in "ABC"),
        make_record("B", "pH", "?"),
        *duplicates,
    )
    dataset = MaintainedDataset.create(raw_df, str(tmp_path), MIN_THREE_ROWS_OPTIONS)

    first_batch = [
        (0, 5, "withdraw", None),
        (3, 5, "amend", "15"),
        (4, 5, "withdraw", None),
    ]
    first_batch += [(5, 5, "amend", None), (6, 9, "query", "1"), (999, 5, "amend", "1")]
    dataset.apply_revisions(make_revisions(spark, *first_batch, *first_batch))
    assert collect_results(dataset) == {("B", "pH", 15), ("A", "pH", 7.02)}
    assert dataset.read().filter("outlier_flag").count() == 1

    second_batch = [(0, 6, "amend", "2"), (3, 1, "amend", "3")]
    dataset.apply_revisions(make_revisions(spark, *second_batch))
    restored_rows = {("A", "Y", 2), ("B", "Y", 1), ("C", "Y", 1)}
    assert (
        collect_results(dataset) == {("B", "pH", 15), ("A", "pH", 7.02)} | restored_rows
    )
    dataset.apply_revisions(make_revisions(spark, *first_batch, *second_batch))
    assert dataset.version == 2
