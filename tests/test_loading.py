"""Tests for loading CSV archives and comparing dataset releases. All test data is synthetic."""

import math

import pytest

from clearwell import load_archive, release_differences
from clearwell.schema import RAW_FIELDS
from tests.archives import HEADER, line, write_archive
from tests.support import make_dataframe, values

RELEASE_SCHEMA = (
    "site STRING, sample_type STRING, sampled_at TIMESTAMP_NTZ, test STRING, result DOUBLE, "
    "unit STRING, source_year LONG, outlier_flag BOOLEAN, latitude DOUBLE, longitude DOUBLE"
)


def test_record_ids_are_assigned_independently_per_file(spark, tmp_path):
    files = {
        "2020.csv": [HEADER, line("A")],
        "2021.csv": [
            HEADER + ",record_id",
            "",
            line('"B\n\nb"') + ",own",
            "",
            line("C"),
            line("C"),
        ],
        "2022.csv": [HEADER, line('"open')],
    }
    archive_dir = write_archive(tmp_path / "raw", files)
    table_path = str(tmp_path / "table")

    loaded_df = load_archive(spark, archive_dir, table_path, [2021])
    with pytest.raises(ValueError, match=r"2022\.csv ends inside a quoted field"):
        load_archive(spark, archive_dir, table_path)

    assert loaded_df.columns == ["record_id", "file_year", *RAW_FIELDS, "record_id.1"]
    expected = enumerate(["B\n\nb", "C", "C"], 2021 * 10**12 + 1)
    assert values(loaded_df, "record_id", "site_label") == list(expected)


def test_release_diff_reports_only_changes_beyond_tolerance(spark):
    cases = {
        None: ({"result": 1.0}, {"result": 1 + 5e-10}),
        "infinite": ({"result": math.inf}, {"result": math.inf}),
        "sign": ({"result": math.inf}, {"result": -math.inf}),
        "zero": ({"result": 0.0}, {"result": 1e-300}),
        "several": (
            {"result": 1.0, "latitude": 50.0},
            {"result": 1 + 2e-9, "unit": "mg/l"},
        ),
    }
    old_df, new_df = (
        make_dataframe(
            spark,
            RELEASE_SCHEMA,
            [
                {"site": unmatched_site},
                *({"site": site, **pair[i]} for site, pair in cases.items()),
            ],
        )
        for i, unmatched_site in enumerate(["a", "A"])
    )

    diff_df = release_differences(old_df, new_df).select(
        "site", "change", "changed_columns", "new_unit"
    )

    assert sorted(map(tuple, diff_df.collect())) == [
        ("A", "added", None, None),
        ("a", "removed", None, None),
        ("several", "changed", "result, unit, latitude", "mg/l"),
        ("sign", "changed", "result", None),
        ("zero", "changed", "result", None),
    ]
    assert release_differences(old_df, old_df.drop("outlier_flag")).count() == 0
