"""End-to-end tests for what a build writes and what it leaves unchanged. The input is synthetic."""

import csv
import json
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from clearwell.analysis.readings import select_final_rows_for_tests
from clearwell.cli import main
from clearwell.plans.dataset import clean_and_filter_rows
from clearwell.plans.options import DATASET_ONLY
from clearwell.settings import configured
from clearwell.sinks.tables import write_report
from clearwell.sources.tables import read_measurements
from tests.archives import GRID_HEADER, HEADER, line
from tests.events import scans_of
from tests.support import plan_of

MINIMAL_OPTIONS = replace(DATASET_ONLY, min_test_count=0)

FILES = {
    "2019.csv": [HEADER],
    "2020.csv": [
        GRID_HEADER + ",lab_batch",
        line(result="7") + ",400000,300000,L1",
        line(result="8") + ",400000,300000,L2",
        line("B", time="2019-12-31T23:59:59", result="15"),
        line("C", kind="SOIL"),
    ],
    "2021.csv": [HEADER, line(result="9"), line("D", test="Rare")],
}


class SimulatedInterruption(Exception):
    pass


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_pushes_test_name_filter_down_to_scan(spark, data_dir):
    raw_df = read_measurements(spark, data_dir)
    panel_options = replace(MINIMAL_OPTIONS, mode="electrochemistry")
    with scans_of(spark, "measurements.parquet") as scans:
        panel_df = clean_and_filter_rows(raw_df, panel_options)

    with configured(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plans = map(
            plan_of,
            (panel_df, select_final_rows_for_tests(raw_df, ["Conductivity at 20 C"])),
        )
        pushed_filters = [
            re.search(r"PushedFilters: .*In\(test_definition, (.*?)\]\)", p)[1]
            for p in plans
        ]

    assert scans == []
    assert ["Conductivity at 20C" in names for names in pushed_filters] == [False, True]


def test_cli_prints_and_exports_full_report_in_order(spark, tmp_path, capsys):
    folder = str(tmp_path / "report")
    expected = list(map(str, range(3000)))
    write_report(spark, folder, "full", {"Long": lambda: spark.range(0, 3000, 1, 4)})

    assert main(["report", folder]) == 0
    assert main(["report", folder, "--export", str(tmp_path / "csv")]) == 0

    assert capsys.readouterr().out.split("\n")[2:-2] == expected
    files = sorted((tmp_path / "csv" / "Long").glob("part-*"))
    assert [
        value for path in files for value in path.read_text().split()[1:]
    ] == expected
