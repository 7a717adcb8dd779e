"""Tests for reading and validating folders of CSV files. The malformed files are synthetic."""

import codecs
import csv
import io
import random

import pytest

from clearwell import scan_archive
from clearwell.settings import RECORD_BYTES, configured
from clearwell.sources import checks
from clearwell.sources.archive import Archive, read_lines
from tests.archives import GRID_HEADER, HEADER, line, write_archive
from tests.events import events_of


def read(scan, *columns):
    return list(
        map(tuple, scan.raw.sort("file_year", "record_id").select(*columns).collect())
    )


def test_selects_one_file_per_year(spark, tmp_path):
    names = [
        "2020.csv",
        "2020-extra.csv",
        "2021-b.csv",
        "2021 [a]+%.csv",
        "2022.CSV",
        "1999.csv",
    ]
    files = {name: [HEADER, line(site=name)] for name in names} | {"2023.csv": [HEADER]}
    folder = write_archive(tmp_path / "raw {files}", files)

    scan = scan_archive(spark, folder)

    assert [file.name for file in scan.files] == [
        "2020.csv",
        "2021 [a]+%.csv",
        "2023.csv",
    ]
    assert read(scan, "file_year", "site_label") == [
        (2020, "2020.csv"),
        (2021, "2021 [a]+%.csv"),
    ]
    summary_df = checks.describe_year_files(Archive.from_folder(spark, folder))
    assert sorted(map(tuple, summary_df.drop("file_name").collect())) == [
        (2020, 2, 1),
        (2021, 2, 1),
        (2023, 1, 0),
    ]


def test_rejects_missing_or_invalid_archives(spark, tmp_path):
    folder = write_archive(
        tmp_path, {"2020.csv": [HEADER.replace(",result", "")], "2021.csv": b""}
    )

    with pytest.raises(FileNotFoundError, match="no CSV file"):
        scan_archive(spark, folder, [2005])
    with pytest.raises(FileNotFoundError, match="no folder"):
        scan_archive(spark, f"{folder}/absent")
    with pytest.raises(ValueError, match=r"2020\.csv lacks the required column result"):
        scan_archive(spark, folder, [2020])
    with pytest.raises(ValueError, match=r"2021\.csv lacks"):
        scan_archive(spark, folder, [2021])


@pytest.mark.parametrize("last_site", ["A", "A\r\nµ"])
def test_encoding_detection_scans_entire_file(spark, tmp_path, last_site):
    last_line = line(f'"{last_site}"', unit="‰")
    lines = [
        HEADER + ",é",
        *[line(site="Ã©")] * 300,
        line(unit="µg/l"),
        last_line + ",€",
    ]
    text = "\r\n".join(lines)
    files = {
        "2020.csv": text.encode("cp1252"),
        "2021.csv": codecs.BOM_UTF8 + text.encode(),
    }

    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        scan = scan_archive(spark, write_archive(tmp_path, files))

    assert [file.encoding for file in scan.files] == ["windows-1252", "utf-8"]
    expected = [("Ã©", "phunits", None)] * 300 + [
        ("A", "µg/l", None),
        (last_site, "‰", "€"),
    ]
    assert read(scan, "site_label", "unit_label", "extra.é") == expected * 2


def test_preserves_line_order_across_splits(spark, tmp_path):
    folder = write_archive(
        tmp_path, {"2020.csv": [HEADER, *(line(str(i)) for i in range(2000))]}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        scan = scan_archive(spark, folder)
    assert read(scan, "site_label") == [(str(i),) for i in range(2000)]


def test_parses_quotes_null_tokens_and_malformed_lines(spark, tmp_path):
    sites = ['"A, ""B"""', "C\\", " D ", '"NA"', " NA", '"x\ry"', "#5"]
    lines = [HEADER, *map(line, sites), "", "\r", " ", "cut,2020-01-01", HEADER]
    scan = scan_archive(spark, write_archive(tmp_path, {"2020.csv": lines}))

    well_formed_rows = [
        (site, "7") for site in ['A, "B"', "C\\", " D ", None, " NA", "x\ry", "#5"]
    ]
    malformed_rows = [
        (" ", None),
        ("cut", None),
        ("sample.samplingPoint.label", "result"),
    ]
    assert read(scan, "site_label", "result_text") == well_formed_rows + malformed_rows


def test_preserves_line_breaks_and_special_characters(spark, tmp_path):
    quoted = [
        "two\nlines",
        "cr\r\n\r\nlf\n",
        f"\n{HEADER}\n{line()}\n",
        "C\uffffD",
        'a\0"b',
    ]
    unquoted = ['5" pipe', "A\uffffB", "\0", "a\x85b\u2028c"]
    fields = ['"' + text.replace('"', '""') + '"' for text in quoted]
    files = {"2020.csv": [HEADER, *map(line, fields + unquoted)]}
    files["2021.csv"] = [HEADER, *map(line, fields[-2:] + unquoted)]

    scan = scan_archive(spark, write_archive(tmp_path, files))

    sites = quoted + unquoted + quoted[-2:] + unquoted
    assert read(scan, "site_label", "result_text") == [(site, "7") for site in sites]
    assert [file.has_line_breaks for file in scan.files] == [True, False]


def test_records_spanning_splits_match_python_csv_reader(spark, tmp_path, any_size):
    rng = random.Random(0)
    tokens = ['""', ",", "\n", "\r\n", "\n\n", "x", "yz", "é", ',""']

    def generate_field(num_tokens):
        quoted = '"' + "".join(rng.choices(tokens, k=num_tokens)) + '"'
        return rng.choice([quoted, quoted, '5" pipe', "plain", 'a""b"'])

    lines = [
        ",".join(generate_field(rng.randint(1, 6)) for _ in range(6))
        for _ in range(400)
    ]
    lines[200] = line('"' + "no quote for many splits\n" * 200 + '"')
    text = HEADER + "".join(
        rng.choice(["\n", "\r\n", "\n\r\n"]) + record for record in lines
    )
    folder = write_archive(tmp_path, {"2020.csv": text.encode()})

    small_split_conf = {"spark.sql.files.maxPartitionBytes": 1500}
    with configured(
        spark, small_split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}
    ):
        assert read_lines(spark, [f"{folder}/2020.csv"]).rdd.getNumPartitions() > 15
        scan = scan_archive(spark, folder)

    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [(n, r[0], r[3], r[5]) for n, r in enumerate(records, 2020 * 10**12 + 1)]
    assert (
        read(scan, "record_id", "site_label", "test_definition", "result_text")
        == expected
    )


@pytest.mark.parametrize("split_bytes", [700, 1 << 20])
def test_oversized_quoted_field_raises_with_record_location(
    spark, tmp_path, split_bytes
):
    valid_lines = [line('"two\nlines"'), *[line()] * 40]
    unclosed_lines = [line('"open'), *[line()] * 99]
    folder = write_archive(
        tmp_path, {"2020.csv": [HEADER, *valid_lines, *unclosed_lines, line('shut"')]}
    )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        with configured(spark, {RECORD_BYTES.key: 4000}):
            assert scan_archive(spark, folder).raw.count() == 42
        with (
            configured(spark, {RECORD_BYTES.key: 3000}),
            pytest.raises(ValueError, match=r"Record 42 of 2020\.csv, from byte \d+"),
        ):
            scan_archive(spark, folder)


def test_each_record_is_parsed_once(spark, tmp_path):
    files = {
        "2020.csv": [HEADER, line('"two\nlines"'), line()],
        "2021.csv": [HEADER, line()],
    }
    with configured(spark, {"spark.sql.ui.explainMode": "formatted"}), events_of(
        spark
    ) as events:
        scan_archive(spark, write_archive(tmp_path, files))
    start_events = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    assert (
        sum("from_csv" in event["physicalPlanDescription"] for event in start_events)
        == 1
    )


def test_aligns_columns_by_name_and_preserves_unknown_columns(spark, tmp_path):
    def reverse_fields(text):
        return ",".join(reversed(text.split(",")))

    files = {
        "2020.csv": [GRID_HEADER + ",lab.batch,Unit", line() + ",1,2,L1,own"],
        "2021.csv": [
            reverse_fields(HEADER.replace(",result", ',"Result"') + ",LAB.BATCH,note"),
            reverse_fields(line("B", result="8") + ",L2,checked"),
        ],
    }
    scan = scan_archive(spark, write_archive(tmp_path, files))

    assert scan.raw.select("extra.*").columns == ["lab.batch", "Unit.1", "note"]
    assert read(scan, "site_label", "result_text", "easting_text", "extra.*") == [
        ("A", "7", "1", "L1", "own", None),
        ("B", "8", None, "L2", None, "checked"),
    ]


def test_archive_checks_report_encodings_and_validation_errors(spark, tmp_path):
    body = [line('"A,B"') + ",1,", "", "\r", "short", line() + ",1,2,3"]
    files = {
        "good.csv": codecs.BOM_UTF8 + "\n".join([GRID_HEADER, *body]).encode(),
        "stray.txt": b"Result,z,caf\xe9\n\xb5,\xc2\xb5,3\n",
        "void.csv": b"",
    }
    archive = Archive.from_folder(spark, write_archive(tmp_path, files))

    assert sorted(map(tuple, checks.detect_encodings(archive).collect())) == [
        ("good.csv", "utf-8", True, 0, 1),
        ("stray.txt", "windows-1252", False, 2, 2),
        ("void.csv", "utf-8", False, 0, 0),
    ]
    data_file, unrelated_file, empty_file = sorted(
        checks.validate_files(archive).collect()
    )
    assert tuple(data_file) == ("good.csv", 8, "", "", True, 3, 2, 1, 1)
    assert (
        unrelated_file.unknown_columns,
        unrelated_file.has_grid,
        unrelated_file.records,
    ) == ("café, z", False, 1)
    assert unrelated_file.missing_required == ", ".join(sorted(HEADER.split(",")[:-1]))
    assert (empty_file.records, empty_file.empty_lines) == (0, 0)
