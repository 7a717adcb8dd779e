"""Read a folder of yearly CSV files into one raw table.

Spark's CSV source requires a single encoding and column order, but these files vary in both.
A profiling pass over the raw bytes, which parses and stores nothing, finds each file's encoding,
the line count of each split, and whether there are multiline records. Each record is then numbered
and parsed once, and its fields are aligned by name and stored as Parquet. Later passes, such as
counting tests, read individual columns of that table.
"""

from __future__ import annotations

import codecs
import csv
import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.files import HadoopFileSystem, join_path
from clearwell.functions import csv_text
from clearwell.functions.csv_text import BYTE_CHARSET
from clearwell.functions.literals import look_up
from clearwell.operators.columns import nullify_missing_tokens
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.lookup import join_local_lookup
from clearwell.scale.scratch import stored
from clearwell.schema import (
    EXTRA_COLUMN,
    FIELD_TO_HEADER,
    PUBLISHED_NAMES,
    RAW_FIELDS,
    RAW_HEADERS,
    REQUIRED_FIELDS,
)
from clearwell.settings import CODEGEN_SETTINGS, configured, filter_unset_settings
from clearwell.sources import archive
from clearwell.sources.records import SPLIT_KEYS, rejoin_lines

# record_id = file_year * RECORDS_PER_YEAR + the record's number within its file.
RECORDS_PER_YEAR = 10**12

# Quotes are escaped by doubling them, and backslashes are literal characters.
_CSV_OPTIONS = {"escape": '"'}

# Characters that have a special meaning to Spark's CSV parser.
_RESERVED_CHARS = ("\0", "\uffff", "\n")

_UNKNOWN_COLUMN_PREFIX = "unknown_"


@dataclass(frozen=True)
class YearFile:
    """Metadata for one year's CSV file. ``headers`` are decoded as one character per byte."""

    year: int
    name: str
    headers: tuple[str, ...]
    encoding: str = csv_text.UTF_8
    has_line_breaks: bool = False

    def position_of(self, field: str) -> int | None:
        """Return the index of the first column that maps to the raw ``field``, or ``None``."""
        matches = (
            i
            for i, header in enumerate(self.headers)
            if RAW_HEADERS.get(header) == field
        )
        return next(matches, None)

    def unknown_positions(self) -> list[int]:
        """Return the indices of the columns that do not map to a raw field."""
        return [i for i, header in enumerate(self.headers) if header not in RAW_HEADERS]

    def unknown_names(self) -> list[str]:
        """Return unique names for the unknown columns that do not collide with dataset columns."""
        headers = (
            self.headers[i].encode(BYTE_CHARSET).decode(self.encoding, "replace")
            or f"Unnamed: {i}"
            for i in self.unknown_positions()
        )
        return deduplicate_column_names(
            headers, itertools.chain(*PUBLISHED_NAMES.items())
        )


@dataclass(frozen=True)
class Scan:
    """The result of an archive scan: the files that were read and their rows.

    ``raw`` has ``file_year``, the raw fields, and a unique ``record_id`` that increases in line
    order. Unknown columns from any file are nested in the ``extra`` struct.
    """

    files: Sequence[YearFile]
    raw: DataFrame


def scan_archive(
    spark: SparkSession,
    folder: str,
    years: Iterable[int] = archive.DEFAULT_YEARS,
    *,
    fields: Sequence[str] = RAW_FIELDS,
    rules: Rules = DEFAULT_RULES,
) -> Scan:
    """Read the file for each of ``years``, keeping the given raw ``fields`` and unknown columns.

    Quoted fields may contain line breaks, and files of any size are split across tasks.
    Raises ``FileNotFoundError`` if no year has a file, and ``ValueError`` if a selected file is
    missing a required column or has an unterminated quoted field.
    """
    name_by_year = archive.list_year_files(spark, folder, years)
    files, landing_df = ingest_files(spark, folder, name_by_year, fields, rules)
    return Scan(files, nest_unknown_columns(landing_df, files))


def ingest_files(
    spark: SparkSession,
    folder: str,
    name_by_year: Mapping[int, str],
    fields: Sequence[str],
    rules: Rules,
    save: Callable[[DataFrame], DataFrame] = stored,
) -> tuple[list[YearFile], DataFrame]:
    """Parse each year's file independently and persist the records with ``save``.

    Unknown columns get positional names; :func:`nest_unknown_columns` restores their header names.
    """
    files = [
        _open_year_file(spark, folder, year, name)
        for year, name in name_by_year.items()
    ]
    paths = {name: join_path(folder, name) for name in name_by_year.values()}
    lines_df = archive.read_lines(spark, list(paths.values()), skip_empty=True)
    # The lines are read twice, and the splits must match even if the executor count changes.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with configured(spark, filter_unset_settings(spark, CODEGEN_SETTINGS | split_conf)):
        files, offsets = _profile_files(lines_df, files)
        record_dfs = []
        if offsets.num_rows:
            joined_df = join_local_lookup(lines_df, offsets, SPLIT_KEYS)
            record_dfs.append(
                joined_df.selectExpr(
                    "file_name", "line + shift AS record", "line_bytes"
                )
            )
        if multiline_paths := [
            paths[file.name] for file in files if file.has_line_breaks
        ]:
            record_dfs.append(rejoin_lines(archive.read_lines(spark, multiline_paths)))

        body_df = reduce(DataFrame.union, record_dfs).where("record > 0")
        columns = [*fields, *_unknown_column_names(files)]
        return files, save(
            nullify_missing_tokens(
                _align_columns(body_df, files, fields, columns), columns, rules
            )
        )


def landing_schema(files: Sequence[YearFile], fields: Sequence[str]) -> str:
    """Return a DDL schema for reading the saved records of any of ``files``."""
    column_defs = (
        f"{name} STRING" for name in [*fields, *_unknown_column_names(files)]
    )
    return ", ".join(["file_year INT", "record_id LONG", *column_defs])


def nest_unknown_columns(landing_df: DataFrame, files: Sequence[YearFile]) -> DataFrame:
    """Replace the positional unknown columns with a struct keyed by their names in ``files``."""
    unknown_cols = _unknown_column_names(files)
    known_cols = [
        name
        for name in landing_df.columns
        if not name.startswith(_UNKNOWN_COLUMN_PREFIX)
    ]
    if not unknown_cols:
        return landing_df.select(*known_cols)
    canonical_names: dict[str, str] = {}
    indices_by_name: dict[str, dict[int, int]] = {}
    for file in files:
        for index, name in enumerate(file.unknown_names()):
            name = canonical_names.setdefault(name.lower(), name)
            indices_by_name.setdefault(name, {})[file.year] = index
    extra_fields = (
        F.get(F.array(*unknown_cols), look_up(index_by_year, F.col("file_year"))).alias(
            name
        )
        for name, index_by_year in indices_by_name.items()
    )
    return landing_df.select(*known_cols, F.struct(*extra_fields).alias(EXTRA_COLUMN))


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str]
) -> list[str]:
    """Add a numeric suffix to duplicate or ``reserved`` names, comparing case-insensitively."""
    seen = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidates = itertools.chain(
            [name], (f"{name}.{n}" for n in itertools.count(1))
        )
        unique_names.append(next(c for c in candidates if c.lower() not in seen))
        seen.add(unique_names[-1].lower())
    return unique_names


def _open_year_file(spark: SparkSession, folder: str, year: int, name: str) -> YearFile:
    line = HadoopFileSystem(spark).first_line(join_path(folder, name))
    text = line.removeprefix(codecs.BOM_UTF8).removesuffix(b"\r").decode(BYTE_CHARSET)
    file = YearFile(year, name, tuple(next(csv.reader([text + "\n"]), ())))
    if any(header.endswith("\n") for header in file.headers):
        raise ValueError(f"The header line of {name} ends inside a quoted field")
    missing_headers = [
        FIELD_TO_HEADER[f] for f in REQUIRED_FIELDS if file.position_of(f) is None
    ]
    if missing_headers:
        raise ValueError(
            f"{name} lacks the required column {', '.join(sorted(missing_headers))}"
        )
    return file


def _unknown_column_names(files: Sequence[YearFile]) -> list[str]:
    return [
        f"{_UNKNOWN_COLUMN_PREFIX}{i}"
        for i in range(max(len(file.unknown_positions()) for file in files))
    ]


def _profile_files(
    lines_df: DataFrame, files: Sequence[YearFile]
) -> tuple[list[YearFile], pa.Table]:
    """Return ``files`` with ``encoding`` and ``has_line_breaks`` set from a full scan.

    For files without multiline records, also return each split's ``shift``: the offset that
    converts ``line`` to a record number.
    """
    line = F.col("line_bytes")
    # Safe to collect: one row per file split, and the driver already listed those to plan the scan.
    splits = lines_df.groupBy(*SPLIT_KEYS).agg(
        F.min("line").alias("first_line"),
        F.count("*").alias("lines"),
        F.bool_and(csv_text.is_utf8(line)).alias("is_utf8"),
        F.bool_or(csv_text.ends_inside_quotes(line)).alias("is_unclosed"),
    )
    splits = splits.toArrow().to_pandas().sort_values(SPLIT_KEYS)
    by_file = splits.groupby("file_name")
    encodings = by_file.is_utf8.all().map(
        {True: csv_text.UTF_8, False: csv_text.WINDOWS_1252}
    )
    is_multiline = by_file.is_unclosed.any().to_dict()
    profiled = [
        replace(f, encoding=encodings[f.name], has_line_breaks=is_multiline[f.name])
        for f in files
    ]

    splits["shift"] = by_file.lines.cumsum() - splits.lines - splits.first_line
    offsets = splits.loc[~splits.file_name.map(is_multiline), [*SPLIT_KEYS, "shift"]]
    return profiled, pa.Table.from_pandas(offsets, preserve_index=False)


def _split_fields(records_df: DataFrame, num_fields: int) -> DataFrame:
    line, text = F.col("line_bytes"), F.col("text")
    schema = ", ".join(f"field_{i} STRING" for i in range(num_fields))
    needs_decoding = (F.col("encoding") != csv_text.UTF_8) & ~csv_text.is_ascii(line)
    decoded = F.when(needs_decoding, csv_text.decode_windows(line)).otherwise(
        line.cast("string")
    )
    is_plain = ~F.greatest(*map(text.contains, _RESERVED_CHARS))
    cells = F.when(F.col("is_plain"), F.array("parsed.*")).otherwise(
        csv_text.split_fields(text)
    )
    return (
        records_df.withColumn("line_bytes", csv_text.strip_carriage_return(line))
        .withColumn("text", decoded)
        .withColumn("is_plain", is_plain)
        .withColumn(
            "parsed", F.from_csv(F.when(F.col("is_plain"), text), schema, _CSV_OPTIONS)
        )
        .withColumn("cells", cells)
    )


def _align_columns(
    records_df: DataFrame,
    files: Sequence[YearFile],
    fields: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Select ``fields`` and then the unknown columns, using each file's own header positions."""
    layouts = pa.table(
        {
            "file_name": [file.name for file in files],
            "file_year": pa.array([file.year for file in files], pa.int32()),
            "encoding": [file.encoding for file in files],
            "layout": [
                [*map(f.position_of, fields), *f.unknown_positions()] for f in files
            ],
        }
    )
    layouts_df = F.broadcast(records_df.sparkSession.createDataFrame(layouts))
    num_fields = max(len(file.headers) for file in files)
    parsed_df = _split_fields(records_df.join(layouts_df, "file_name"), num_fields)
    exprs = (
        f"get(cells, int(get(layout, {i}))) AS {name}" for i, name in enumerate(columns)
    )
    record_id = f"file_year * {RECORDS_PER_YEAR} + record AS record_id"
    return parsed_df.selectExpr("file_year", record_id, *exprs)
