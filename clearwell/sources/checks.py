"""Profile and validate raw files before parsing. Each check is a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions import csv_text
from clearwell.functions.literals import constant, look_up
from clearwell.schema import GRID_FIELDS, FIELD_TO_HEADER, RAW_HEADERS, REQUIRED_FIELDS
from clearwell.sources.archive import DEFAULT_YEARS, Archive, choose_year_files


def choose_encoding(invalid_line_count: Column) -> Column:
    """Return Windows-1252 if any line in the file is invalid UTF-8, and UTF-8 otherwise."""
    return F.when(invalid_line_count > 0, csv_text.WINDOWS_1252).otherwise(
        csv_text.UTF_8
    )


def describe_year_files(
    archive: Archive, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return the file selected for each year and its line count, excluding the header."""
    selected_df = choose_year_files(archive.files, years)
    counts_df = _count_lines(selected_df, archive.lines, line_count=F.count("*") - 1)
    return counts_df.select("file_year", "file_name", "candidate_count", "line_count")


def detect_encodings(archive: Archive) -> DataFrame:
    """Detect each file's encoding from its full contents.

    A wrong guess would corrupt the micro sign and leave results a thousand times too large.
    """
    line = F.col("line_bytes")
    counts_df = _count_lines(
        archive.files,
        archive.lines,
        invalid_lines=F.count_if(~csv_text.is_utf8(line)),
        non_ascii_lines=F.count_if(~csv_text.is_ascii(line)),
    )
    has_bom = csv_text.has_byte_order_mark(F.col("header_bytes"))
    is_ascii_header_with_bom = has_bom & csv_text.is_ascii(_header_line())
    return counts_df.select(
        "file_name",
        choose_encoding(F.col("invalid_lines")).alias("encoding"),
        has_bom.alias("has_bom"),
        "invalid_lines",
        (F.col("non_ascii_lines") + is_ascii_header_with_bom.cast("long")).alias(
            "non_ascii_lines"
        ),
    )


def validate_files(archive: Archive) -> DataFrame:
    """Validate headers against the known columns, and line field counts against the header."""
    line = F.col("line_bytes")
    trimmed_df = archive.lines.withColumn(
        "line_bytes", csv_text.strip_carriage_return(line)
    )
    width_counts_df = trimmed_df.groupBy(
        "file_name", _field_count(line).alias("width")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(~csv_text.is_utf8(line)).alias("invalid"),
    )
    headers_df = archive.files.withColumn("expected", _field_count(_header_line()))

    def count_lines_where(condition: str, header_matches: str = "false") -> Column:
        return F.expr(
            f"greatest(sum(if({condition}, lines, 0)) - int({header_matches}), 0)"
        )

    counts_df = (
        headers_df.join(width_counts_df, "file_name", "left")
        .groupBy("file_name", "header_bytes", "expected")
        .agg(
            choose_encoding(F.sum("invalid")).alias("encoding"),
            count_lines_where("width > 0", "expected > 0").alias("records"),
            count_lines_where("width = 0", "expected = 0").alias("empty_lines"),
            count_lines_where("width > 0 AND width < expected").alias("short_lines"),
            count_lines_where("width > greatest(expected, 1)").alias("long_lines"),
        )
        .withColumn("header", csv_text.decode(_header_line(), F.col("encoding")))
        .withColumn("names", csv_text.split_fields(F.col("header")))
    )
    header_names = F.col("names")
    fields = F.transform(header_names, lambda name: look_up(RAW_HEADERS, name))
    missing_fields = F.array_except(constant(REQUIRED_FIELDS), fields)
    missing_headers = F.transform(
        missing_fields, lambda field: look_up(FIELD_TO_HEADER, field)
    )
    unknown_headers = F.array_except(header_names, constant(list(RAW_HEADERS)))
    return counts_df.select(
        "file_name",
        F.size(header_names).alias("column_count"),
        F.array_join(F.array_sort(missing_headers), ", ").alias("missing_required"),
        F.array_join(F.array_sort(unknown_headers), ", ").alias("unknown_columns"),
        (F.size(F.array_except(constant(GRID_FIELDS), fields)) == 0).alias("has_grid"),
        "records",
        "empty_lines",
        "short_lines",
        "long_lines",
    )


def _header_line() -> Column:
    return csv_text.strip_carriage_return(
        csv_text.strip_byte_order_mark(F.col("header_bytes"))
    )


def _field_count(line: Column) -> Column:
    return F.when(F.length(line) > 0, csv_text.count_fields(line)).otherwise(0)


def _count_lines(
    files_df: DataFrame, lines_df: DataFrame, **counts: Column
) -> DataFrame:
    counts_df = lines_df.groupBy("file_name").agg(
        *(c.alias(name) for name, c in counts.items())
    )
    return files_df.join(counts_df, "file_name", "left").fillna(0, list(counts))
