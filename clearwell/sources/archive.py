"""Read an archive of raw CSV files and select one file per year."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.files import HadoopFileSystem, escape_glob, join_path
from clearwell.functions.csv_text import strip_byte_order_mark
from clearwell.functions.literals import constant

DEFAULT_YEARS = range(2000, 2026)

_NO_FILE_MESSAGE = "The archive has no CSV file for any of the years {}"


@dataclass(frozen=True)
class Archive:
    """Unparsed files held as two DataFrames, so that files of any size can be read in parallel.

    ``files`` has ``file_name`` and ``header_bytes``. ``lines`` has ``file_name`` and
    ``line_bytes``, with one row per line, including the header. Any byte-order mark is stripped.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, files_df: DataFrame, body_df: DataFrame) -> Archive:
        """Build an archive from a file listing and a table of non-header lines."""
        header = strip_byte_order_mark(F.col("header_bytes")).alias("line_bytes")
        headers_df = files_df.select("file_name", header)
        return cls(
            files_df, body_df.select("file_name", "line_bytes").unionByName(headers_df)
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Archive:
        """Build an archive from the non-hidden files in ``folder``."""
        names = list_visible_files(spark, folder)
        if not names:
            raise FileNotFoundError(f"There are no files in {folder}")
        paths = [join_path(folder, name) for name in names]
        headers = list(map(HadoopFileSystem(spark).first_line, paths))
        files_df = spark.createDataFrame(
            pa.table({"file_name": names, "header_bytes": headers})
        )
        return cls(files_df, read_lines(spark, paths).select("file_name", "line_bytes"))


def read_lines(
    spark: SparkSession, paths: Sequence[str], *, skip_empty: bool = False
) -> DataFrame:
    """Read lines in any encoding as ``file_name``, ``split``, ``line`` and ``line_bytes``.

    ``split`` is the byte offset of the file split, and ``line`` increments by one within a split.
    """
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines_df = spark.read.text(list(map(escape_glob, paths)), lineSep="\n").select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line_bytes"),
    )
    if skip_empty:
        lines_df = lines_df.filter(~F.col("line_bytes").isin(b"", b"\r"))
    # Drop the upper bits: they hold the partition ID, which depends on the rest of the plan.
    return lines_df.withColumn("line", F.monotonically_increasing_id() % (1 << 33))


def list_visible_files(spark: SparkSession, folder: str) -> list[str]:
    """List the file names in ``folder``, excluding hidden files that Spark's readers skip."""
    return [
        name
        for name in HadoopFileSystem(spark).file_names(folder)
        if not name.startswith(("_", "."))
    ]


def list_year_files(
    spark: SparkSession, folder: str, years: Iterable[int]
) -> dict[int, str]:
    """Map years to file names by the rules of :func:`choose_year_files`, without opening files."""
    names = [
        name for name in list_visible_files(spark, folder) if name.endswith(".csv")
    ]
    years, name_by_year = sorted(set(years)), {}
    for year in years:
        if candidates := [name for name in names if name.startswith(str(year))]:
            name_by_year[year] = (
                f"{year}.csv" if f"{year}.csv" in candidates else min(candidates)
            )
    if not name_by_year:
        raise FileNotFoundError(_NO_FILE_MESSAGE.format(years))
    return name_by_year


def choose_year_files(
    files_df: DataFrame, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Select ``Y.csv`` for each year Y, falling back to the first ``Y*.csv`` by name.

    Years without a file are skipped, and ``FileNotFoundError`` is raised if no year has one.
    The result has at most one row per requested year.
    """
    years = sorted(set(years))
    selected_files = (
        files_df.filter(F.col("file_name").endswith(".csv"))
        .withColumn("file_year", F.explode(constant(years).cast("array<int>")))
        .filter("startswith(file_name, string(file_year))")
        .groupBy("file_year")
        .agg(
            F.expr(
                "min_by(file_name, (file_name != file_year || '.csv', file_name)) file_name"
            ),
            F.count("*").alias("candidate_count"),
        )
        .toArrow()
    )
    if selected_files.num_rows == 0:
        raise FileNotFoundError(_NO_FILE_MESSAGE.format(years))
    return files_df.sparkSession.createDataFrame(selected_files)
