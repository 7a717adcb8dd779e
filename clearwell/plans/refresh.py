"""Keep a published dataset in sync as yearly input files are added, removed or reissued.

CSV parsing is the most expensive step of a build, so each file's parsed records are cached next to
the output, with a manifest that fingerprints the file's size and modification time. A refresh
parses only the files that differ from the manifest. It then rebuilds from all cached records,
because one file can change which duplicate is kept, and which tests are rare, in every year.

A run writes its records to a new folder and commits by writing its manifest last. If it fails
before that, the next run starts from the previous manifest.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.files import HadoopFileSystem, escape_glob, join_path
from clearwell.functions.literals import look_up, is_in
from clearwell.plans.build import BuildResult, OnOutput, build_from_table
from clearwell.plans.options import DEFAULT_OPTIONS, BuildOptions
from clearwell.rules import Rules
from clearwell.scale.scratch import scratch_scope
from clearwell.schema import EXTRA_COLUMN, MEASURED_FIELDS
from clearwell.sinks.layout import OutputLayout
from clearwell.sinks.status import read_marker
from clearwell.sources.archive import DEFAULT_YEARS, list_year_files
from clearwell.sources.csv_scan import (
    YearFile,
    deduplicate_column_names,
    ingest_files,
    landing_schema,
    nest_unknown_columns,
)

# Columns that record a published row's source file and the run that last parsed that file.
PROVENANCE_COLUMNS = ("file_name", "loaded_in_run")


@dataclass(frozen=True)
class Refresh:
    """The result of a refresh run.

    Attributes:
        run: The run number, starting at 1.
        added: The files that were selected and parsed for the first time.
        reissued: The files that changed and were parsed again.
        dropped: The files that were deleted, or superseded by another file for the same year.
        superseded_paths: Paths of cached records that this run made obsolete, for a retention job.
        build: The build result, or ``None`` if the output was up to date.
    """

    run: int
    added: Sequence[str]
    reissued: Sequence[str]
    dropped: Sequence[str]
    superseded_paths: Sequence[str]
    build: BuildResult | None


@dataclass(frozen=True)
class _LoadedFile:
    """A manifest entry: the file ``version`` parsed by ``run`` and the ``table`` that caches it."""

    file: YearFile
    version: str
    run: int
    table: str


@dataclass(frozen=True)
class _Manifest:
    """The files in use after a ``run``, and the fingerprint of the output built from them."""

    run: int = 0
    loaded: Sequence[_LoadedFile] = ()
    publication: str | None = None

    @classmethod
    def latest(cls, fs: HadoopFileSystem, cache_dir: str) -> _Manifest:
        for name in reversed(fs.file_names(cache_dir) if fs.exists(cache_dir) else []):
            # Skip a partially written manifest: its run never committed.
            with suppress(json.JSONDecodeError):
                data = json.loads(fs.read_text(join_path(cache_dir, name)))
                loaded = [
                    _LoadedFile(**e | {"file": YearFile(**e["file"])})
                    for e in data["loaded"]
                ]
                return cls(**data | {"loaded": loaded})
        return cls()

    def save(self, fs: HadoopFileSystem, cache_dir: str) -> None:
        path = join_path(cache_dir, f"ledger-{self.run:08d}.json")
        fs.write_text(path, json.dumps(asdict(self), indent=2))


def refresh_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: BuildOptions = DEFAULT_OPTIONS,
    years: Iterable[int] = DEFAULT_YEARS,
    on_output: OnOutput | None = None,
) -> Refresh:
    """Publish the same output as ``build_from_folder``, plus the ``PROVENANCE_COLUMNS``.

    A file counts as reissued if its size or modification time has changed. Publishing is skipped if
    no file has changed and the output is complete and was built with the same ``options``. A failed
    build leaves the previous output and manifest unchanged.
    """
    fs = HadoopFileSystem(spark)
    layout = OutputLayout(output_dir, options.mode)
    manifest = _Manifest.latest(fs, layout.loaded)
    run = manifest.run + 1
    file_names = list_year_files(spark, input_dir, years)
    versions = _file_fingerprints(fs, input_dir, file_names, options.rules)
    loaded = [
        entry
        for entry in manifest.loaded
        if entry.version == versions.get(entry.file.year)
    ]
    stale = [entry for entry in manifest.loaded if entry not in loaded]
    unchanged_years = {entry.file.year for entry in loaded}
    changed = {
        year: name for year, name in file_names.items() if year not in unchanged_years
    }

    build = None
    with scratch_scope():
        if changed:
            table = f"run-{run:08d}-{uuid.uuid4().hex}"
            save = partial(_save, path=join_path(layout.loaded, table))
            parsed, _ = ingest_files(
                spark, input_dir, changed, MEASURED_FIELDS, options.rules, save
            )
            if (
                not _file_fingerprints(fs, input_dir, changed, options.rules).items()
                <= versions.items()
            ):
                raise ValueError(
                    f"A file in {input_dir} changed while it was being read"
                )
            loaded += [
                _LoadedFile(file, versions[file.year], run, table) for file in parsed
            ]
            loaded.sort(key=lambda entry: entry.file.year)
        if (
            changed
            or stale
            or _output_fingerprint(spark, layout, options) != manifest.publication
        ):
            raw_df = _read_loaded_records(spark, layout.loaded, loaded)
            build = build_from_table(
                raw_df, output_dir, options, on_output, list(file_names)
            )
    _Manifest(run, loaded, _output_fingerprint(spark, layout, options)).save(
        fs, layout.loaded
    )

    old = {entry.file.name for entry in stale}
    new = set(changed.values())
    superseded = [
        join_path(layout.loaded, e.table, f"file_year={e.file.year}") for e in stale
    ]
    superseded = list(filter(fs.exists, superseded))
    return Refresh(
        run, sorted(new - old), sorted(new & old), sorted(old - new), superseded, build
    )


def _file_fingerprints(
    fs: HadoopFileSystem, input_dir: str, file_names: Mapping[int, str], rules: Rules
) -> dict[int, str]:
    """Return a fingerprint per year of all inputs that affect its parsed records."""
    return {
        year: _digest(name, fs.stamp(join_path(input_dir, name)), rules.missing_tokens)
        for year, name in file_names.items()
    }


def _output_fingerprint(
    spark: SparkSession, layout: OutputLayout, options: BuildOptions
) -> str:
    """Return a fingerprint that changes with the options or when a job starts replacing output."""
    return _digest(read_marker(spark, layout.status), options)


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()


def _save(records: DataFrame, path: str) -> DataFrame:
    records.write.partitionBy("file_year").parquet(path, compression="zstd")
    return records.sparkSession.read.schema(records.schema).parquet(escape_glob(path))


def _read_loaded_records(
    spark: SparkSession, cache_dir: str, loaded: Sequence[_LoadedFile]
) -> DataFrame:
    """Read the cached raw rows of the ``loaded`` files and add provenance to ``EXTRA_COLUMN``."""
    years_by_path = defaultdict(list)
    for entry in loaded:
        years_by_path[escape_glob(join_path(cache_dir, entry.table))].append(
            entry.file.year
        )
    files = [entry.file for entry in loaded]
    reader = spark.read.schema(landing_schema(files, MEASURED_FIELDS))
    dfs = (
        reader.parquet(path).filter(is_in("file_year", years))
        for path, years in years_by_path.items()
    )
    raw_df = nest_unknown_columns(reduce(DataFrame.unionByName, dfs), files)

    extra_names = (
        raw_df.schema[EXTRA_COLUMN].dataType.names
        if EXTRA_COLUMN in raw_df.columns
        else []
    )
    values = [F.col(EXTRA_COLUMN)[name] for name in extra_names]
    values.append(
        look_up({e.file.year: e.file.name for e in loaded}, F.col("file_year"))
    )
    values.append(look_up({e.file.year: e.run for e in loaded}, F.col("file_year")))
    fields = zip(
        values,
        [
            *deduplicate_column_names(extra_names, PROVENANCE_COLUMNS),
            *PROVENANCE_COLUMNS,
        ],
        strict=True,
    )
    return raw_df.withColumn(
        EXTRA_COLUMN, F.struct(*(value.alias(name) for value, name in fields))
    )
