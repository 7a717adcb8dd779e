"""The command line: check or load an archive, build, refresh, compare, report, query, stream."""

from __future__ import annotations

import argparse
import csv
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from clearwell.catalog import QUERIES
from clearwell.files import join_path
from clearwell.operators.selection import MIN_TEST_COUNT
from clearwell.plans.build import build_from_folder
from clearwell.plans.loading import load_archive
from clearwell.plans.options import FULL, MODES, BuildOptions
from clearwell.plans.refresh import refresh_from_folder
from clearwell.reports.releases import release_differences
from clearwell.session import get_session
from clearwell.sinks.dataset import CSV_OPTIONS, read_dataset
from clearwell.sinks.status import IncompleteOutputError
from clearwell.sinks.tables import sort_by_write_order, read_report
from clearwell.sources import checks
from clearwell.sources.archive import DEFAULT_YEARS, Archive
from clearwell.streaming import deliveries, jobs
from clearwell.streaming.runner import read_feed

# Maps each stream name to the table that defines its input schema and to its job factory.
_STREAMS = {
    "clean": ("measurements", jobs.append_clean_rows),
    "alerts": ("measurements", jobs.raise_alerts),
    "latest": ("measurements", jobs.maintain_latest),
    "panel": ("late_measurements", jobs.maintain_panel),
    "monthly": ("late_measurements", jobs.maintain_monthly),
    "deliveries": ("late_measurements", deliveries.maintain_deliveries),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clearwell").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        AnalysisException,
        FileNotFoundError,
        IncompleteOutputError,
        ValueError,
    ) as error:
        print(f"clearwell: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clearwell", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    check_parser = subparsers.add_parser(
        "check", help="check the headers, lines and encodings of raw files"
    )
    check_parser.add_argument("input_dir")
    check_parser.set_defaults(run=_run_check)

    load_parser = subparsers.add_parser(
        "load", help="load yearly CSV files into a measurements table"
    )
    load_parser.add_argument("input_dir")
    load_parser.add_argument(
        "data_dir", help="the folder that gets measurements.parquet"
    )
    load_parser.add_argument(
        "--years",
        type=_parse_year_range,
        default=DEFAULT_YEARS,
        help="such as 2005-2022",
    )
    load_parser.set_defaults(run=_load)

    build_parser = subparsers.add_parser(
        "build", help="build the clean dataset from yearly CSV files"
    )
    _add_build_arguments(build_parser)
    build_parser.set_defaults(run=_run_build)

    refresh_parser = subparsers.add_parser(
        "refresh", help="build, parsing only the files that have changed"
    )
    _add_build_arguments(refresh_parser)
    refresh_parser.set_defaults(run=_run_refresh)

    compare_parser = subparsers.add_parser(
        "compare", help="list the changes between two built datasets"
    )
    compare_parser.add_argument("old_dir")
    compare_parser.add_argument("new_dir")
    compare_parser.add_argument("--mode", default=FULL, choices=MODES)
    _add_output_arguments(compare_parser)
    compare_parser.set_defaults(run=_compare)

    report_parser = subparsers.add_parser(
        "report", help="show or export the tables of a saved report"
    )
    report_parser.add_argument("report_dir")
    report_parser.add_argument(
        "--limit", type=int, help="show only the first rows of each table"
    )
    report_parser.add_argument(
        "--export", metavar="PATH", help="write each table to a new CSV folder here"
    )
    report_parser.set_defaults(run=_run_report)

    query_parser = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    _add_output_arguments(query_parser)
    query_parser.add_argument(
        "--output-dir", help="where a query that publishes tables keeps them"
    )
    query_parser.set_defaults(run=_run_query)

    stream_parser = subparsers.add_parser(
        "stream", help="update a table from newly landed Parquet files"
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument("landing_dir")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--sites", metavar="PATH", help="the site register, which alerts need"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    stream_parser.set_defaults(run=_run_stream)

    subparsers.add_parser("queries", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _add_build_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--mode", default=FULL, help=" or ".join(MODES))
    parser.add_argument(
        "--years", type=_parse_year_range, default=DEFAULT_YEARS, help="as 2005-2022"
    )
    parser.add_argument("--min-test-count", type=int, default=MIN_TEST_COUNT)
    parser.add_argument("--no-flags", dest="flag_outliers", action="store_false")
    parser.add_argument("--no-stats", dest="generate_stats", action="store_false")
    parser.add_argument(
        "--no-qa-report", dest="generate_qa_report", action="store_false"
    )
    parser.add_argument("--no-log", dest="save_log", action="store_false")


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--limit", type=int, help="show only the first rows")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )


def _parse_year_range(text: str) -> range:
    start_year, _, end_year = text.partition("-")
    return range(int(start_year), int(end_year or start_year) + 1)


def _run_check(chosen: argparse.Namespace) -> None:
    archive = Archive.from_folder(get_session(), chosen.input_dir)
    validation_df = checks.validate_files(archive).join(
        checks.detect_encodings(archive), "file_name"
    )
    _print_rows(validation_df.sort("file_name"))


def _load(chosen: argparse.Namespace) -> None:
    path = join_path(chosen.data_dir, "measurements.parquet")
    measurements_df = load_archive(get_session(), chosen.input_dir, path, chosen.years)
    print(f"Wrote {measurements_df.count()} records to {path}")


def _run_build(chosen: argparse.Namespace) -> None:
    options = {name: value for name, value in vars(chosen).items() if name != "run"}
    print(
        json.dumps(
            asdict(build_from_folder(get_session(), **options)), indent=2, default=str
        )
    )


def _run_refresh(chosen: argparse.Namespace) -> None:
    options = dict(vars(chosen))
    _, input_dir, output_dir, years = map(
        options.pop, ("run", "input_dir", "output_dir", "years")
    )
    result = refresh_from_folder(
        get_session(), input_dir, output_dir, BuildOptions(**options), years
    )
    print(json.dumps(asdict(result), indent=2, default=str))


def _compare(chosen: argparse.Namespace) -> None:
    release_dirs = chosen.old_dir, chosen.new_dir
    release_dfs = (
        read_dataset(get_session(), release_dir, chosen.mode)
        for release_dir in release_dirs
    )
    _output_result(release_differences(*release_dfs), chosen)


def _run_report(chosen: argparse.Namespace) -> None:
    for name, df in read_report(get_session(), chosen.report_dir).items():
        if chosen.export:
            sort_by_write_order(df).write.options(**CSV_OPTIONS).csv(
                join_path(chosen.export, name)
            )
        else:
            print(f"# {name}")
            _print_rows(sort_by_write_order(df), chosen.limit)
            print()


def _run_query(chosen: argparse.Namespace) -> None:
    query = QUERIES[chosen.name]
    if chosen.output_dir:
        if "output_dir" not in inspect.signature(query).parameters:
            raise ValueError(
                f"{chosen.name} publishes nothing; use --save to keep its result"
            )
        query = partial(query, output_dir=chosen.output_dir)
    _output_result(query(get_session(), chosen.data_dir), chosen)


def _run_stream(chosen: argparse.Namespace) -> None:
    table_name, job_factory = _STREAMS[chosen.name]
    spark = get_session()
    if job_factory is jobs.raise_alerts:
        if not chosen.sites:
            raise ValueError(
                "Alerts need the site register; give its path with --sites"
            )
        job_factory = partial(job_factory, sites=spark.read.parquet(chosen.sites))
    job = job_factory(
        read_feed(spark, chosen.landing_dir, table_name), chosen.output_dir
    )
    if chosen.every:
        job.start(processingTime=chosen.every).awaitTermination()
    else:
        job.catch_up()


def _list_queries(chosen: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _output_result(result_df: DataFrame, chosen: argparse.Namespace) -> None:
    if chosen.save:
        result_df.write.parquet(chosen.save, compression="zstd")
    else:
        _print_rows(result_df, chosen.limit)


def _print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print ``df`` as tab-separated values, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows((df if limit is None else df.limit(limit)).toLocalIterator())
