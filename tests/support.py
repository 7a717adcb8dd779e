"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clearwell.schema import INPUT_SCHEMAS
from clearwell.settings import configured
from clearwell.sources.tables import create_small_dataframe

# A synthetic raw row that passes every filter.
VALID_ROW = {
    "file_year": 2020,
    "site_code": "S-1",
    "site_label": "SITE A",
    "sample_time": "2020-06-15T10:00:00",
    "material_label": "CANAL WATER",
    "test_code": "0001",
    "test_definition": "Chloride",
    "unit_label": "mg/l",
    "result_text": "5",
    "easting_text": "530000",
    "northing_text": "180000",
}

START = datetime(2020, 1, 1)
READING_SCHEMA = (
    "record_id LONG, site_code STRING, site STRING, sample_type STRING, sampled_at TIMESTAMP_NTZ, "
    "test STRING, result DOUBLE, unit STRING, qualifier STRING, source_year LONG, "
    "easting DOUBLE, northing DOUBLE, outlier_flag BOOLEAN"
)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from ``rows``, filling missing columns with null."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_dataframe(
        spark, [tuple(map(row.get, column_names)) for row in rows], schema
    )


def make_raw_measurements(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one raw measurement per override of ``VALID_ROW``, with record IDs starting at 0."""
    rows = (
        {**VALID_ROW, "record_id": index, **override}
        for index, override in enumerate(overrides)
    )
    return make_dataframe(spark, INPUT_SCHEMAS["measurements"], rows)


def make_late_messages(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build late-feed messages received a minute apart. See :func:`make_raw_measurements`."""
    rows = (
        {
            **VALID_ROW,
            "late_id": index,
            "received_at": START + timedelta(minutes=index),
            **override,
        }
        for index, override in enumerate(overrides)
    )
    return make_dataframe(spark, INPUT_SCHEMAS["late_measurements"], rows)


def make_readings(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build one reading per override. By default, the readings form a single daily time series."""
    defaults = {
        "site": "A",
        "sample_type": "CANAL WATER",
        "test": "Chloride",
        "unit": "mg/l",
    }
    rows = [
        {
            **defaults,
            "record_id": index,
            "sampled_at": START + timedelta(days=index),
            **override,
        }
        for index, override in enumerate(overrides)
    ]
    return make_dataframe(
        spark,
        READING_SCHEMA,
        ({"source_year": r["sampled_at"].year, **r} for r in rows),
    )


def values(rows: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``record_id``: scalars for one column, tuples for several."""
    collected = rows.sort("record_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in collected]


def save_parquet(rows: DataFrame, path: Path) -> None:
    """Write ``rows`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.toArrow(), path)


def run_sql(data_dir: str, sql: str, **dataframes: DataFrame) -> pa.Table:
    """Run ``sql`` in DuckDB over the input tables in ``data_dir`` and the named ``dataframes``."""
    with duckdb.connect() as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        for name in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_max_codegen_method_size(rows: DataFrame) -> int:
    """Return the size of the largest generated method. The JIT skips methods over 8000 bytes."""
    aqe_disabled = configured(
        rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    )
    with aqe_disabled, redirect_stdout(io.StringIO()) as output:
        rows.select("*").explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue())))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[Sequence]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0,) if value is None else (1, value)

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted
