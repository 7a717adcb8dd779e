"""Helpers for writing small directories of raw CSV files with synthetic test data."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

HEADER = (
    "sample.samplingPoint.label,sample.sampleDateTime,sample.sampledMaterialType.label,"
    "determinand.definition,determinand.unit.label,result"
)
GRID_HEADER = HEADER + ",sample.samplingPoint.easting,sample.samplingPoint.northing"


def line(
    site="A",
    time="2020-06-15",
    kind="CANAL WATER",
    test="pH",
    unit="phunits",
    result="7",
):
    """Build a CSV line matching ``HEADER``."""
    return ",".join([site, time, kind, test, unit, result])


def write_archive(archive_dir: Path, files: Mapping[str, bytes | list[str]]) -> str:
    """Write each file from bytes or a list of lines, and return the directory path."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        data = (
            content
            if isinstance(content, bytes)
            else "\n".join([*content, ""]).encode()
        )
        (archive_dir / name).write_bytes(data)
    return str(archive_dir)
