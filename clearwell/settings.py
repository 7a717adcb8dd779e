"""Performance tuning settings. They affect query plans but never results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate row count above which a group is split across several tasks.
GROUP_ROWS = Setting("spark.clearwell.groupRows", 200_000)

# Broadcast threshold, compared against a table's measured, uncompressed size.
BROADCAST_BYTES = Setting("spark.clearwell.broadcastBytes", 32 << 20)

# Compressed bytes of measurement data per task. The in-memory size is roughly 20x larger.
TASK_BYTES = Setting("spark.clearwell.taskBytes", 8 << 20)

# Headers and multiline CSV records larger than this are rejected.
RECORD_BYTES = Setting("spark.clearwell.recordBytes", 32 << 20)

# The JVM does not JIT-compile methods over 8000 bytes, so they run several times slower.
# With this setting, Spark splits a stage instead of fusing it into such a method.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def filter_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``values`` whose keys are not explicitly set in the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
