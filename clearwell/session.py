"""Create Spark sessions with the library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from clearwell.settings import CODEGEN_SETTINGS, is_local, filter_unset_settings

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs in a build share more generated code than fits in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **CODEGEN_SETTINGS,
}

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
LOCAL_STREAM_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_LOCAL_SETTINGS = {
    # In local mode, inputs are small enough that the defaults would leave most cores idle.
    "spark.sql.files.openCostInBytes": str(256 << 10),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(128 << 10),
    **LOCAL_STREAM_SETTINGS,
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster the application was submitted to, or else locally."""
    conf = {**_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("clearwell").config(map=conf).getOrCreate()
    if is_local(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for key, value in filter_unset_settings(
            spark, {**shuffle_conf, **_LOCAL_SETTINGS}
        ).items():
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given number of cores."""
    return get_session({"spark.master": f"local[{cores}]", **(settings or {})})
