"""The file source and the exactly-once append and upsert sinks used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clearwell.files import join_path
from clearwell.scale.scratch import scratch_scope
from clearwell.schema import INPUT_SCHEMAS
from clearwell.settings import CODEGEN_SETTINGS, configured, filter_unset_settings
from clearwell.sinks.keyed_table import KeyedTable

# Results can arrive years late, so state cannot be evicted by a watermark and must be kept on disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Writes a micro-batch to a table as the given version.
MergeFunction = Callable[[KeyedTable, int, DataFrame], None]


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sink and checkpoint. Restarting it resumes from the checkpoint.

    Attributes:
        read: Returns the current contents of the job's output table.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` arguments (default: zero interval)."""
        with configured(
            self.spark,
            filter_unset_settings(self.spark, _ROCKSDB_STATE_CONFIG | CODEGEN_SETTINGS),
        ):
            return self.writer.trigger(
                **(trigger or {"processingTime": "0 seconds"})
            ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def read_feed(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    # With the default maxFileAge, Spark would ignore files a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return reader.options(recursiveFileLookup=True, **options).parquet(input_dir)


def create_append_job(df: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that appends to a Parquet table whose metadata log hides uncommitted batches."""
    spark = df.sparkSession
    path = join_path(output_dir, "table")
    options = {"path": path, "compression": "zstd"}
    writer = (
        _create_checkpointed_writer(df, output_dir).format("parquet").options(**options)
    )
    return StreamJob(spark, writer, lambda: spark.read.schema(df.schema).parquet(path))


def create_upsert_job(
    df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    merge_fn: MergeFunction = KeyedTable.merge,
) -> StreamJob:
    """Create a job that upserts each micro-batch into a keyed table, versioned by batch ID."""
    path = join_path(output_dir, "table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch_df.sparkSession, path, keys)
        if table.latest_version() == batch_id:
            # A replayed batch is already in the table, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            merge_fn(table, batch_id, batch_df)
        table.compact()

    writer = (
        _create_checkpointed_writer(df, output_dir)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    return StreamJob(
        df.sparkSession, writer, KeyedTable(df.sparkSession, path, keys).read
    )


def _create_checkpointed_writer(df: DataFrame, output_dir: str) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", join_path(output_dir, "checkpoint")
    )
