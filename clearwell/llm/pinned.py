"""Join narrow results back to wide rows without shuffling the wide side.

A regular join would shuffle every text just to attach a few bytes of results. Instead, each task
writes its rows to one bucket of a bucketed table, and only the results are shuffled to match.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwell.llm.frames import ROW_BITS, long_array_literal
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import create_scratch_folder

# Candidate keys per bucket: enough that at least one almost certainly hashes to every bucket.
_CANDIDATE_KEY_COUNT = 24


@dataclass(frozen=True)
class MaterialisedRows:
    """Materialised ``rows``, each with a unique ``number`` used as the join key for results.

    The rows are bucketed by ``home``, so grouping on keys that include it needs no shuffle.
    """

    rows: DataFrame
    buckets: int
    home: Column

    def viewed(self, **columns: Column) -> MaterialisedRows:
        """Project the rows to ``columns``, retaining ``number`` and ``home``."""
        aliased_columns = (column.alias(name) for name, column in columns.items())
        return replace(self, rows=self.rows.select(*aliased_columns, "number", "home"))

    def with_findings(self, results_df: DataFrame) -> DataFrame:
        """Left join the rows to ``results_df``, which must have at most one row per ``number``.

        The result columns are null for unmatched rows.
        """
        result_columns = [name for name in results_df.columns if name != "number"]
        keyed_df = results_df.select(
            "number", self.home.alias("home"), F.struct(*result_columns).alias("found")
        )
        # A union preserves the partitioning shared by both sides, whereas a join would discard it.
        partitioned_df = keyed_df.repartition(self.buckets, "home")
        combined_df = partitioned_df.unionByName(self.rows, allowMissingColumns=True)
        window = Window.partitionBy("home", "number").orderBy(F.isnull("found"))
        joined_df = combined_df.withColumn(
            "finding", F.lag("found").over(window)
        ).filter("found IS NULL")
        return joined_df.select(*self.rows.columns, "finding.*")


def materialise_rows(df: DataFrame) -> MaterialisedRows:
    """Assign unique row ids and write ``df`` to shared scratch storage without a shuffle."""
    spark = df.sparkSession
    table_name = f"clearwell_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(key)) for key in limit_keys)
    bucket_key = _bucket_key(spark, num_buckets)

    keyed_df = df.withColumn("number", F.monotonically_increasing_id()).withColumn(
        "home", bucket_key
    )
    writer = keyed_df.write.bucketBy(num_buckets, "home")
    writer.saveAsTable(
        table_name, "parquet", path=create_scratch_folder(spark, "pinned")
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved the bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return MaterialisedRows(bucketed_df, num_buckets, bucket_key)


def left_join_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Left join ``df`` to a ``lookup`` of any size, shuffling at most the keys of ``df``."""
    if lookup.is_broadcast:
        return lookup.join(df, "left")
    materialised = materialise_rows(df)
    matches_df = lookup.join(materialised.rows.select("number", *lookup.keys)).drop(
        *lookup.keys
    )
    return materialised.with_findings(matches_df).drop("number", "home")


def _bucket_key(spark: SparkSession, num_buckets: int) -> Column:
    """Derive a bucket key from ``number`` that assigns writer tasks to buckets round-robin."""
    candidates_df = spark.range(_CANDIDATE_KEY_COUNT * num_buckets, numPartitions=1)
    keys = (
        candidates_df.groupBy(F.pmod(F.hash("id"), num_buckets))
        .agg(F.min("id").alias("key"))
        .toArrow()
    )
    key_index = F.shiftright("number", ROW_BITS) % len(keys)
    return long_array_literal(sorted(keys["key"].to_pylist()))[key_index.cast("int")]
