"""Incrementally apply late results and corrections so a stored dataset matches a full rebuild."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.files import HadoopFileSystem, join_path
from clearwell.functions.literals import is_in
from clearwell.operators.cleaning import assess_rows
from clearwell.operators.columns import select_dataset_columns
from clearwell.operators.dedup import deduplicate
from clearwell.operators.geodesy import with_wgs84
from clearwell.operators.selection import count_raw_tests
from clearwell.plans.dataset import (
    deduplicate_results,
    final_rows,
    select_tests_by_count,
)
from clearwell.plans.options import DEFAULT_OPTIONS, BuildOptions
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.concurrent import run_together
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import measured, scratch_scope, stored
from clearwell.scale.sieve import BloomFilter
from clearwell.schema import MEASURED_FIELDS, RESULT_KEY, SAMPLE_KEY
from clearwell.settings import GROUP_ROWS
from clearwell.sinks.dataset import write_dataset
from clearwell.sinks.keyed_table import KeyedTable
from clearwell.sinks.layout import OutputLayout

_OPTIONS_FILE = "options.json"
_SAVED_OPTIONS = ("mode", "min_test_count", "flag_outliers")
_RECORD_KEY = ["is_late", "record_id"]

# Bounds on the ledger's bucket count. The maximum also caps the size of IN lists in scan filters.
_MIN_BUCKETS, _MAX_BUCKETS = 8, 1 << 16

# Number of low bits of a key hash that come from the test. The rest come from the sample key.
_TEST_BITS = 16

# Records whose ids differ only in this many low bits share an index bucket.
_RUN_BITS = 6

_DEFAULT_REVISION_COLUMNS = (
    "false AS is_withdrawn",
    "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
    "CAST(NULL AS BIGINT) AS revision_id",
)


class MaintainedDataset:
    """A stored clean dataset that supports incremental updates.

    The raw count of each test and a ledger of all raw records are stored with the dataset, because
    an update can bring back an excluded record: a duplicate replaces a withdrawn row, and a test
    that reaches the frequency threshold has its earlier rows backfilled. An update reprocesses only
    the records that share a result key with a changed record, and upserts only those keys.

    The ledger is bucketed by sample, since a sample's records compress well together. An index,
    bucketed by record id, locates each record. An update reads only the affected buckets.

    An update commits by writing the dataset last, so the dataset's version is authoritative. An
    update that fails before the commit has no effect, and updates are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: BuildOptions,
        buckets: int,
        by_sample: bool,
    ) -> None:
        """Use :meth:`create` or :meth:`open`."""
        self._spark = spark
        self._options = options
        self._buckets = buckets
        self._by_sample = by_sample
        bucketed_table = partial(KeyedTable, spark, partition_by="bucket")
        self._ledger = bucketed_table(join_path(path, "ledger"), _RECORD_KEY)
        self._index = bucketed_table(join_path(path, "record_index"), ["record_id"])
        self._counts = KeyedTable(spark, join_path(path, "test_counts"), ["test"])
        self._dataset = KeyedTable(spark, join_path(path, "dataset"), RESULT_KEY)

    @classmethod
    def create(
        cls, raw_df: DataFrame, path: str, options: BuildOptions = DEFAULT_OPTIONS
    ) -> MaintainedDataset:
        """Build the dataset from raw measurements and store it at ``path``, which must be unused.

        Updates identify records by ``record_id``, which must be a unique ``BIGINT``.
        """
        fs = HadoopFileSystem(raw_df.sparkSession)
        options_file = join_path(path, _OPTIONS_FILE)
        if fs.exists(options_file):
            raise FileExistsError(f"There is already a dataset at {path}")
        target_buckets = raw_df.count() // GROUP_ROWS.of(raw_df.sparkSession)
        buckets = min(max(target_buckets, _MIN_BUCKETS), _MAX_BUCKETS)
        dataset = cls(raw_df.sparkSession, path, options, buckets, by_sample=True)
        dataset._fill(raw_df)
        # Write the options file last so that an interrupted creation can be retried.
        metadata = {name: getattr(options, name) for name in _SAVED_OPTIONS}
        fs.write_text(
            options_file,
            json.dumps({**metadata, "buckets": buckets, "by_sample": True}),
        )
        return dataset

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> MaintainedDataset:
        """Open the dataset at ``path``. Pass the ``rules`` that it was created with."""
        fs = HadoopFileSystem(spark)
        options_file = join_path(path, _OPTIONS_FILE)
        if not fs.exists(options_file):
            raise FileNotFoundError(f"There is no dataset at {path}")
        metadata = json.loads(fs.read_text(options_file))
        buckets = metadata.pop("buckets")
        # Datasets without this flag are bucketed by full result key and by individual record id.
        by_sample = metadata.pop("by_sample", False)
        return cls(
            spark, path, BuildOptions(**metadata, rules=rules), buckets, by_sample
        )

    @property
    def version(self) -> int:
        """The number of updates that have changed the dataset's records."""
        return self._dataset.latest_version()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the dataset at version ``as_of``, or at the latest version by default."""
        return self._dataset.read(as_of)

    def publish(self, output_dir: str, csv_compression: str | None = None) -> None:
        """Write the current rows as plain Parquet and CSV, in the same layout as a build.

        ``csv_compression`` names a codec for the CSV files, such as ``gzip``.
        """
        write_dataset(
            self.read(), OutputLayout(output_dir, self._options.mode), csv_compression
        )

    def merge_late(self, late_df: DataFrame) -> None:
        """Insert late-arriving messages that are not already in the ledger.

        Deduplication ranks them after all original measurements, and then by arrival time.
        Messages with the same ``late_id`` must be duplicates of each other.
        """
        source_exprs = (
            "late_id AS record_id",
            "file_year",
            "true AS is_late",
            "received_at",
        )
        messages = late_df.selectExpr(
            *source_exprs, *MEASURED_FIELDS, *_DEFAULT_REVISION_COLUMNS
        )
        with scratch_scope():
            batch_df = stored(
                self._with_key_hash(messages.dropDuplicates(["record_id"]))
            )
            existing_ids = self._with_keys_of(batch_df, self.version, "is_late").select(
                "record_id"
            )
            new_df = Lookup(existing_ids, ["record_id"]).join(batch_df, "left_anti")
            self._update(new_df.withColumn("count_change", F.lit(1)))

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Amend or withdraw original measurements, applying only each record's latest revision."""
        latest_df = deduplicate(
            revisions.filter("change_kind IN ('amend', 'withdraw')"),
            ["record_id"],
            [F.desc("revised_at"), F.desc("revision_id")],
        )
        update_columns = [
            "result_text",
            "unit_label",
            "is_withdrawn",
            "revised_at",
            "revision_id",
        ]
        updates = latest_df.withColumn(
            "is_withdrawn", F.expr("change_kind = 'withdraw'")
        ).select("record_id", F.struct(*update_columns).alias("new"))
        is_newer = "(new.revised_at, new.revision_id) > (revised_at, revision_id)"
        with scratch_scope():
            updates = Lookup(updates, ["record_id"])
            bucket_filter = self._in_buckets_of(updates.table, self._index_bucket())
            index_df = stored(
                _filter_by_keys(self._index.read().filter(bucket_filter), updates)
            )
            original_df = self._with_keys_of(index_df, self.version, "NOT is_late")
            changes_df = (
                updates.join(original_df, costly=True)
                .filter(f"revised_at IS NULL OR {is_newer}")
                .withColumn(
                    "count_change", F.expr("int(is_withdrawn) - int(new.is_withdrawn)")
                )
                .withColumns({name: F.col(f"new.{name}") for name in update_columns})
            )
            self._update(changes_df.drop("new"))

    def superseded_paths(self) -> list[str]:
        """Return the folders that only earlier versions need, for a retention job to expire."""
        return [path for table in self._tables() for path in table.superseded_paths()]

    def _tables(self) -> tuple[KeyedTable, ...]:
        return self._ledger, self._counts, self._dataset

    def _with_key_hash(self, records: DataFrame) -> DataFrame:
        """Add the result key's hash and bucket. A collision only reprocesses an extra key."""
        assessed_df = assess_rows(records, rules=self._options.rules)
        test_hash = F.shiftrightunsigned(F.xxhash64("test"), 64 - _TEST_BITS)
        composite_hash = F.shiftleft(F.xxhash64(*SAMPLE_KEY), _TEST_BITS).bitwiseOR(
            test_hash
        )
        key_hash = composite_hash if self._by_sample else F.xxhash64(*RESULT_KEY)
        hashed_df = assessed_df.select(*records.columns, key_hash.alias("key_hash"))
        return hashed_df.withColumn("bucket", self._ledger_bucket())

    def _ledger_bucket(self) -> Column:
        return self._bucket(
            F.shiftright("key_hash", _TEST_BITS if self._by_sample else 0)
        )

    def _index_bucket(self) -> Column:
        id_prefix = F.shiftright("record_id", _RUN_BITS if self._by_sample else 0)
        return self._bucket(F.xxhash64(id_prefix))

    def _bucket(self, hash_value: Column) -> Column:
        return F.pmod(hash_value, F.lit(self._buckets)).cast("int").alias("bucket")

    def _in_buckets_of(self, df: DataFrame, bucket: Column) -> Column:
        """Build a partition-pruning predicate that matches only the buckets present in ``df``."""
        bucket_rows = df.select(bucket).distinct().collect()
        return is_in("bucket", [row.bucket for row in bucket_rows])

    def _with_keys_of(
        self, df: DataFrame, version: int, condition: str = "true"
    ) -> DataFrame:
        """Read the ledger records that meet ``condition`` and share a ``key_hash`` with ``df``."""
        keys = Lookup(df.select("key_hash").distinct(), ["key_hash"])
        predicate = self._in_buckets_of(keys.table, self._ledger_bucket()) & F.expr(
            condition
        )
        return self._ledger.read(
            version, lambda part: _filter_by_keys(part.filter(predicate), keys)
        )

    def _fill(self, raw_df: DataFrame) -> None:
        options = self._options
        source_exprs = (
            "false AS is_late",
            "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
        )
        # Keeping the sample-level fields adjacent reduces the shuffle size.
        result_fields = ("test_definition", "unit_label", "result_text")
        sample_fields = (name for name in MEASURED_FIELDS if name not in result_fields)
        records = raw_df.selectExpr(
            "record_id",
            "file_year",
            *source_exprs,
            *_DEFAULT_REVISION_COLUMNS,
            *sample_fields,
            *result_fields,
        )

        def create_ledger_and_index() -> None:
            self._ledger.create(0, self._with_key_hash(records))
            index_bucket = self._index_bucket()
            self._index.create(
                0, self._ledger.read().select("record_id", "key_hash", index_bucket)
            )

        def create_dataset() -> None:
            self._dataset.create(
                0, select_dataset_columns(final_rows(records, options, by_sample=True))
            )

        with scratch_scope():
            run_together(
                self._spark,
                [
                    create_ledger_and_index,
                    lambda: self._counts.create(
                        0, count_raw_tests(records, options.rules)
                    ),
                    create_dataset,
                ],
            )

    def _update(self, changes_df: DataFrame) -> None:
        """Upsert changed records; ``count_change`` is each record's delta to its test's count."""
        version = self.version + 1
        changes = measured(changes_df)
        if changes.row_count == 0:
            return
        upserts_df = changes.table.drop("count_change")
        run_together(
            self._spark,
            [
                lambda: self._ledger.merge(version, upserts_df),
                lambda: self._counts.merge(
                    version, self._new_counts(version, changes.table)
                ),
            ],
        )
        # The changed records are already available, so look up only those that share their keys.
        previous_df = self._with_keys_of(
            self._touched_keys(version, changes.table), version - 1
        )
        records = previous_df.join(upserts_df, _RECORD_KEY, "left_anti").unionByName(
            upserts_df
        )
        deduplicated_df = self._winners(version, records, changes.row_count)
        self._dataset.merge(version, deduplicated_df, F.isnull("result"))
        for table in self._tables():
            table.compact()

    def _new_counts(self, version: int, changes_df: DataFrame) -> DataFrame:
        count_deltas = count_raw_tests(
            changes_df, self._options.rules, F.col("count_change")
        )
        previous_counts = self._counts.read(version - 1).withColumnRenamed(
            "raw_count", "earlier"
        )
        return count_deltas.join(previous_counts, "test", "left").selectExpr(
            "test", "raw_count + coalesce(earlier, 0) AS raw_count"
        )

    def _touched_keys(self, version: int, changes_df: DataFrame) -> DataFrame:
        """Return the key hashes of changed records and of tests that crossed ``min_test_count``."""
        affected_keys = changes_df.select("key_hash")
        if self._options.drops_rare_tests:
            is_frequent = F.col("raw_count") >= self._options.min_test_count
            counts = self._counts.read(version - 1).unionByName(
                self._counts.read(version)
            )
            tests = (
                counts.filter(is_frequent)
                .groupBy(F.col("test").alias("test_definition"))
                .count()
            )
            changed_tests = Lookup(tests.filter("count = 1"), ["test_definition"])
            if changed_tests.row_count:
                records = self._ledger.read(
                    version, partial(_filter_by_tests, tests=changed_tests)
                )
                affected_keys = affected_keys.union(records.select("key_hash"))
        return affected_keys

    def _winners(
        self, version: int, records: DataFrame, change_count: int
    ) -> DataFrame:
        """Deduplicate ``records`` by result key. A key with no valid record gets a null result.

        ``change_count`` sizes the tasks, since counting ``records`` would scan the ledger again.
        """
        options = self._options
        tests = select_tests_by_count(self._counts.read(version), options)
        assessed_df = assess_rows(records, tests, options.rules).withColumn(
            "result", F.expr("if(reason IS NULL AND NOT is_withdrawn, result, NULL)")
        )
        file_order = F.expr("if(is_late, NULL, file_year)")
        order = [F.isnull("result"), "is_late", "received_at", file_order, "record_id"]
        deduplicated_df = deduplicate_results(
            assessed_df, options, order, row_count=change_count
        )
        return select_dataset_columns(with_wgs84(deduplicated_df))


def _filter_by_keys(df: DataFrame, keys: Lookup) -> DataFrame:
    """Semi-join ``df`` with ``keys``, using a Bloom filter to shuffle less for large key sets."""
    same_types = df.select(*keys.keys).dtypes == keys.table.select(*keys.keys).dtypes
    if same_types and not keys.is_broadcast:
        df = BloomFilter(keys.table, keys.keys, keys.row_count).within(df)
    return keys.join(df, "left_semi")


def _filter_by_tests(records: DataFrame, tests: Lookup) -> DataFrame:
    if tests.row_count > _MAX_BUCKETS:
        return tests.join(records, "left_semi")
    # These tests are rare, so an IN list lets Parquet dictionary filtering skip most row groups.
    test_names = [row.test_definition for row in tests.table.collect()]
    return records.filter(is_in("test_definition", test_names))
