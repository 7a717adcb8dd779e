"""Upserts and deletes on plain Parquet."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.files import HadoopFileSystem, escape_glob, join_path
from clearwell.operators.dedup import deduplicate
from clearwell.scale.hot_keys import join_nulls_equal
from clearwell.scale.sieve import BloomFilter
from clearwell.scale.tasks import with_small_partitions
from clearwell.settings import BROADCAST_BYTES

_COMMIT_MARKER = "_COMMITTED"
_SCHEMA = "_SCHEMA"
_SNAPSHOTS = "snapshots"
_MERGED = "merged"
_CHANGES = "changes"

# A snapshot is rewritten only once the pending changes reach this fraction of its size.
_SNAPSHOT_RATIO = 0.25

# Approximate ratio of in-memory size to on-disk size.
_EXPANSION_FACTOR = 16


class _Segment(NamedTuple):
    """A folder that holds versions ``first`` to ``last``, inclusive."""

    kind: str
    first: int
    last: int


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Key comparison is null-safe.

    An update writes only the changed rows as a numbered version, so its cost is independent of
    the table size. A version is committed once its marker file exists, so partial writes are
    never visible and rewriting the same version is idempotent.

    Snapshots are partitioned by ``partition_by``, which enables partition pruning.
    :meth:`compact` bounds read amplification. Old files are never deleted by this class; see
    :meth:`superseded_paths`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_pending: int = 16,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._path = path
        self._keys = list(keys)
        self._max_pending = max_pending
        self._partition_by = partition_by

    def latest_version(self) -> int | None:
        """Return the highest committed version, or ``None`` if the table does not exist yet."""
        try:
            return self._plan(None)[-1].last
        except FileNotFoundError:
            return None

    def read(
        self,
        as_of: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest.

        ``prefilter`` is applied to the snapshot and the changes before they are merged, which keeps
        the join small. It must reference only columns that are immutable for a given key.
        """
        base, *pending = self._plan(as_of)
        load = (
            self._load
            if prefilter is None
            else lambda segments: prefilter(self._load(segments))
        )
        snapshot_df = load([base])
        if not pending:
            return snapshot_df
        changes_df = load(pending)
        keys_df = changes_df.select(*self._keys)
        anti_join = partial(
            join_nulls_equal, other=keys_df, keys=self._keys, how="left_anti"
        )
        key_types_match = keys_df.dtypes == snapshot_df.select(*self._keys).dtypes
        if (
            prefilter is None
            and key_types_match
            and self._is_worth_sifting(base, pending)
        ):
            bloom = BloomFilter(keys_df, self._keys, keys_df.count())
            unchanged_df = bloom.outside(snapshot_df).unionByName(
                anti_join(bloom.within(snapshot_df))
            )
        else:
            unchanged_df = anti_join(snapshot_df)
        if len(pending) > 1:
            changes_df = self._newest(changes_df)
        return unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").drop("_version", "_deleted")
        )

    def create(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot of the table at ``version``."""
        self._save(_Segment(_SNAPSHOTS, version, version), df, self._partition_by)

    def merge(
        self, version: int, changes_df: DataFrame, delete: Column | None = None
    ) -> None:
        """Upsert each row of ``changes_df``, or delete its key where ``delete`` is true.

        ``version`` must be the next version, or that of the latest change when retrying a write.
        """
        delete = F.lit(False) if delete is None else delete
        try:
            latest = self._plan(None)[-1]
        except FileNotFoundError:
            self.create(version, changes_df.filter(~delete))
            return
        segment = _Segment(_CHANGES, version, version)
        if version != latest.last + 1 and segment != latest:
            raise ValueError(
                f"The next version of {self._path} is {latest.last + 1}, not {version}"
            )
        self._save(
            segment,
            changes_df.withColumns({"_version": F.lit(version), "_deleted": delete}),
        )

    def compact(self) -> None:
        """Compact the pending changes once ``max_pending`` uncompacted versions have accumulated.

        Previously compacted segments are included if they are no larger than the newer changes.
        The snapshot is rewritten only if the changes reach a significant fraction of its size. This
        keeps both the rewrites per row and the segments per read logarithmic.
        """
        base, *pending = self._plan(None)
        num_uncompacted = sum(segment.kind == _CHANGES for segment in pending)
        if num_uncompacted < self._max_pending:
            return
        sizes = [self._files.size(self._folder(segment)) for segment in pending]
        if sum(sizes) >= _SNAPSHOT_RATIO * self._files.size(self._folder(base)):
            self.create(pending[-1].last, self.read())
            return
        start = len(pending) - num_uncompacted
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        merged = _Segment(_MERGED, pending[start].first, pending[-1].last)
        self._save(merged, self._newest(self._load(pending[start:])))

    def superseded_paths(self) -> list[str]:
        """List the folders the latest version no longer needs, for a retention job to expire."""
        active = self._plan(None)
        segments = itertools.chain(*map(self._parts, (_SNAPSHOTS, _MERGED, _CHANGES)))
        return [
            self._folder(s)
            for s in segments
            if s not in active and s.last <= active[-1].last
        ]

    def _is_worth_sifting(self, base: _Segment, pending: Sequence[_Segment]) -> bool:
        """Return whether the changes are too large to broadcast but smaller than the snapshot."""
        pending_bytes = sum(
            self._files.size(self._folder(segment)) for segment in pending
        )
        broadcast_threshold = BROADCAST_BYTES.of(self._spark) // _EXPANSION_FACTOR
        return (
            broadcast_threshold < pending_bytes < self._files.size(self._folder(base))
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return deduplicate(changes_df, self._keys, [F.desc("_version")])

    def _plan(self, as_of: int | None) -> list[_Segment]:
        """Return the base snapshot followed by the fewest segments covering all later changes."""
        plan = self._parts(_SNAPSHOTS, as_of)[-1:]
        if not plan:
            raise FileNotFoundError(f"There is no table at {self._path}")
        longest_by_start = {
            segment.first: segment for segment in self._parts(_MERGED, as_of)
        }
        # Versions are contiguous, so there is no need to list the full change history.
        while as_of is None or plan[-1].last < as_of:
            version = plan[-1].last + 1
            segment = longest_by_start.get(
                version, _Segment(_CHANGES, version, version)
            )
            if not self._files.exists(join_path(self._folder(segment), _COMMIT_MARKER)):
                break
            plan.append(segment)
        return plan

    def _parts(self, kind: str, as_of: int | None = None) -> list[_Segment]:
        names = self._files.folders_holding(join_path(self._path, kind), _COMMIT_MARKER)
        segments = (
            _Segment(kind, int(name.split("-")[0]), int(name.split("-")[-1]))
            for name in names
        )
        return [
            segment for segment in segments if as_of is None or segment.last <= as_of
        ]

    def _folder(self, segment: _Segment) -> str:
        name = "-".join(
            f"{version:010d}" for version in sorted({segment.first, segment.last})
        )
        return join_path(self._path, segment.kind, name)

    def _save(
        self, segment: _Segment, df: DataFrame, partition_by: str | None = None
    ) -> None:
        folder, writer = self._folder(segment), df.write
        if partition_by:
            rebalanced_df = with_small_partitions(df).hint("rebalance", partition_by)
            writer = rebalanced_df.write.partitionBy(partition_by)
        writer.mode("overwrite").parquet(folder, compression="zstd")
        self._files.write_text(
            join_path(folder, _SCHEMA), df.schema.toNullable().toDDL()
        )
        self._files.write_text(join_path(folder, _COMMIT_MARKER), "")

    def _load(self, segments: Sequence[_Segment]) -> DataFrame:
        folders = list(map(self._folder, segments))
        schema = self._files.read_text(join_path(folders[-1], _SCHEMA))
        return self._spark.read.schema(schema).parquet(*map(escape_glob, folders))
