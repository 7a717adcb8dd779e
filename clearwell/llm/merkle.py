"""Build a Merkle manifest of a dataset: a root hash over all rows and an inclusion proof per row.

Rows are hashed into leaves. Each group of leaves, such as a language, forms a tree, and the
groups' subroots form a top-level tree. Each parent caches its SHA-256 midstate before each child.
To recompute the root for a replacement leaf (*folding*), each parent resumes from the midstate of
that child's slot and hashes only the replacement and its right siblings.

Trees are built in tiles (subtrees of bounded size), so a large group is split across tasks. Tile
roots are hashed bottom-up, and each tile then receives the proof path for its own root. Only
digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.llm.frames import with_rank
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

_TILE_KEY = ("tree", "tile")
_PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"
_PROOF_STEP_TYPE = pa.struct(
    [("slot", pa.int32()), ("siblings", pa.list_(pa.string()))]
)


class Parent:
    """An internal node that caches the SHA-256 midstate before each of its ``children``."""

    def __init__(self, children: Sequence[str]) -> None:
        self.children, self._midstates = children, []
        hasher = hashlib.sha256()
        for child in children:
            self._midstates.append(hasher.copy())
            hasher.update(child.encode())
        self.digest = hasher.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """Return this node's digest recomputed with ``replacement`` in ``slot``."""
        hasher = self._midstates[slot].copy()
        hasher.update("".join((replacement, *self.children[slot + 1 :])).encode())
        return hasher.hexdigest()

    def proof_step(self, slot: int) -> dict:
        """Return the proof step (slot and sibling digests) for the child in ``slot``."""
        return {
            "slot": slot,
            "siblings": [*self.children[:slot], *self.children[slot + 1 :]],
        }


Path = Sequence[tuple[Parent, int]]


def build_proof_path(digest: str, proof: Iterable[Mapping]) -> Path:
    """Rebuild the ``(parent, slot)`` path from a node to the root using its ``proof``."""
    path = []
    for step in proof:
        slot, siblings = step["slot"], step["siblings"]
        parent = Parent([*siblings[:slot], digest, *siblings[slot:]])
        path.append((parent, slot))
        digest = parent.digest
    return path


def fold(replacement: str, path: Path) -> str:
    """Recompute the root with ``replacement`` as the digest at the bottom of ``path``."""
    for parent, slot in path:
        replacement = parent.fold(slot, replacement)
    return replacement


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return a row's SHA-256, encoding each value as ``<UTF-8 length>:<text>``, or ``-`` if null."""
    values = (F.col(quoted(name)).cast("string") for name in columns)
    prefixed = (
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


@dataclass(frozen=True)
class Tiling:
    """Builds trees with up to ``arity`` children per node, in tiles of up to ``height`` levels.

    A node DataFrame has the columns ``id``, ``digest``, ``tree``, ``place`` (the zero-based index
    within the level) and ``width`` (the number of nodes in that level).
    """

    arity: int
    height: int

    def build(self, leaves: DataFrame, max_width: int) -> list[DataFrame]:
        """Build the node tiers bottom-up from ``leaves``. The last tier holds each tree's root."""
        tiers = [leaves]
        tile_size = self.arity**self.height
        while len(tiers) == 1 or max_width > 1:
            tiles = self._tiles(tiers[-1].select("tree", "place", "width", "digest"))
            tile_roots = tiles.applyInArrow(
                lambda nodes: self._top(nodes),
                "tree long, tile long, width long, digest string",
            )
            exprs = (
                "struct(tree, tile) id",
                "tile place",
                f"(width - 1) DIV {tile_size} + 1 width",
            )
            tiers.append(stored(tile_roots.selectExpr("tree", "digest", *exprs)))
            max_width = -(-max_width // tile_size)
        return tiers

    def descend(self, tiers: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
        """Propagate ``subroot`` and ``proof`` from ``roots`` to the leaves, one tier at a time.

        If a leaf has a ``replacement``, ``folded_root`` is the root recomputed from it.
        """
        for nodes in reversed(tiers[:-1]):
            root_proofs = roots.select("id.*", "subroot", "proof").groupBy(*_TILE_KEY)
            template = nodes.select("id", "digest").withColumns(
                {
                    "subroot": F.lit(None).cast("string"),
                    "proof": F.lit(None).cast(_PROOF_SCHEMA),
                    "folded_root": F.lit(None).cast("string"),
                }
            )
            tiles = self._tiles(nodes).cogroup(root_proofs)
            roots = tiles.applyInArrow(
                lambda nodes, root: self._prove(nodes, root), template.schema
            )
        return roots

    def _tiles(self, nodes: DataFrame) -> GroupedData:
        tile = F.expr(f"place DIV {self.arity**self.height}")
        return nodes.withColumn("tile", tile).groupBy(*_TILE_KEY)

    def _levels(self, nodes: pa.Table) -> list[list[Parent]]:
        """Build a tile's parent levels. A single node gets a parent unless its level has width 1."""
        digests, width, levels = (
            nodes["digest"].to_pylist(),
            nodes["width"][0].as_py(),
            [],
        )
        while width > 1 and len(levels) < self.height:
            offsets = range(0, len(digests), self.arity)
            levels.append(
                [Parent(digests[start : start + self.arity]) for start in offsets]
            )
            digests, width = [parent.digest for parent in levels[-1]], -(
                -width // self.arity
            )
        return levels

    def _top(self, nodes: pa.Table) -> pa.Table:
        tile_root = nodes.select([*_TILE_KEY, "width", "digest"])[:1].to_pydict()
        if levels := self._levels(nodes.sort_by("place")):
            tile_root["digest"] = [levels[-1][0].digest]
        return pa.table(tile_root)

    def _prove(self, nodes: pa.Table, root: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = self._levels(nodes)
        tile_digest = levels[-1][0].digest if levels else nodes["digest"][0].as_py()

        # An edge is a (parent, slot) pair. ``paths`` holds each node's edge index at each level.
        by_level = [
            [(p, slot) for p in row for slot in range(len(p.children))]
            for row in levels
        ]
        by_level += [
            [edge] for edge in build_proof_path(tile_digest, root["proof"][0].as_py())
        ]
        edges, paths = [], np.empty((len(nodes), len(by_level)), np.int32)
        positions = np.arange(len(nodes))
        for depth, level in enumerate(by_level):
            paths[:, depth] = len(edges) + positions
            edges += level
            positions //= self.arity

        steps = pa.array(
            [parent.proof_step(slot) for parent, slot in edges], _PROOF_STEP_TYPE
        )
        offsets = np.arange(len(nodes) + 1, dtype=np.int32) * len(by_level)
        folded_roots = [None] * len(nodes)
        if "replacement" in nodes.column_names:
            pairs = zip(nodes["replacement"].to_pylist(), paths.tolist(), strict=True)
            folded_roots = [
                leaf and fold(leaf, [edges[i] for i in path]) for leaf, path in pairs
            ]
        proof_columns = {
            "subroot": pa.repeat(root["subroot"][0], len(nodes)),
            "proof": pa.ListArray.from_arrays(offsets, steps.take(paths.ravel())),
            "folded_root": pa.array(folded_roots, pa.string()),
        }
        return pa.table({"id": nodes["id"], "digest": nodes["digest"], **proof_columns})


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset. Publishing ``root`` is enough to commit to its contents."""

    root: str
    columns: Sequence[str]
    id_column: str
    tiling: Tiling
    tiers: Sequence[DataFrame]
    subroots: DataFrame

    def proofs(self) -> DataFrame:
        """Return each row's id, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``.

        For each level from leaf to root, the proof holds the node's ``slot`` and its ``siblings``
        from left to right. Use :func:`build_proof_path` and :func:`fold` to verify a proof without
        Spark.
        """
        return self._descend(self.tiers[0]).drop("folded_root")

    def differences(self, copy_df: DataFrame) -> DataFrame:
        """Return ``id``, ``leaf`` and ``is_in_copy`` for rows present on only one side."""
        expected = self.tiers[0].selectExpr(
            "id", "digest AS leaf", "false AS is_in_copy"
        )
        actual = copy_df.select(
            quoted(self.id_column), leaf_digest(self.columns), F.lit(True)
        )
        only_side = F.expr(
            "if(min(is_in_copy) = max(is_in_copy), min(is_in_copy), NULL)"
        )
        compared = (
            expected.union(actual)
            .groupBy("id", "leaf")
            .agg(only_side.alias("is_in_copy"))
        )
        return compared.dropna(subset="is_in_copy")

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Verify ``copy_df``, returning :meth:`proofs` with ``folded_root`` and ``verified`` added.

        Each original row is matched to an identical row in the copy or, failing that, to the
        modified row with the same id and the smallest leaf digest. The row is verified if folding
        the matched leaf with the original siblings reproduces the root. Unmatched rows have a null
        ``folded_root`` and are not verified. Use :meth:`differences` to find rows added to the copy.
        """
        diff = stored(self.differences(copy_df))
        missing = diff.filter("NOT is_in_copy").selectExpr(
            "id", "leaf AS digest", "true AS is_lost"
        )
        modified = (
            diff.filter("is_in_copy").groupBy("id").agg(F.min("leaf").alias("altered"))
        )
        leaves = Lookup(missing, ["id", "digest"], nulls_equal=True).join(
            self.tiers[0], "left"
        )
        leaves = Lookup(modified, ["id"], nulls_equal=True).join(
            leaves, "left", costly=True
        )
        leaves = leaves.withColumn(
            "replacement", F.expr("if(is_lost, altered, digest)")
        )
        proofs_df = self._descend(leaves.drop("is_lost", "altered"))
        return proofs_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def _descend(self, leaves: DataFrame) -> DataFrame:
        proofs_df = self.tiling.descend([leaves, *self.tiers[1:]], self.subroots)
        return proofs_df.select(
            F.col("id").alias(self.id_column),
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(self.root).alias("root"),
            "proof",
            "folded_root",
        )


def build_manifest(
    df: DataFrame,
    columns: Sequence[str],
    *,
    arity: int = 2,
    tile_leaves: int = 1024,
    id_column: str = "doc_id",
    group_column: str = "lang",
) -> Manifest:
    """Build a Merkle manifest over the given ``columns`` of ``df``. Other columns are ignored.

    Within each group, leaves are sorted by id. Each run of ``arity`` nodes (possibly fewer at the
    end) is replaced by the SHA-256 of their hex digests until one node remains. The subroots are
    combined into the root the same way, in group order. Null groups and ids sort first. Rows with
    the same id, including exact duplicates, each get a leaf, ordered by digest. Texts are never
    truncated, and null hashes differently from an empty string. The root of an empty dataset is
    the digest of zero bytes.

    ``tile_leaves`` limits the work per task and does not affect the result.
    """
    if not 2 <= arity <= tile_leaves or not columns:
        raise ValueError("arity must be from 2 to tile_leaves, and columns not empty")
    heights = (
        height
        for height in range(tile_leaves.bit_length())
        if arity**height <= tile_leaves
    )
    tiling = Tiling(arity, max(heights))
    keys = F.col(quoted(group_column)).alias("group"), F.col(quoted(id_column)).alias(
        "id"
    )
    hashed = df.select(
        *keys, leaf_digest(columns).alias("digest"), F.lit(0).alias("all")
    )
    hashed = stored(hashed.withColumn("number", F.monotonically_increasing_id()))
    ranked, _ = with_rank(hashed, "all", ["group", "id", "digest", "number"])

    # Identify each tree by the rank of its first leaf, so that trees sort in group order.
    extents = ranked.groupBy("group").agg(
        F.min("rank").alias("tree"), F.count("*").alias("width")
    )
    trees = Lookup(extents, ["group"], nulls_equal=True)
    leaves = trees.join(ranked).selectExpr(
        "id", "digest", "tree", "rank - tree AS place", "width"
    )
    tiers = tiling.build(leaves, trees.table.agg(F.max("width")).first()[0] or 0)

    roots, _ = with_rank(tiers[-1].withColumn("all", F.lit(0)), "all", ["tree"])
    roots = roots.selectExpr(
        "id", "digest", "0L tree", "rank place", f"{trees.row_count}L width"
    )
    top_tiers = tiling.build(roots, trees.row_count)
    root_df = top_tiers[-1].selectExpr(
        "id", "digest subroot", f"CAST(array() AS {_PROOF_SCHEMA}) proof"
    )
    subroots = tiling.descend(top_tiers, root_df).withColumn("subroot", F.col("digest"))
    root = root_df.first().subroot if trees.row_count else Parent([]).digest
    return Manifest(root, tuple(columns), id_column, tiling, tiers, subroots)
