"""Near-duplicate detection for embeddings using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each
other, as do their projections. Vectors are sorted by their cell in a grid of that width over the
top principal axes. Two intervals of the sorted sequence are joined by recursively splitting them,
pruning pairs whose bounding boxes are more than epsilon apart. Intervals whose bounding balls lie
entirely within epsilon of each other, as in a dense cluster, are linked without pairwise checks.

Spark runs the upper levels of the recursion as joins between bounding box tables, down to
fixed-size blocks. The candidate block pairs are partitioned into square tiles, and the recursion
continues within each tile. A vector is shuffled once to each tile that needs it, so the replication
factor is roughly the square root of the number of tasks. In leaf intervals, cosine similarity is
computed only for vectors whose projections are close.

How much an exact join can prune depends on the data. Isotropic vectors allow little pruning, unless
the caller trades some recall for narrower cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import quoted
from clearwell.llm.frames import bounded_sample, union_all, with_rank
from clearwell.llm.linking import merge_roots, with_component_id
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

_FAN_OUT = 16
_LEAF_ROWS = 384
_AXES_SAMPLE_ROWS = 8192
_AXES_SAMPLE_BYTES = 64 << 20
_ROUNDING_MARGIN = 1e-7
_SINGLE_PRECISION_MARGIN = 1e-6
# Maximum total number of vector elements along one side of a tile.
_TILE_SIDE_NUMBERS = 1 << 23
# The first projected coordinate is the vector's dimension times this, which exceeds any epsilon.
_LENGTH_SPACING = 3
_LINKS_SCHEMA = "node long, root long, links long"
_BOUNDS_SCHEMA = (
    "`interval` long, root long, copies long, low array<double>, high array<double>, "
    "centre array<double>, radius double"
)


class _Interval(NamedTuple):
    """A contiguous range of points and its bounding box. Non-leaf intervals have two ``parts``."""

    rows: slice
    low: np.ndarray
    high: np.ndarray
    parts: tuple[_Interval, ...]


@dataclass(frozen=True)
class Grid:
    """A grid over the orthonormal column vectors of ``axes``.

    Linked vectors are assumed to differ by at most ``axis_share * epsilon`` along any axis.
    """

    axes: np.ndarray
    min_cosine: float
    axis_share: float = 1.0

    @property
    def epsilon(self) -> float:
        """The maximum Euclidean distance between linked unit vectors."""
        return math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_MARGIN

    @property
    def cell_width(self) -> float:
        """The search radius along a single axis."""
        return self.epsilon * self.axis_share

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors of one dimension, which may differ from that of the axes."""
        shared_dims = min(unit_vectors.shape[1], len(self.axes))
        projected = unit_vectors[:, :shared_dims] @ self.axes[:shared_dims]
        return np.insert(projected, 0, _LENGTH_SPACING * unit_vectors.shape[1], axis=1)

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the grid cell of each vector."""
        cells = np.empty((len(vectors), self.axes.shape[1] + 1), np.int64)
        for indices, unit_vectors in _unit_vectors_by_length(vectors).values():
            cells[indices] = np.floor(self.project(unit_vectors) / self.cell_width)
        offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
        return pa.ListArray.from_arrays(offsets, cells.ravel())

    def near_intervals(
        self, points: np.ndarray, left: slice, right: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield candidate pairs of leaf intervals from two identical or disjoint intervals."""
        cells = np.floor(points / self.cell_width)
        shared_axes = np.cumprod(cells[1:] == cells[:-1], axis=1).sum(axis=1)
        stack = [
            (
                _subdivide(points, shared_axes, left),
                _subdivide(points, shared_axes, right),
            )
        ]
        while stack:
            a, b = stack.pop()
            gaps = np.maximum(np.maximum(a.low - b.high, b.low - a.high), 0)
            if gaps.max() > self.cell_width or gaps @ gaps > self.epsilon**2:
                continue
            if a.parts or b.parts:
                child_pairs = product(a.parts or [a], b.parts or [b])
                stack += [
                    (x, y) for x, y in child_pairs if x.rows.start <= y.rows.start
                ]
            else:
                yield a.rows, b.rows

    def bound_block(self, block: pa.Table) -> pa.Table:
        """Return one row with a block's minimum node, vector count, and bounding box and ball."""
        matrices = [
            matrix
            for _, matrix in _unit_vectors_by_length(
                block["vector"].combine_chunks()
            ).values()
        ]
        points = np.vstack(list(map(self.project, matrices)))
        centroid = matrices[0].mean(axis=0)
        bounds = {
            "interval": block["block"][0].as_py(),
            "root": block["node"].to_numpy().min(),
            "copies": block["copies"].to_numpy().sum(),
            "low": points.min(axis=0),
            "high": points.max(axis=0),
            "centre": centroid,
            "radius": np.linalg.norm(matrices[0] - centroid, axis=1).max(),
        }
        return pa.Table.from_pylist([bounds])

    def join_tile(self, block_pairs: pa.Table, rows: pa.Table) -> pa.Table:
        """Run the similarity join for each of ``block_pairs``, using the vectors in ``rows``.

        Returns one row per linked vector, with its link count and its component root in this tile.
        """
        rows = rows.sort_by("rank")
        block_ids, nodes, copies = (
            rows[name].to_numpy() for name in ("block", "node", "copies")
        )
        offsets = [
            *np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(),
            len(block_ids),
        ]
        blocks = {
            block_ids[start]: _unit_vectors_by_length(
                rows["vector"][start:stop].combine_chunks(), start
            )
            for start, stop in pairwise(offsets)
        }
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for a, b in zip(
            block_pairs["a"].to_pylist(), block_pairs["b"].to_pylist(), strict=True
        ):
            for length in blocks[a].keys() & blocks[b].keys():
                sides = [blocks[block_id][length] for block_id in sorted({a, b})]
                indices, unit_vectors = map(np.concatenate, zip(*sides, strict=True))
                counts, local_roots = self._join_blocks(
                    unit_vectors, copies[indices], len(sides[0][0])
                )
                link_counts[indices] += counts
                roots = merge_roots(roots, indices, indices[local_roots])
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def _join_blocks(
        self, unit_vectors: np.ndarray, copies: np.ndarray, split: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join the vectors before ``split`` with the rest, or self-join them if none remain."""
        left_block = slice(0, split)
        right_block = (
            slice(split, len(unit_vectors)) if split < len(unit_vectors) else left_block
        )
        link_counts = np.zeros(len(unit_vectors), np.int64)
        roots = np.arange(len(unit_vectors))
        points = self.project(unit_vectors)
        # Append two coordinates so that a dot product gives -0.5 * the squared projected distance.
        projected = points[:, 1:]
        ones = np.ones(len(points))
        norm_terms = -0.5 * (projected * projected).sum(axis=1)
        left_augmented = np.column_stack([projected, norm_terms, ones]).astype(
            np.float32
        )
        right_augmented = np.column_stack([projected, ones, norm_terms]).astype(
            np.float32
        )
        threshold = (
            -0.5 * self.epsilon**2 - left_augmented.shape[1] * _SINGLE_PRECISION_MARGIN
        )

        for left, right in self.near_intervals(points, left_block, right_block):
            is_candidate = left_augmented[left] @ right_augmented[right].T >= threshold
            a = np.flatnonzero(is_candidate.any(axis=1)) + left.start
            b = np.flatnonzero(is_candidate.any(axis=0)) + right.start
            is_match = (unit_vectors[a] @ unit_vectors[b].T >= self.min_cosine) & (
                a[:, None] < b
            )
            if is_match.any():
                link_counts[a] += is_match @ copies[b]
                link_counts[b] += copies[a] @ is_match
                a_matches, b_matches = np.nonzero(is_match)
                roots = merge_roots(roots, a[a_matches], b[b_matches])
        return link_counts, roots


def cluster_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    *,
    recall: float = 1.0,
    grid_dimensions: int = 16,
    block_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster similar vectors, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``component_id`` is the smallest id in the connected component, and that row is kept. Vectors
    that are null, empty or all zero, or contain a null or non-finite value, are never linked; others
    link only to vectors of the same dimension. Identical vectors, including duplicate rows, link to
    each other and are deduplicated before the search. A row with a null id links normally, but
    cannot supply the component id. Other columns are ignored, and empty input returns no rows.

    By default the join is exact, so ``grid_dimensions``, ``block_rows`` and the axes (fitted on a
    sample of at most 8192 vectors) affect only performance. A lower ``recall`` narrows the cells
    while still finding that fraction of links at the threshold, assuming they are isotropic.
    """
    if not -1 <= min_cosine <= 1 or not 0 < recall <= 1:
        raise ValueError(
            "min_cosine must be from -1 to 1, and recall above 0 and at most 1"
        )
    if grid_dimensions < 1 or block_rows < 1:
        raise ValueError("grid_dimensions and block_rows must be positive")
    numbered = stored(
        vectors.select(
            F.col(quoted(id_column)).alias("id"),
            _valid_vector_or_null(F.col(quoted(vector_column))).alias("vector"),
            F.monotonically_increasing_id().alias("row_number"),
        )
    )
    agg_exprs = F.min("row_number").alias("node"), F.count("*").alias("copies")
    distinct = stored(
        numbered.dropna(subset="vector").groupBy("vector").agg(*agg_exprs)
    )

    duplicates = distinct.filter("copies > 1")
    links = duplicates.selectExpr("node", "node AS root", "copies - 1 AS links")
    min_length, max_length = distinct.agg(
        F.min(F.size("vector")), F.max(F.size("vector"))
    ).first()
    if max_length:
        axes = _compute_principal_axes(distinct, grid_dimensions)
        grid = Grid(axes, min_cosine, axis_share(recall, axes.shape[1], min_length))
        links = links.unionByName(_self_join(distinct, grid, block_rows, max_length))
    links = stored(links)

    members = Lookup(duplicates.select("vector", "node"), ["vector"]).join(
        numbered, "left"
    )
    members = members.select("id", F.coalesce("node", "row_number").alias("node"))
    clustered = with_component_id(members, links.selectExpr("root AS a", "node AS b"))
    link_counts = Lookup(
        links.groupBy("node").agg(F.sum("links").alias("links")), ["node"]
    )
    return link_counts.join(clustered, "left", costly=True).select(
        F.col("id").alias(id_column),
        F.zeroifnull("links").alias("n_links"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def axis_share(recall: float, num_axes: int, length: int) -> float:
    """Return the bound a random unit vector satisfies on all axes with probability ``recall``."""
    if recall == 1:
        return 1.0
    return min(
        NormalDist().inv_cdf((1 + recall ** (1 / num_axes)) / 2) / math.sqrt(length),
        1.0,
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _unit_vectors_by_length(
    vectors: pa.Array, offset: int = 0
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector length to its row indices (plus ``offset``) and L2-normalised vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    by_length = {}
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        by_length[length] = indices + offset, matrix / np.linalg.norm(
            matrix, axis=1, keepdims=True
        )
    return by_length


def _subdivide(points: np.ndarray, shared_axes: np.ndarray, rows: slice) -> _Interval:
    """Recursively split ``rows`` at the most significant cell boundary near the midpoint.

    ``shared_axes`` holds the common prefix length of each point's cell and the next point's cell.
    """
    num_rows = rows.stop - rows.start
    if num_rows <= _LEAF_ROWS:
        return _Interval(rows, points[rows].min(axis=0), points[rows].max(axis=0), ())
    search_start = rows.start + num_rows // 3
    split = (
        search_start
        + int(shared_axes[search_start : rows.stop - num_rows // 3].argmin())
        + 1
    )
    halves = slice(rows.start, split), slice(split, rows.stop)
    a, b = (_subdivide(points, shared_axes, half) for half in halves)
    return _Interval(rows, np.minimum(a.low, b.low), np.maximum(a.high, b.high), (a, b))


def _compute_principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Compute the top principal axes of the sampled vectors with the most common length."""
    sample = bounded_sample(
        vectors.select("vector"),
        F.size("vector") * 8,
        _AXES_SAMPLE_ROWS,
        _AXES_SAMPLE_BYTES,
    )
    groups = _unit_vectors_by_length(
        sample.toArrow()["vector"].combine_chunks()
    ).values()
    unit_vectors = max(
        (matrix for _, matrix in groups), key=len, default=np.ones((1, 1))
    )
    return (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:num_axes]
        .T
    )


def _self_join(
    vectors: DataFrame, grid: Grid, block_rows: int, max_length: int
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return grid.cells(batch)

    with_cells = vectors.withColumns(
        {"cell": assign_cells("vector"), "sequence": F.lit(0)}
    )
    ranked, group_sizes = with_rank(with_cells, "sequence", ["cell", "node"])
    blocks = ranked.selectExpr(
        f"rank DIV {block_rows} AS block", "rank", *vectors.columns
    )
    num_blocks = math.ceil(group_sizes[0] / block_rows)

    bounds = blocks.groupBy("block").applyInArrow(
        lambda block: grid.bound_block(block), _BOUNDS_SCHEMA
    )
    candidates, enclosed = _join_intervals(
        _build_interval_levels(bounds, num_blocks), grid
    )
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_tile_size = max(_TILE_SIDE_NUMBERS // (block_rows * max_length), 1)
    tile_size = min(
        math.ceil(num_blocks / math.sqrt(2 * num_partitions)), max_tile_size
    )
    tile_links = _search_tiles(candidates, blocks, grid, tile_size, num_partitions)
    return tile_links.unionByName(_link_enclosed(enclosed, blocks, num_blocks))


def _search_tiles(
    block_pairs: DataFrame,
    blocks: DataFrame,
    grid: Grid,
    tile_size: int,
    num_partitions: int,
) -> DataFrame:
    """Search ``block_pairs`` for links, in square tiles of ``tile_size`` blocks per side."""
    tiled = block_pairs.selectExpr(
        "a", "b", f"struct(a DIV {tile_size} AS row, b DIV {tile_size} AS column) tile"
    )
    tile_blocks = stored(
        tiled.selectExpr("tile", "explode(array(a, b)) AS block").distinct()
    )
    # Tiles are compute-heavy for their size, so their partitions must not be coalesced by size.
    tile_vectors = (
        blocks.join(tile_blocks, "block")
        .repartition(num_partitions, "tile")
        .groupBy("tile")
    )
    cogrouped = (
        tiled.repartition(num_partitions, "tile").groupBy("tile").cogroup(tile_vectors)
    )
    return cogrouped.applyInArrow(
        lambda pairs, rows: grid.join_tile(pairs, rows), _LINKS_SCHEMA
    )


def _build_interval_levels(bounds: DataFrame, num_intervals: int) -> list[DataFrame]:
    """Build the bounding volume hierarchy, with one DataFrame per level from blocks to root."""
    levels = [stored(bounds)]
    while num_intervals > 1:
        by_parent = levels[-1].groupBy(
            F.expr(f"`interval` DIV {_FAN_OUT} AS `interval`")
        )
        children = by_parent.agg(
            F.sort_array(F.collect_list(F.struct(*bounds.columns))).alias("parts")
        )
        radius_sql = f"{_distance_sql('part.centre', 'parts[0].centre')} + part.radius"
        parent_bounds = children.selectExpr(
            "`interval`",
            "parts[0].root AS root",
            "aggregate(parts.copies, 0L, (total, copies) -> total + copies) AS copies",
            *(
                f"aggregate(parts.{corner}, parts[0].{corner}, "
                f"(bound, other) -> zip_with(bound, other, (x, y) -> {merge_fn}(x, y))) AS {corner}"
                for corner, merge_fn in (("low", "least"), ("high", "greatest"))
            ),
            "parts[0].centre AS centre",
            f"array_max(transform(parts, part -> {radius_sql})) AS radius",
        )
        levels.append(stored(parent_bounds))
        num_intervals = math.ceil(num_intervals / _FAN_OUT)
    return levels


def _join_intervals(
    levels: Sequence[DataFrame], grid: Grid
) -> tuple[DataFrame, DataFrame]:
    """Self-join the interval hierarchy from the top down, pruning pairs that are too far apart.

    Returns the candidate block pairs ``a <= b`` that still need searching, and the pairs of
    intervals, each covering ``span`` blocks, in which all vectors are guaranteed to match.
    """
    gaps = [
        f"greatest(l.low[{axis}] - r.high[{axis}], r.low[{axis}] - l.high[{axis}], 0)"
        for axis in range(grid.axes.shape[1] + 1)
    ]
    is_near = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= grid.epsilon**2
    is_near &= F.expr(f"greatest({', '.join(gaps)})") <= grid.cell_width
    # A bounding ball is not valid for an interval that contains vectors of different lengths.
    is_same_length = F.expr(
        "least(l.low[0], r.low[0]) = greatest(l.high[0], r.high[0])"
    )
    max_distance = F.expr(
        f"{_distance_sql('l.centre', 'r.centre')} + l.radius + r.radius"
    )
    is_enclosed = is_same_length & (max_distance <= grid.epsilon - 2 * _ROUNDING_MARGIN)
    side_exprs = [
        f"struct({side}.interval, {side}.root, {side}.copies) AS {side}"
        for side in "lr"
    ]

    enclosed = []
    candidates = levels[-1].selectExpr("`interval` AS a", "`interval` AS b")
    for height, bounds in reversed(list(enumerate(levels))):
        children = bounds.selectExpr(f"`interval` DIV {_FAN_OUT}", "struct(*)")
        pairs = (
            candidates.join(children.toDF("a", "l"), "a")
            .join(children.toDF("b", "r"), "b")
            .filter(F.expr("l.interval <= r.interval") & is_near)
            .select(*map(F.expr, side_exprs), is_enclosed.alias("is_enclosed"))
        )
        pairs = stored(pairs).withColumn("span", F.lit(_FAN_OUT**height).cast("long"))
        enclosed.append(pairs.filter("is_enclosed"))
        candidates = pairs.filter("NOT is_enclosed").selectExpr(
            "l.interval AS a", "r.interval AS b"
        )
    return candidates, union_all(enclosed)


def _link_enclosed(pairs: DataFrame, blocks: DataFrame, num_blocks: int) -> DataFrame:
    """Count each vector's links to the paired interval and attach it to its own interval's root."""
    symmetric_pairs_sql = (
        "inline(array_distinct(array(struct(l, r), struct(r AS l, l AS r))))"
    )
    block_range_sql = (
        f"sequence(l.interval * span, least((l.interval + 1) * span, {num_blocks}) - 1)"
    )
    link_counts = (
        pairs.selectExpr("span", symmetric_pairs_sql)
        .groupBy("span", "l")
        .agg(
            F.sum("r.copies").alias("others"),
            F.count_if(F.expr("l = r")).alias("with_itself"),
        )
        .withColumn("block", F.explode(F.expr(block_range_sql)))
    )
    links_sql = "others - with_itself * copies AS links"
    members = blocks.join(link_counts, "block").selectExpr("node", "l.root", links_sql)
    return members.unionByName(
        pairs.selectExpr("r.root AS node", "l.root", "0L AS links")
    )


def _distance_sql(left: str, right: str) -> str:
    squared_diffs = f"zip_with({left}, {right}, (x, y) -> pow(x - y, 2))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
