"""Dense linear algebra kernels that run on executors, per Arrow batch or small linear system."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CROSS_PRODUCTS_SCHEMA = (
    "group STRING, a BIGINT, b BIGINT, n DOUBLE, sum_ab DOUBLE, "
    "sum_a DOUBLE, squares_a DOUBLE, min_a DOUBLE, max_a DOUBLE, "
    "sum_b DOUBLE, squares_b DOUBLE, min_b DOUBLE, max_b DOUBLE"
)
NORMAL_EQUATIONS_SCHEMA = (
    "group STRING, a BIGINT, b BIGINT, overlap DOUBLE, weight DOUBLE, excess DOUBLE"
)
LEVEL_EFFECTS_SCHEMA = (
    "group STRING, level BIGINT, weight DOUBLE, base_level BIGINT, effect DOUBLE"
)


def cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per column pair of a sparse matrix, over rows that have both."""
    for batch in batches:
        for group, columns, matrices in _iter_dense_matrices(batch):
            values = matrices["value"]
            present = ~np.isnan(values)
            mask = present.astype(float)
            filled = np.where(present, values, 0.0)
            # Entry [a, b] aggregates column a over the rows that also have column b.
            pairwise_stats = {
                "sum": filled.T @ mask,
                "squares": (filled**2).T @ mask,
                "min": np.column_stack(
                    [np.fmin.reduce(values[rows]) for rows in present.T]
                ),
                "max": np.column_stack(
                    [np.fmax.reduce(values[rows]) for rows in present.T]
                ),
            }
            counts = mask.T @ mask
            a, b = np.nonzero(np.triu(counts, 1))
            yield _build_record_batch(
                group,
                {"a": columns[a], "b": columns[b], "n": counts[a, b]}
                | {"sum_ab": (filled.T @ filled)[a, b]}
                | {f"{name}_a": stat[a, b] for name, stat in pairwise_stats.items()}
                | {f"{name}_b": stat[b, a] for name, stat in pairwise_stats.items()},
            )


def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield mergeable normal equations for the column effects of a weighted two-way layout.

    The row effects are eliminated, so the size of the system does not depend on the row count.
    ``weight`` and ``excess`` are per-column totals, stored in the diagonal entries.
    """
    for batch in batches:
        for group, columns, matrices in _iter_dense_matrices(batch):
            weights = np.nan_to_num(matrices["weight"])
            means = np.nan_to_num(matrices["mean"])
            normalised_weights = weights / weights.sum(axis=1, keepdims=True)
            deviations = means - (normalised_weights * means).sum(axis=1, keepdims=True)
            overlap = weights.T @ normalised_weights
            a, b = np.nonzero(np.triu(overlap))
            totals = {
                "weight": weights.sum(axis=0),
                "excess": (weights * deviations).sum(axis=0),
            }
            yield _build_record_batch(
                group,
                {"a": columns[a], "b": columns[b], "overlap": overlap[a, b]}
                | {
                    name: np.where(a == b, total[a], 0.0)
                    for name, total in totals.items()
                },
            )


def solve_effects(equations: pa.Table) -> pa.Table:
    """Solve one group's :func:`normal_equations`, with its highest-weight column as the baseline.

    Effects outside the baseline's connected component of the overlap graph cannot be estimated
    and are returned as null.
    """
    level_pairs = np.stack([equations["a"].to_numpy(), equations["b"].to_numpy()])
    levels, (a, b) = np.unique(level_pairs, return_inverse=True)
    weight, excess = (
        np.bincount(a, equations[name].to_numpy()) for name in ("weight", "excess")
    )
    overlap = np.zeros((len(levels), len(levels)))
    overlap[a, b] = overlap[b, a] = np.where(
        a == b, 0.0, equations["overlap"].to_numpy()
    )

    base_index = weight.argmax()
    connected = np.arange(len(levels)) == base_index
    while (frontier := overlap[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    free_indices = np.setdiff1d(np.flatnonzero(connected), base_index)
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effect = np.zeros(len(levels))
    effect[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], excess[free_indices]
    )

    solution = {
        "level": levels,
        "weight": weight,
        "base_level": np.full_like(levels, levels[base_index]),
        "effect": pa.array(effect, mask=~connected),
    }
    return pa.Table.from_batches(
        [_build_record_batch(equations["group"][0].as_py(), solution)]
    )


def _iter_dense_matrices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray, dict[str, np.ndarray]]]:
    """Yield the ``cells`` of each ``group`` as dense matrices, with NaN for missing cells.

    A cell is a struct of ``column`` and any number of value fields. One matrix is built per field.
    """
    groups = batch["group"].dictionary_encode()
    codes = groups.indices.to_numpy()
    for code, group in enumerate(groups.dictionary.to_pylist()):
        cell_lists = batch["cells"].take(np.flatnonzero(codes == code))
        cells = cell_lists.flatten()
        row_indices = cell_lists.value_parent_indices().to_numpy()
        columns, column_indices = np.unique(
            cells.field("column").to_numpy(), return_inverse=True
        )
        matrices = {}
        for field in list(cells.type)[1:]:
            matrices[field.name] = np.full((len(cell_lists), len(columns)), np.nan)
            matrices[field.name][row_indices, column_indices] = cells.field(
                field.name
            ).to_numpy()
        yield group, columns, matrices


def _build_record_batch(group: str, columns: dict) -> pa.RecordBatch:
    row_count = len(next(iter(columns.values())))
    return pa.record_batch({"group": pa.repeat(group, row_count), **columns})
