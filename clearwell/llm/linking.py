"""Group near-duplicates into connected components, first per task and then across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.scale.components import with_connected_component
from clearwell.scale.lookup import Lookup


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left[i]`` with ``right[i]`` and return the smallest index in each node's component.

    ``roots`` is the union-find state from a previous call, or ``arange`` initially. A task that
    emits only these roots outputs one edge per row, regardless of how dense the graph is.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots


def with_component_id(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in each member's connected component.

    ``members`` has a ``node`` column, and each row of ``edges`` connects nodes ``a`` and ``b``.
    """
    labelled = with_connected_component(members, edges)
    component_ids = (
        labelled.groupBy("component")
        .agg(F.min("id").alias("least_id"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    joined = Lookup(component_ids, ["component"]).join(labelled, "left", costly=True)
    return joined.select(
        *members.columns, F.coalesce("least_id", "id").alias("component_id")
    )
