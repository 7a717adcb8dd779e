"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import measured


def with_connected_component(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node``.

    ``edges_df`` has the columns ``a`` and ``b``. In each iteration, every node merges into the node
    with the smallest hash among itself and its neighbours. The graph shrinks by a constant factor
    regardless of topology, so even a long chain takes only O(log n) iterations. Each hash seed is
    used for two consecutive iterations, which is enough to collapse a star graph of any size.
    """
    merge_lookups = []
    graph = measured(edges_df.filter("a != b").distinct())
    while graph.row_count:
        merge_lookup = Lookup(
            _choose_merge_targets(graph.table, seed=len(merge_lookups) // 2), ["node"]
        )
        merge_lookups.append(merge_lookup)
        contracted_df = _relabel_merged_nodes(
            _relabel_merged_nodes(graph.table, "a", merge_lookup), "b", merge_lookup
        )
        canonical_edges_df = contracted_df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        graph = measured(canonical_edges_df.distinct())

    labelled_df = df.withColumn("component", F.col("node"))
    if not merge_lookups:
        return labelled_df
    # Compose the lookups in reverse, smallest first, so each table is processed only once.
    component_lookup = merge_lookups.pop()
    for previous_lookup in reversed(merge_lookups):
        component_lookup = Lookup(
            _relabel_merged_nodes(previous_lookup.table, "target", component_lookup),
            ["node"],
        )
    return _relabel_merged_nodes(labelled_df, "component", component_lookup)


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    target_sql = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS target"
    candidates_df = edges_df.selectExpr("explode(array(a, b)) AS node", target_sql)
    min_hash_target = F.expr(f"min_by(target, (xxhash64({seed}, target), target))")
    return candidates_df.groupBy("node").agg(min_hash_target.alias("target"))


def _relabel_merged_nodes(
    df: DataFrame, node_col: str, merge_lookup: Lookup
) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    packed_df = df.select(F.struct("*").alias("row"), F.col(node_col).alias("node"))
    relabelled_row = F.col("row").withField(node_col, F.coalesce("target", "node"))
    return (
        merge_lookup.join(packed_df, "left", costly=True)
        .select(relabelled_row.alias("row"))
        .select("row.*")
    )
