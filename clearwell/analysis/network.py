"""Analyse the monitoring network's site locations, names and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.analysis import proximity
from clearwell.functions.literals import is_in
from clearwell.operators.filters import is_placeholder
from clearwell.operators.geodesy import is_on_grid
from clearwell.rules import DEFAULT_RULES, Rules
from clearwell.scale.components import with_connected_component
from clearwell.scale.groups import (
    Groups,
    RunningAggregate,
    exact_quantiles,
    apply_per_group,
)
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

# The kinds of registered site that release water into the environment.
DISCHARGE_KINDS = ("sewage", "trade", "mine", "landfill")


def position_periods(readings: DataFrame) -> DataFrame:
    """Build contiguous validity periods (SCD Type 2) for each site code's name and position."""
    site_attributes = F.struct("site", "easting", "northing")
    visits = (
        readings.dropna(subset=["site_code", "easting", "northing"])
        .groupBy("sampled_at", "site_code")
        .agg(F.min_by(site_attributes, "record_id").alias("state"))
    )

    def build_periods(df: DataFrame, groups: Groups) -> DataFrame:
        sampled_at = F.col("sampled_at")
        df = groups.scan(
            df,
            sampled_at,
            previous=RunningAggregate("max", F.struct("sampled_at", "state")),
        )
        df = df.withColumn(
            "change", F.expr("if(state <=> previous.state, NULL, sampled_at)")
        )
        changed_at = F.col("change")
        df = groups.scan(
            df,
            sampled_at,
            last_change=RunningAggregate("max", changed_at),
            valid_to=RunningAggregate("min", changed_at, "after"),
        )
        valid_from = F.coalesce("change", "last_change").alias("valid_from")
        periods = df.select("site_code", valid_from, "valid_to", "state.*")
        return periods.groupBy(*periods.columns).agg(F.count("*").alias("visit_count"))

    return apply_per_group(stored(visits), ["site_code"], build_periods)


def summarise_squares(readings: DataFrame, side: int = 10_000) -> DataFrame:
    """Summarise each test by grid square, using a median of site medians to weight sites equally."""
    corners = {
        f"square_{axis}": F.expr(f"int(floor({axis} / {side}) * {side})")
        for axis in ("easting", "northing")
    }
    keys = [*corners, "test", "unit"]
    site_stats = exact_quantiles(
        readings.filter(is_on_grid()).withColumns(corners),
        [*keys, "site"],
        "result",
        {"level": 0.5},
        readings=F.count("*"),
        highest=F.max("result"),
    )
    square_stats = exact_quantiles(
        stored(site_stats.drop("site")),
        keys,
        "level",
        {"typical_value": 0.5},
        row_count=F.sum("readings"),
        site_count=F.count("*"),
        max_value=F.max("highest"),
    )
    return square_stats.select(
        *keys, "row_count", "site_count", "typical_value", "max_value"
    )


def roll_up_areas(final_df: DataFrame, sites: DataFrame, tests: DataFrame) -> DataFrame:
    """Count rows, flags and sites by area, test group and year, with subtotals and a grand total."""
    areas = Lookup(sites.select("site_code", "area_name"), ["site_code"])
    test_groups = Lookup(tests.select("test_code", "test_group"), ["test_code"])
    dimensions = ["area_name", "test_group", "source_year"]
    input_columns = ["site_code", "site", "test_code", "source_year", "outlier_flag"]
    # Pre-aggregate by site before the area join and the rollup: the site table grows with the
    # network, and the rollup duplicates its input for each grouping level.
    site_counts = (
        test_groups.join(final_df.select(*input_columns), "left", costly=True)
        .groupBy("site_code", "site", "test_group", "source_year")
        .agg(F.count("*").alias("rows"), F.count_if("outlier_flag").alias("flagged"))
    )
    with_areas = areas.join(site_counts, "left", costly=True).fillna(
        "unknown", dimensions[:2]
    )
    summary = with_areas.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("rows").alias("row_count"),
        F.sum("flagged").alias("flagged_count"),
        F.count_distinct("site").alias("site_count"),
    )
    return summary.select(
        "depth", *dimensions, "row_count", "flagged_count", "site_count"
    )


def find_nearest_sites(
    sites: DataFrame,
    origin_kinds: Sequence[str] = DISCHARGE_KINDS,
    target_kind: str = "river",
    radius: int = 5000,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the nearest ``target_kind`` site within ``radius`` m of each ``origin_kinds`` site."""
    origins = sites.filter(is_in("site_kind", origin_kinds))
    targets = sites.filter(
        (F.col("site_kind") == target_kind) & _has_valid_coordinates(rules)
    )
    nearest = proximity.find_nearest_within_radius(
        origins.filter(_has_valid_coordinates(rules)), targets, radius
    )
    return (
        Lookup(nearest, ["easting", "northing"])
        .join(origins, "left")
        .select(
            "site_code",
            F.col("nearest_code").alias(f"{target_kind}_site_code"),
            F.col("distance").alias("distance_m"),
            F.expr("coalesce(target_count, 0)").alias("candidate_count"),
        )
    )


def cluster_sites(
    sites: DataFrame, radius: int = 50, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find connected components of sites that share a name or lie within ``radius`` metres.

    Nodes are grid cells small enough that all their sites are within ``radius`` of each other.
    Nodes that share a name are linked only to the one with the lowest ID, so the edge count grows
    linearly regardless of site density.
    """
    cell_id = F.when(_has_valid_coordinates(rules), proximity.linking_cell_id(radius))
    nodes = sites.withColumn(
        "node", F.coalesce(cell_id, F.concat(F.lit("site:"), "site_code"))
    )
    shared_names = (
        nodes.dropna(subset=["site_label"])
        .groupBy("site_label")
        .agg(F.min("node").alias("hub"), F.count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    name_edges = (
        Lookup(shared_names, ["site_label"])
        .join(nodes)
        .selectExpr("hub AS a", "node AS b")
    )
    spatial_edges = proximity.build_cell_edges(
        sites.filter(_has_valid_coordinates(rules)), radius
    )
    site_components = stored(
        with_connected_component(
            nodes.select("site_code", "node"), name_edges.union(spatial_edges)
        )
    )

    def add_cluster_stats(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.attach(df, group_code=F.min("site_code"), group_size=F.count("*"))

    return apply_per_group(site_components, ["component"], add_cluster_stats).select(
        "site_code", "group_code", "group_size"
    )


def _has_valid_coordinates(rules: Rules) -> Column:
    return F.isnotnull("easting") & F.isnotnull("northing") & ~is_placeholder(rules)
