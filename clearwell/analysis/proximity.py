"""Exact neighbour searches on whole-metre grid positions, without comparing all pairs."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.numbers import floor_divide
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

_POINT_COLUMNS = ["easting", "northing"]
_CELL_COLUMNS = ["cell_x", "cell_y"]

# A cell with more distinct positions than this is crowded.
CELL_CAPACITY = 256
# A crowded cell is cut into this many strips each way.
_FAN_OUT = 4


def find_nearest_within_radius(
    origins: DataFrame, targets: DataFrame, radius: int
) -> DataFrame:
    """For each distinct position of ``origins``, the ``targets`` within ``radius`` metres.

    The result has the position, the number of such targets as ``target_count``, and the nearest as
    ``nearest_code`` and ``distance``. Positions without one may be absent.

    Origins look into the cells around them. A cell with more than ``CELL_CAPACITY`` positions is
    never listed: it is counted whole if it lies inside the circle, and is cut into smaller cells
    only where it crosses the circle or may hold the nearest target.
    """
    side = _FAN_OUT ** max(0, math.ceil(math.log(max(radius, 1), _FAN_OUT)) - 1)
    points = stored(
        targets.groupBy(*_integer_coordinates()).agg(
            F.count("*").alias("weight"), F.min("site_code").alias("code")
        )
    )
    searches = origins.select(*_integer_coordinates()).distinct()
    probes = searches.withColumns(
        {"is_counted": F.lit(False), "reach": F.lit(radius**2)}
    )
    for axis, cell in zip(_POINT_COLUMNS, _CELL_COLUMNS, strict=True):
        ends = (floor_divide(F.col(axis) + shift, side) for shift in (-radius, radius))
        probes = probes.withColumn(cell, F.explode(F.sequence(*ends)))

    findings = []
    while True:
        probes = probes.filter(f"{_squared_distance_to_cell_sql(side)} <= reach")
        points = points.withColumns(_cell_indices(side))
        crowded = Lookup(
            _summarise_cells(points).filter(f"size > {CELL_CAPACITY}"), _CELL_COLUMNS
        )
        findings.append(_search_leaf_cells(probes, crowded.join(points, "left_anti")))
        if crowded.row_count == 0:
            break
        visits = stored(_compute_distance_bounds(crowded.join(probes), radius))
        findings.append(
            visits.filter("is_inside AND NOT is_counted").select(
                *_POINT_COLUMNS, "weight"
            )
        )
        probes = _expand_to_subcells(visits, radius)
        points = stored(crowded.join(points, "left_semi"))
        side //= _FAN_OUT

    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), findings)
    return found.groupBy(*_POINT_COLUMNS).agg(
        F.sum("weight").alias("target_count"),
        F.min("nearest")["code"].alias("nearest_code"),
        F.sqrt(F.min("nearest")["squared"]).alias("distance"),
    )


def linking_cell_id(radius: int) -> Column:
    """The name of a position's cell, on a grid so fine that a cell's points are all in range."""
    return F.concat_ws(":", *_cell_indices(_linking_cell_size(radius)).values())


def build_cell_edges(sites: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` between those linking cells that have two points within ``radius``.

    Together with the cells themselves, they connect exactly what all close pairs would connect.
    A cell has a dozen neighbours to check, and its area bounds its distinct positions.
    """
    side = _linking_cell_size(radius)
    span = math.ceil(radius / side)
    cells = stored(
        sites.select(*_integer_coordinates())
        .withColumns(_cell_indices(side))
        .groupBy(*_CELL_COLUMNS)
        .agg(F.collect_set(F.struct(*_POINT_COLUMNS)).alias("points"))
        .withColumn("name", F.concat_ws(":", *_CELL_COLUMNS))
    )
    steps = range(-span, span + 1)
    ahead = (
        ", ".join(f"({x}, {y})" for x in steps for y in steps if (x, y) > (0, 0))
        or "(0, 0)"
    )
    probes = cells.selectExpr("*", f"inline(array({ahead})) AS (dx, dy)").selectExpr(
        "cell_x + dx AS cell_x", "cell_y + dy AS cell_y", "name AS a", "points AS own"
    )
    close = f"{_squared_distance_sql('p.easting - q.easting', 'p.northing - q.northing')} <= {radius**2}"
    faces_cell = f"{_squared_distance_to_cell_sql(side, 'p.')} <= {radius**2}"
    touching = f"exists(own, p -> {faces_cell} AND exists(points, q -> {close}))"
    return (
        probes.join(cells, _CELL_COLUMNS).filter(touching).selectExpr("a", "name AS b")
    )


def _linking_cell_size(radius: int) -> int:
    return math.isqrt(radius**2 // 2) + 1


def _integer_coordinates() -> list[Column]:
    return [F.col(axis).cast("long").alias(axis) for axis in _POINT_COLUMNS]


def _cell_indices(side: int) -> dict[str, Column]:
    indices = (floor_divide(F.col(axis).cast("long"), side) for axis in _POINT_COLUMNS)
    return dict(zip(_CELL_COLUMNS, indices, strict=True))


def _squared_distance_sql(dx: str, dy: str) -> str:
    return f"(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def _squared_distance_to_cell_sql(side: int, prefix: str = "") -> str:
    """SQL for the squared distance from the position under ``prefix`` to the row's cell."""
    offsets = (
        f"{prefix}easting - cell_x * {side}",
        f"{prefix}northing - cell_y * {side}",
    )
    return _squared_distance_sql(
        *(f"greatest(-({offset}), {offset} - {side - 1}, 0)" for offset in offsets)
    )


def _summarise_cells(points: DataFrame) -> DataFrame:
    bounds = (
        F.expr(f"{end}({axis}) AS {end}_{axis}")
        for axis in _POINT_COLUMNS
        for end in ("min", "max")
    )
    sizes = (F.count("*").alias("size"), F.sum("weight").alias("weight"))
    return points.groupBy(*_CELL_COLUMNS).agg(*sizes, *bounds)


def _search_leaf_cells(probes: DataFrame, points: DataFrame) -> DataFrame:
    """What each probe finds in a cell of at most ``CELL_CAPACITY`` positions."""
    by_code = F.sort_array(F.collect_list(F.struct("code", *_POINT_COLUMNS, "weight")))
    lists = Lookup(
        points.groupBy(*_CELL_COLUMNS).agg(by_code.alias("points")), _CELL_COLUMNS
    )
    # The distance and the place in the list share one number, which keeps this a hash aggregate.
    found = (
        lists.join(probes)
        .selectExpr("*", "posexplode(points) AS (place, p)")
        .withColumn(
            "squared",
            F.expr(
                _squared_distance_sql("p.easting - easting", "p.northing - northing")
            ),
        )
        .filter("squared <= reach")
        .groupBy(*_POINT_COLUMNS, *_CELL_COLUMNS)
        .agg(
            F.expr("sum(if(is_counted, 0, p.weight))").alias("weight"),
            F.expr(f"min(squared * {CELL_CAPACITY} + place)").alias("best"),
        )
    )
    code = f"points[int(best % {CELL_CAPACITY})].code"
    nearest = f"struct(best DIV {CELL_CAPACITY} AS squared, {code} AS code) AS nearest"
    return lists.join(found, costly=True).selectExpr(*_POINT_COLUMNS, "weight", nearest)


def _compute_distance_bounds(probes: DataFrame, radius: int) -> DataFrame:
    """Bound the distances from each origin to the points of the crowded cells that it reaches."""
    near = _squared_distance_sql(
        *(
            f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)"
            for axis in _POINT_COLUMNS
        )
    )
    far = _squared_distance_sql(
        *(
            f"greatest(max_{axis} - {axis}, {axis} - min_{axis})"
            for axis in _POINT_COLUMNS
        )
    )
    return (
        probes.selectExpr(
            *_POINT_COLUMNS,
            *_CELL_COLUMNS,
            "is_counted",
            "weight",
            f"{near} near",
            f"{far} far",
        )
        .filter(f"near <= {radius**2}")
        .withColumn("is_inside", F.col("far") <= radius**2)
        .withColumn("best", F.min("far").over(Window.partitionBy(*_POINT_COLUMNS)))
    )


def _expand_to_subcells(visits: DataFrame, radius: int) -> DataFrame:
    probes = visits.withColumns(
        {
            "is_counted": F.col("is_inside"),
            "reach": F.expr(f"if(is_inside, best, {radius**2})"),
        }
    ).filter("near <= reach")
    for cell in _CELL_COLUMNS:
        first = F.col(cell) * _FAN_OUT
        probes = probes.withColumn(
            cell, F.explode(F.sequence(first, first + _FAN_OUT - 1))
        )
    return probes.select(*_POINT_COLUMNS, *_CELL_COLUMNS, "is_counted", "reach")
