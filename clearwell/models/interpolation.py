"""Spatial interpolation of concentrations between monitoring sites, using kriging.

A site's log concentration is modelled as its map's mean, plus a spatial field with exponential
covariance, plus a site-specific nugget effect. The spatial share of the variance is fitted per map.
Where spatial correlation is weak, estimates stay near the mean and prediction intervals are wide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import constant
from clearwell.functions.numbers import floor_divide, is_finite
from clearwell.models import kriging
from clearwell.operators.geodesy import is_on_grid
from clearwell.scale.groups import exact_quantiles
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

# Matches units of amount per sample volume or mass, such as mg/l, no/100ml or ug/kg.
CONCENTRATION_UNIT_PATTERN = r"(?i)/\d*([mcdu]?l|m3|k?g)\b|^pp[mbt]$"

_MAP_KEY = ["sample_type", "test", "unit"]
_CELL_KEY = ["x", "y"]

# Lags at which covariance is estimated, and candidate range parameters, both in cells.
_LAGS = (1, 2, 3, 5, 8)
_RANGES = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
# The mean distance between two points in the same cell.
_WITHIN_CELL_DISTANCE = 0.52
# Reserve at least 5 percent of the variance for the nugget effect.
_MAX_SMOOTH_SHARE = 0.95

_TILE_CELLS = 24
# Each tile also uses the sites within this many cells of its boundary.
_HALO_CELLS = 8
# The 95th percentile of the normal distribution, for a 90 percent interval.
_Z_SCORE_90 = 1.6449


def interpolate_map(
    readings: DataFrame,
    cell_metres: int = 5000,
    reach_cells: int = 2,
    min_sites: int = 5,
    *,
    max_cells_per_site: float | None = None,
) -> DataFrame:
    """Interpolate a map for each sample type and concentration with at least ``min_sites`` sites.

    A map covers the full bounding box of its sites, including gaps, with square cells that are
    ``cell_metres`` wide. All maps share one grid, so they can be overlaid. To reduce output size,
    ``max_cells_per_site`` doubles the cell width of a sparse map until it is within that limit.

    ``low`` and ``high`` form a nominal 90 percent prediction interval for the median of a new site
    at a cell's centre, and ``nearby_sites`` counts the sites within ``reach_cells``. Sites are
    aggregated by cell and each map is solved per tile, so the work per task is bounded by the tile
    area regardless of site density.
    """
    if cell_metres < 1 or not (max_cells_per_site is None or max_cells_per_site > 0):
        raise ValueError("cell_metres and max_cells_per_site must be positive")
    sites = stored(_compute_site_medians(readings))
    grids = Lookup(
        _define_map_grids(sites, cell_metres, min_sites, max_cells_per_site), _MAP_KEY
    )
    cells = stored(_aggregate_sites_by_cell(grids.join(sites)))
    variance = (
        "(sum(squares) - pow(sum(total), 2) / sum(sites)) / greatest(sum(sites) - 1, 1)"
    )
    map_stats = cells.groupBy(*_MAP_KEY).agg(
        F.sum("sites").alias("all_sites"),
        F.expr("sum(total) / sum(sites)").alias("level"),
        F.expr(f"greatest({variance}, 1e-12)").alias("variance"),
    )
    map_stats = Lookup(map_stats, _MAP_KEY)
    centred = stored(
        map_stats.join(cells).withColumn("excess", F.expr("total - sites * level"))
    )
    models = Lookup(
        grids.join(map_stats.join(_fit_covariance(centred), costly=True)), _MAP_KEY
    )

    tile_cells = centred.select(*_MAP_KEY, *_CELL_KEY, "sites", "excess")
    tiles = grids.table
    for axis, size_column in zip(_CELL_KEY, ("width", "height"), strict=True):
        tile_bounds = (
            floor_divide(F.col(axis) + _HALO_CELLS * sign, _TILE_CELLS)
            for sign in (-1, 1)
        )
        tile_cells = tile_cells.withColumn(
            f"tile_{axis}", F.explode(F.sequence(*tile_bounds))
        )
        last_tile = floor_divide(F.col(size_column) - 1, _TILE_CELLS)
        tiles = tiles.withColumn(
            f"tile_{axis}", F.explode(F.sequence(F.lit(0), last_tile))
        )
    tile_key = [*_MAP_KEY, "tile_x", "tile_y"]
    in_bounds = f"tile_x * {_TILE_CELLS} < width AND tile_y * {_TILE_CELLS} < height"
    tile_cells = tile_cells.unionByName(
        tiles.select(*tile_key), allowMissingColumns=True
    )
    tile_cells = models.join(tile_cells).filter(
        f"least(tile_x, tile_y) >= 0 AND {in_bounds}"
    )
    # Tiles are small but CPU-intensive, so repartition explicitly to stop AQE coalescing by size.
    predictions = (
        tile_cells.withColumns(
            {"tile_size": F.lit(_TILE_CELLS), "reach": F.lit(reach_cells)}
        )
        .repartition(readings.sparkSession.sparkContext.defaultParallelism, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(kriging.predict_tile, kriging.PREDICTION_SCHEMA)
    )
    return predictions.selectExpr(
        *_MAP_KEY,
        "(x + 0.5D) * cell_metres AS easting",
        "(y + 0.5D) * cell_metres AS northing",
        "cell_metres",
        "nearby_sites",
        "pow(10, value) AS estimate",
        f"pow(10, value - {_Z_SCORE_90} * deviation) AS low",
        f"pow(10, value + {_Z_SCORE_90} * deviation) AS high",
    )


def _compute_site_medians(readings: DataFrame) -> DataFrame:
    """Compute the median log concentration at each location."""
    result = F.col("result")
    is_concentration = F.col("unit").rlike(CONCENTRATION_UNIT_PATTERN)
    is_valid = is_on_grid() & (result > 0) & is_finite(result) & is_concentration
    log_values = (
        readings.dropna(subset=_MAP_KEY)
        .filter(is_valid)
        .withColumn("value", F.log10(result))
    )
    return exact_quantiles(
        log_values, [*_MAP_KEY, "easting", "northing"], "value", {"median": 0.5}
    )


def _define_map_grids(
    sites: DataFrame,
    min_cell_metres: int,
    min_sites: int,
    max_cells_per_site: float | None,
) -> DataFrame:
    """Compute each map's cell size, origin cell, and width and height in cells."""
    doublings = "0"
    if max_cells_per_site:
        area = (
            f"(east - west + {min_cell_metres}) * (north - south + {min_cell_metres})"
        )
        doublings = f"greatest(ceil(log2({area} / (sites * {max_cells_per_site * min_cell_metres**2}D)) / 2), 0)"
    return (
        sites.groupBy(*_MAP_KEY)
        .agg(
            F.count("*").alias("sites"),
            F.min("easting").alias("west"),
            F.max("easting").alias("east"),
            F.min("northing").alias("south"),
            F.max("northing").alias("north"),
        )
        .filter(F.col("sites") >= min_sites)
        .withColumn(
            "cell_metres", F.expr(f"shiftleft({min_cell_metres}L, int({doublings}))")
        )
        .selectExpr(
            *_MAP_KEY,
            "cell_metres",
            "floor(west / cell_metres) AS first_x",
            "floor(south / cell_metres) AS first_y",
            "floor(east / cell_metres) - first_x + 1 AS width",
            "floor(north / cell_metres) - first_y + 1 AS height",
        )
    )


def _aggregate_sites_by_cell(sites_with_grid: DataFrame) -> DataFrame:
    x = F.expr("floor(easting / cell_metres) - first_x AS x")
    y = F.expr("floor(northing / cell_metres) - first_y AS y")
    return sites_with_grid.groupBy(*_MAP_KEY, x, y).agg(
        F.count("*").alias("sites"),
        F.sum("median").alias("total"),
        F.expr("sum(median * median)").alias("squares"),
    )


def _fit_covariance(cells: DataFrame) -> DataFrame:
    """Fit each map's ``sill`` and ``range`` to the empirical covariances at a few lags."""
    centred_sum_squares = "(squares - 2 * level * total + sites * level * level)"
    within_cell = cells.selectExpr(
        *_MAP_KEY,
        "variance",
        f"{_WITHIN_CELL_DISTANCE}D AS lag",
        "sites * (sites - 1) / 2 AS pairs",
        f"(excess * excess - {centred_sum_squares}) / 2 AS products",
    )
    offsets = ", ".join(f"({lag}, 0), (0, {lag})" for lag in _LAGS)
    shifted = cells.selectExpr("*", f"inline(array({offsets})) AS (dx, dy)").selectExpr(
        *_MAP_KEY,
        "x + dx AS x",
        "y + dy AS y",
        "dx + dy AS lag",
        "sites AS n",
        "excess AS other",
    )
    between_cells = cells.join(shifted, [*_MAP_KEY, *_CELL_KEY]).selectExpr(
        *_MAP_KEY, "variance", "lag", "sites * n AS pairs", "excess * other AS products"
    )
    sill = f"least(greatest(try_divide(agreement, weight), 0), {_MAX_SMOOTH_SHARE} * variance)"
    loss = "sill * sill * weight - 2 * sill * agreement"
    return (
        within_cell.unionByName(between_cells)
        .withColumn("range", F.explode(constant(_RANGES)))
        .groupBy(*_MAP_KEY, "variance", "range")
        .agg(
            F.expr("sum(products * exp(-lag / range))").alias("agreement"),
            F.expr("sum(pairs * exp(-2 * lag / range))").alias("weight"),
        )
        .withColumn("sill", F.expr(sill))
        .groupBy(*_MAP_KEY)
        .agg(F.expr(f"min_by((sill, range), ({loss}, range))").alias("best"))
        .select(*_MAP_KEY, "best.*")
    )
