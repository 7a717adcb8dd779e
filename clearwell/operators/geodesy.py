"""Convert British National Grid (EPSG:27700) to WGS-84 (EPSG:4326) with column expressions.

The projection and the datum shift follow Ordnance Survey, *A Guide to Coordinate Systems in Great
Britain*; the last step is Bowring's formula (1976). The datum shift is accurate to a few metres.
The conversion is non-iterative and costs about ten trigonometric calls per row. It is cheaper than
a join against the distinct coordinates, needs no shuffle, and supports streaming.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Semi-axes of the two ellipsoids, in metres.
AIRY_A, AIRY_B = 6377563.396, 6356256.909
WGS84_A, WGS84_B = 6378137.0, 6356752.314245

# The grid's Transverse Mercator projection parameters and valid extent.
GRID_SCALE_FACTOR = 0.9996012717
ORIGIN_LATITUDE = math.radians(49)
ORIGIN_LONGITUDE = math.radians(-2)
ORIGIN_EASTING = 400000.0
ORIGIN_NORTHING = -100000.0
MAX_EASTING, MAX_NORTHING = 700000, 1300000

# Helmert transformation from OSGB36 to WGS-84 (position-vector convention).
HELMERT_TRANSLATION_METRES = (446.448, -125.157, 542.060)
HELMERT_ROTATION_ARC_SECONDS = (0.150, 0.247, 0.842)
HELMERT_SCALE_PPM = -20.489

# Each step derives intermediate columns from earlier steps. A single nested expression would
# repeat the common subexpressions thousands of times.
_TRANSFORM_STEPS = (
    # Footpoint latitude: the latitude on the central meridian at this northing.
    {"_mu": "(northing - {origin_northing}) / {meridian_radius} + {origin_mu}"},
    {"_sin2": "sin(2 * _mu)", "_cos2": "cos(2 * _mu)"},
    {
        "_foot": "_mu + _sin2 * ({d2} + 2 * {d4} * _cos2 + {d6} * (4 * _cos2 * _cos2 - 1))"
    },
    {"_sin": "sin(_foot)", "_cos": "cos(_foot)"},
    # _k is the ratio of the two radii of curvature, and _q is the easting as an angle.
    {
        "_tan": "_sin / _cos",
        "_t2": "_sin * _sin / (_cos * _cos)",
        "_k": "(1 - {airy_e2} * _sin * _sin) / (1 - {airy_e2})",
        "_q": "(easting - {origin_easting}) * sqrt(1 - {airy_e2} * _sin * _sin) / {scaled_a}",
    },
    # Latitude and longitude on the Airy ellipsoid.
    {
        "_phi": """_foot - _tan * _k * _q * _q * (1 / 2 - _q * _q * (
            (5 + 3 * _t2 + (_k - 1) * (1 - 9 * _t2)) / 24
            - _q * _q * (61 + _t2 * (90 + 45 * _t2)) / 720))""",
        "_lambda": """{origin_longitude} + _q / _cos * (1 - _q * _q * (
            (_k + 2 * _t2) / 6 - _q * _q * ((5 + _t2 * (28 + 24 * _t2)) / 120
            - _q * _q * (61 + _t2 * (662 + _t2 * (1320 + 720 * _t2))) / 5040)))""",
    },
    # Cartesian coordinates at height zero.
    {"_sin_phi": "sin(_phi)", "_cos_phi": "cos(_phi)"},
    {"_nu": "{airy_a} / sqrt(1 - {airy_e2} * _sin_phi * _sin_phi)"},
    {
        "_x0": "_nu * _cos_phi * cos(_lambda)",
        "_y0": "_nu * _cos_phi * sin(_lambda)",
        "_z0": "_nu * (1 - {airy_e2}) * _sin_phi",
    },
    # Helmert datum shift.
    {
        "_x": "{tx} + {stretch} * (_x0 - {rz} * _y0 + {ry} * _z0)",
        "_y": "{ty} + {stretch} * ({rz} * _x0 + _y0 - {rx} * _z0)",
        "_z": "{tz} + {stretch} * ({rx} * _y0 - {ry} * _x0 + _z0)",
    },
    # Convert back to geodetic coordinates using the sine and cosine of the parametric latitude.
    {"_p": "sqrt(_x * _x + _y * _y)", "_h": "_z * {wgs_a} / {wgs_b}"},
    {"_su": "_h / sqrt(_p * _p + _h * _h)", "_cu": "_p / sqrt(_p * _p + _h * _h)"},
)
_LAT_LON_SQL = {
    "latitude": """degrees(atan2(_z + {wgs_focus} / {wgs_b} * _su * _su * _su,
                                 _p - {wgs_focus} / {wgs_a} * _cu * _cu * _cu))""",
    "longitude": "degrees(atan2(_y, _x))",
}


def with_wgs84(df: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude``. Both are null if ``easting`` or ``northing`` is null."""
    constants = {
        name: f"({value!r}D)" for name, value in _transform_constants().items()
    }

    def add_columns(
        input_df: DataFrame, formulas: dict[str, str], template: str
    ) -> DataFrame:
        exprs = (
            f"{template.format(formula)} AS {name}"
            for name, formula in formulas.items()
        )
        return input_df.selectExpr("*", *(expr.format(**constants) for expr in exprs))

    # Non-nullable intermediate columns remove most null-check branches from the generated code.
    for step in _TRANSFORM_STEPS:
        df = add_columns(df, step, "coalesce({}, 0)")
    wgs84_df = add_columns(
        df, _LAT_LON_SQL, "if(easting IS NULL OR northing IS NULL, NULL, {})"
    )
    return wgs84_df.drop(*(name for step in _TRANSFORM_STEPS for name in step))


def convert_grid_to_wgs84(df: DataFrame) -> DataFrame:
    """Replace ``easting`` and ``northing`` with latitude and longitude, if both columns exist."""
    if not {"easting", "northing"} <= set(df.columns):
        return df
    return with_wgs84(df).drop("easting", "northing")


def distinct_positions(df: DataFrame) -> DataFrame:
    """Return the distinct (easting, northing) pairs where both coordinates are present."""
    return df.select("easting", "northing").dropna().distinct()


def is_on_grid() -> Column:
    """Check whether the coordinates are within the grid's valid extent."""
    return F.expr(
        f"easting BETWEEN 0 AND {MAX_EASTING} AND northing BETWEEN 0 AND {MAX_NORTHING}"
    )


def _transform_constants() -> dict[str, float]:
    n = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
    # Series in the third flattening (n) convert between geodetic and rectifying latitude.
    origin_mu = (
        ORIGIN_LATITUDE
        - (3 * n / 2 - 9 * n**3 / 16) * math.sin(2 * ORIGIN_LATITUDE)
        + 15 * n**2 / 16 * math.sin(4 * ORIGIN_LATITUDE)
        - 35 * n**3 / 48 * math.sin(6 * ORIGIN_LATITUDE)
    )
    rotations = (
        math.radians(seconds / 3600) for seconds in HELMERT_ROTATION_ARC_SECONDS
    )
    return {
        "origin_mu": origin_mu,
        "d2": 3 * n / 2 - 27 * n**3 / 32,
        "d4": 21 * n**2 / 16,
        "d6": 151 * n**3 / 96,
        "meridian_radius": GRID_SCALE_FACTOR * AIRY_A / (1 + n) * (1 + n**2 / 4),
        "origin_easting": ORIGIN_EASTING,
        "origin_northing": ORIGIN_NORTHING,
        "origin_longitude": ORIGIN_LONGITUDE,
        "airy_a": AIRY_A,
        "airy_e2": 1 - (AIRY_B / AIRY_A) ** 2,
        "scaled_a": GRID_SCALE_FACTOR * AIRY_A,
        **dict(zip(("tx", "ty", "tz"), HELMERT_TRANSLATION_METRES, strict=True)),
        **dict(zip(("rx", "ry", "rz"), rotations, strict=True)),
        "stretch": 1 + HELMERT_SCALE_PPM / 1e6,
        "wgs_a": WGS84_A,
        "wgs_b": WGS84_B,
        "wgs_focus": WGS84_A**2 - WGS84_B**2,
    }
