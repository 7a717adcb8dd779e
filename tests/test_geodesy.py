"""Tests for grid-to-WGS-84 conversion against reference points and an independent inverse."""

import itertools

import numpy as np
import pytest

from clearwell.operators import geodesy
from clearwell.sources.tables import create_small_dataframe
from tests.support import values


def convert_to_lat_lon(spark, points):
    rows = [(index, *point) for index, point in enumerate(points)]
    grid_df = create_small_dataframe(
        spark, rows, "record_id INT, easting DOUBLE, northing DOUBLE"
    )
    return values(geodesy.convert_grid_to_wgs84(grid_df), "latitude", "longitude")


def convert_to_grid(latitude, longitude):
    """Convert WGS-84 to grid coordinates using Krüger's series instead of the Ordnance Survey guide's."""
    phi, lam = np.radians([latitude, longitude])
    e2 = 1 - (geodesy.WGS84_B / geodesy.WGS84_A) ** 2
    normal = np.array(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )
    surface_xyz = (
        geodesy.WGS84_A / np.sqrt(1 - e2 * normal[2] ** 2) * normal * [1, 1, 1 - e2]
    )
    # Over Britain, the Airy ellipsoid lies about 50 m above the WGS-84 ellipsoid.
    shifted_xyz = (surface_xyz + 50 * normal - geodesy.HELMERT_TRANSLATION_METRES) / (
        1 + geodesy.HELMERT_SCALE_PPM / 1e6
    )
    x, y, z = shifted_xyz - np.cross(
        np.radians(np.array(geodesy.HELMERT_ROTATION_ARC_SECONDS) / 3600), shifted_xyz
    )

    a, b = geodesy.AIRY_A, geodesy.AIRY_B
    n = (a - b) / (a + b)
    e = np.sqrt(1 - (b / a) ** 2)
    coefficients = [
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
        13 * n**2 / 48 - 3 * n**3 / 5,
        61 * n**3 / 240,
    ]

    def project(phi, lam):
        t = np.sinh(np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi)))
        sphere = np.arctan2(t, np.cos(lam)) + 1j * np.arctanh(
            np.sin(lam) / np.hypot(1, t)
        )
        plane = sphere + sum(
            c * np.sin(2 * j * sphere) for j, c in enumerate(coefficients, start=1)
        )
        return plane * geodesy.GRID_SCALE_FACTOR * a / (1 + n) * (1 + n**2 / 4)

    point = project(
        np.arctan2(z, np.hypot(x, y) * (1 - e**2)), np.arctan2(y, x) + np.radians(2)
    )
    return point.imag + 400000, point.real - project(np.radians(49), 0).real - 100000


def test_conversion_matches_reference_points(spark):
    cases = {
        (400000, 300000): (52.5977924, -2.0014331),
        (530000, 180000): (51.5039908, -0.1283539),
        (651409.903, 313177.270): (52.6579786, 1.7160520),
    }
    assert np.array(convert_to_lat_lon(spark, cases)) == pytest.approx(
        np.array([*cases.values()]), abs=1e-7
    )


def test_full_grid_round_trips_within_centimetres(spark):
    points = list(
        itertools.product(range(0, 700001, 100000), range(0, 1300001, 130000))
    )
    round_tripped = [
        convert_to_grid(*lat_lon) for lat_lon in convert_to_lat_lon(spark, points)
    ]
    assert np.array(round_tripped) == pytest.approx(np.array(points), abs=0.05)


def test_null_and_extreme_coordinates_do_not_raise(spark):
    actual = convert_to_lat_lon(
        spark, [(None, 1.0), (1.0, None), (np.inf, 0.0), (1e300, -1e300)]
    )
    assert actual[:2] == [(None, None)] * 2
    assert None not in actual[2] + actual[3]


def test_conversion_is_noop_without_grid_columns(spark):
    assert geodesy.convert_grid_to_wgs84(spark.range(1)).columns == ["id"]
