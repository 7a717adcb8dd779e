"""Simple kriging of one map tile, using the cells in the tile and its halo."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREDICTION_SCHEMA = (
    "sample_type STRING, test STRING, unit STRING, cell_metres BIGINT, x BIGINT, y BIGINT, "
    "nearby_sites BIGINT, value DOUBLE, deviation DOUBLE"
)
_PASSTHROUGH_COLUMNS = ("sample_type", "test", "unit", "cell_metres")


def predict_tile(cells: pa.Table) -> pa.Table:
    """Predict the ``value`` and standard ``deviation`` for a new site in each cell of the tile.

    The input has one placeholder row with null ``sites``, so tiles with no data are predicted too.
    """
    (model,) = cells.slice(0, 1).to_pylist()
    cells = cells.filter(cells["sites"].is_valid())
    sill, variance = model["sill"], model["variance"]
    tile_size = model["tile_size"]
    radius = model["reach"]
    site_counts = cells["sites"].to_numpy()
    observed_xy = np.column_stack([cells["x"].to_numpy(), cells["y"].to_numpy()])
    origin = tile_size * np.array([model["tile_x"], model["tile_y"]])
    shape = np.minimum(tile_size, np.array([model["width"], model["height"]]) - origin)
    target_xy = origin + np.indices(shape).reshape(2, -1).T

    distances = _pairwise_distances(observed_xy, target_xy)
    observed_cov = sill * np.exp(
        -_pairwise_distances(observed_xy, observed_xy) / model["range"]
    )
    cross_cov = sill * np.exp(-distances / model["range"])
    weights = np.linalg.solve(
        observed_cov + np.diag((variance - sill) / site_counts), cross_cov
    )
    # The last term adds the uncertainty of the map's mean, scaled by its weight in the prediction.
    prediction_variance = (
        variance
        - (weights * cross_cov).sum(axis=0)
        + (1 - weights.sum(axis=0)) ** 2 * variance / model["all_sites"]
    )
    return pa.table(
        {
            **{
                name: pa.repeat(model[name], len(target_xy))
                for name in _PASSTHROUGH_COLUMNS
            },
            "x": target_xy[:, 0] + model["first_x"],
            "y": target_xy[:, 1] + model["first_y"],
            "nearby_sites": site_counts @ (distances <= radius),
            "value": model["level"]
            + (cells["excess"].to_numpy() / site_counts) @ weights,
            "deviation": np.sqrt(prediction_variance),
        }
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.subtract.outer(left[:, axis], right[:, axis]) ** 2 for axis in (0, 1))
    )
