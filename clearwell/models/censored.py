"""Maximum-likelihood estimation of a normal distribution from a summary of partly censored data.

A summary has one row with ``side`` 0 for the measured (uncensored) values. Each other row counts
the values left-censored (``side`` 1) or right-censored (-1) at one limit, stored in ``mean``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_SCHEMA = "test STRING, row_count BIGINT, censored_count BIGINT, mean DOUBLE, deviation DOUBLE"

# Contributions of censored values to the log likelihood, gradient and negative Hessian at a point.
LIKELIHOOD_TERMS = (
    "value",
    "slope_0",
    "slope_1",
    "bend_00",
    "bend_01",
    "bend_10",
    "bend_11",
)
LikelihoodTermsFn = Callable[[np.ndarray], np.ndarray]

MAX_STEPS = 200
_TOLERANCE = 1e-10
_LOG_ROOT_TWO_PI = math.log(2 * math.pi) / 2
# Below this z-score the normal CDF is close to underflow.
_LOWER_TAIL_CUTOFF = -30.0


def fit_normal(summary: pa.Table) -> pa.Table:
    """Fit one test. The result is empty unless it has censored values and enough measured ones."""
    limits = summary.filter(pc.field("side") != 0)
    fits = [
        fit(
            measured,
            pc.sum(limits["count"]).as_py(),
            partial(limit_terms, limits, measured),
        )
        for measured in summary.filter(summary["suffices"]).to_pylist()
        if limits.num_rows
    ]
    types = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
    names = [column.split()[0] for column in FIT_SCHEMA.split(", ")]
    return pa.table(
        [pa.array([row[i] for row in fits], t) for i, t in enumerate(types)], names
    )


def fit(measured: Mapping, censored_count: int, terms_fn: LikelihoodTermsFn) -> tuple:
    """Return a ``FIT_SCHEMA`` row. ``terms_fn`` sums ``LIKELIHOOD_TERMS`` over the test's limits."""
    inverse_stddev, scaled_mean = _maximise_likelihood(
        measured["count"], terms_fn, measured["test"]
    )
    stddev = math.sqrt(measured["variance"]) / inverse_stddev
    counts = measured["count"] + censored_count, censored_count
    return measured["test"], *counts, measured["mean"] + scaled_mean * stddev, stddev


def limit_terms(
    limits: pa.Table | pa.RecordBatch, measured: Mapping, point: np.ndarray
) -> np.ndarray:
    """Compute ``LIKELIHOOD_TERMS`` for ``limits``, standardised by the measured mean and variance."""
    sides, counts, values = (
        limits[name].to_numpy() for name in ("side", "count", "mean")
    )
    standardised = (values - measured["mean"]) / math.sqrt(measured["variance"])
    design = sides[:, None] * np.column_stack(
        [standardised, -np.ones_like(standardised)]
    )
    z = design @ point
    log_prob = _log_cdf(z)
    hazard = np.exp(-z * z / 2 - _LOG_ROOT_TWO_PI - log_prob)
    neg_hessian = (design.T * (counts * np.clip(hazard * (z + hazard), 0, 1))) @ design
    return np.array(
        [counts @ log_prob, *design.T @ (counts * hazard), *neg_hessian.ravel()]
    )


def terms_by_batch(
    batches: Iterator[pa.RecordBatch], measured: Mapping, point: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row of ``LIKELIHOOD_TERMS`` for each batch of limits."""
    for limits in batches:
        yield pa.record_batch(
            list(limit_terms(limits, measured, point)[:, None]), names=LIKELIHOOD_TERMS
        )


def _maximise_likelihood(n: int, terms_fn: LikelihoodTermsFn, test: str) -> np.ndarray:
    """Run Newton's method, given ``n`` measured values with mean 0 and variance 1.

    The log likelihood is concave in 1 / stddev and mean / stddev (Olsen, 1978), so halving any
    step that does not improve it converges to the global maximum.
    """
    point = np.array([1.0, 0.0])
    step = np.zeros(2)
    min_loglik = -math.inf
    for _ in range(MAX_STEPS):
        while (trial := point + step)[0] <= 0:
            step /= 2
        censored_loglik, censored_gradient, censored_neg_hessian = np.split(
            terms_fn(trial), [1, 3]
        )
        loglik = n * (math.log(trial[0]) - trial @ trial / 2) + censored_loglik[0]
        if loglik < min_loglik:
            step /= 2
            continue
        point = trial
        min_loglik = loglik * (1 + _TOLERANCE)
        gradient = n * (np.array([1 / point[0], 0]) - point) + censored_gradient
        neg_hessian = n * np.diag(
            [1 + point[0] ** -2, 1]
        ) + censored_neg_hessian.reshape(2, 2)
        step = np.linalg.solve(neg_hessian, gradient)
        if (np.abs(step) <= _TOLERANCE * np.array([point[0], 1 + abs(point[1])])).all():
            return point + step
    raise ArithmeticError(f"The fit of {test} did not converge in {MAX_STEPS} steps")


def _log_cdf(z: np.ndarray) -> np.ndarray:
    z_body = np.maximum(z, _LOWER_TAIL_CUTOFF)
    z_tail = np.minimum(z, _LOWER_TAIL_CUTOFF)
    exact = np.log(np.vectorize(math.erfc)(-z_body / math.sqrt(2)) / 2)
    series = 1 - z_tail**-2 + 3 * z_tail**-4 - 15 * z_tail**-6 + 105 * z_tail**-8
    return np.where(
        z > _LOWER_TAIL_CUTOFF,
        exact,
        np.log(series / -z_tail) - z_tail * z_tail / 2 - _LOG_ROOT_TWO_PI,
    )
