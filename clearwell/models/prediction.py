"""Predictive models trained on earlier samples and applied to later ones.

Training uses no randomness, so a fit does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import constant
from clearwell.models.features import (
    FEATURES,
    FIRST_TEST_YEAR,
    MAX_CLASSES,
    Moments,
    drop_incomplete_samples,
    compute_moments_by_label,
    split_by_time,
    dot_product_sql,
)
from clearwell.schema import SAMPLE_KEY
from clearwell.sources.tables import create_small_dataframe

PROBE_FEATURES = ("ph", "temperature_of_water", "conductivity_at_25_c")

# Chloride's share of the ions changes from fresh to brackish to salt water, so the piecewise
# linear fit has knots at these log conductivities.
_CONDUCTIVITY_KNOTS = (3.0, 4.0)

# A sample's influence on the fit is capped once its log-scale residual exceeds this threshold.
_HUBER_LIMIT = 0.2
_IRLS_ITERATIONS = 2

# Avoids a singular system when features are constant or collinear.
_RIDGE_PENALTY = 1e-6


def predict_chloride(
    samples: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict log chloride from probe measurements for the held-out samples.

    The model is piecewise linear, and is refitted with Huber weights for robustness to
    decimal-point errors.
    """
    hinge_terms = (
        f"greatest(conductivity_at_25_c - {knot}, 0)" for knot in _CONDUCTIVITY_KNOTS
    )
    features = F.array(*map(F.expr, [*PROBE_FEATURES, *hinge_terms]))
    examples = samples.dropna(subset=[*PROBE_FEATURES, "chloride"]).select(
        *SAMPLE_KEY,
        F.col("chloride").alias("actual"),
        array_to_vector(features).alias("features"),
    )
    training, held_out = split_by_time(examples, first_test_year)
    if training.isEmpty():
        return held_out.selectExpr(*SAMPLE_KEY, "actual", "double(NULL) AS predicted")

    estimator = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
    )
    model = estimator.fit(training.withColumn("weight", F.lit(1.0)))
    huber_weight = F.expr(
        f"{_HUBER_LIMIT} / greatest(abs(actual - predicted), {_HUBER_LIMIT})"
    )
    for _ in range(_IRLS_ITERATIONS):
        weighted = model.transform(training).withColumn("weight", huber_weight)
        model = estimator.fit(weighted.drop("predicted"))
    return model.transform(held_out).select(*SAMPLE_KEY, "actual", "predicted")


def classify_water(
    samples: DataFrame,
    first_test_year: int = FIRST_TEST_YEAR,
    max_kinds: int = MAX_CLASSES,
) -> DataFrame:
    """Classify the water type of each held-out sample using linear discriminant analysis."""
    training, held_out = split_by_time(
        drop_incomplete_samples(samples), first_test_year
    )
    class_moments = compute_moments_by_label(training, F.col("sample_type"), max_kinds)
    if not class_moments:
        null_predictions = (
            "string(NULL) AS predicted_type",
            "double(NULL) AS confidence",
        )
        return held_out.selectExpr(*SAMPLE_KEY, *null_predictions)

    pooled_cov = sum(m.scatter for m in class_moments.values()) / sum(
        m.count for m in class_moments.values()
    )
    precision = np.linalg.inv(pooled_cov + _RIDGE_PENALTY * np.eye(len(FEATURES)))
    discriminants = [
        [*(precision @ m.mean), np.log(m.count) - m.mean @ precision @ m.mean / 2]
        for m in class_moments.values()
    ]
    scores = F.expr(
        f"transform(discriminants, w -> {dot_product_sql('w', [*FEATURES, '1'])})"
    )
    scored = (
        held_out.withColumn("discriminants", constant(discriminants))
        .withColumn("scores", scores)
        .withColumn("best", F.array_max("scores"))
    )
    predicted_type = F.element_at(
        constant(list(class_moments)), F.expr("int(array_position(scores, best))")
    )
    confidence = F.expr(
        "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best))"
    )
    return scored.select(
        *SAMPLE_KEY,
        predicted_type.alias("predicted_type"),
        confidence.alias("confidence"),
    )


def impute_features(
    samples: DataFrame,
    min_features: int = 4,
    first_test_year: int = FIRST_TEST_YEAR,
    min_rows: int = 20,
) -> DataFrame:
    """Estimate every feature, observed or missing, from the sample's other features.

    Each combination of observed features has its own regression. All are fitted from a single pass
    that aggregates the training samples' moments by missingness pattern. Each regression drops as
    few predictors as needed to reach ``min_rows`` training samples.
    """
    presence_bits = (
        f"if({name} IS NULL, 0, {1 << index})" for index, name in enumerate(FEATURES)
    )
    with_pattern = samples.withColumn("pattern", F.expr(" + ".join(presence_bits)))
    training, _ = split_by_time(with_pattern, first_test_year)
    pattern_moments = compute_moments_by_label(
        training.fillna(0.0, FEATURES), F.col("pattern")
    )

    # The join expands each sample into one row per feature, and drops samples with too few features.
    models = create_small_dataframe(
        samples.sparkSession,
        list(_fit_imputation_models(pattern_moments, min_features, max(min_rows, 1))),
        "pattern INT, target INT, feature STRING, weights ARRAY<DOUBLE>",
    )
    estimate = dot_product_sql(
        "weights", [*(f"coalesce({name}, 0)" for name in FEATURES), "1"]
    )
    return with_pattern.join(F.broadcast(models), "pattern").selectExpr(
        *SAMPLE_KEY,
        "feature",
        f"array({', '.join(FEATURES)})[target] AS observed",
        f"{estimate} AS estimated",
    )


def _fit_imputation_models(
    pattern_moments: Mapping[int, Moments], min_features: int, min_rows: int
) -> Iterator[tuple]:
    indices = range(len(FEATURES))
    for size in range(min_features, len(FEATURES) + 1):
        for observed in itertools.combinations(indices, size):
            for target, name in enumerate(FEATURES):
                predictors = [index for index in observed if index != target]
                weights = _fit_regression(pattern_moments, target, predictors, min_rows)
                yield _to_bitmask(observed), target, name, weights


def _fit_regression(
    pattern_moments: Mapping[int, Moments],
    target: int,
    predictors: list[int],
    min_rows: int,
) -> list | None:
    """Fit weights and an intercept for ``target``, using as many ``predictors`` as the data allows."""
    for size in range(len(predictors), -1, -1):
        for subset in map(list, itertools.combinations(predictors, size)):
            mask = _to_bitmask([target, *subset])
            groups = [
                group
                for pattern, group in pattern_moments.items()
                if pattern & mask == mask
            ]
            if sum(group.count for group in groups) < (min_rows if subset else 1):
                continue
            pooled = Moments.pooled(groups)
            regularised_cov = pooled.covariance[
                np.ix_(subset, subset)
            ] + _RIDGE_PENALTY * np.eye(size)
            weights = np.zeros(len(FEATURES))
            weights[subset] = np.linalg.solve(
                regularised_cov, pooled.covariance[subset, target]
            )
            return [*weights, pooled.mean[target] - weights @ pooled.mean]
    return None


def _to_bitmask(indices: Sequence[int]) -> int:
    return sum(1 << index for index in indices)
