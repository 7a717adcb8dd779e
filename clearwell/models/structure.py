"""Unsupervised analysis of the core chemistry features: PCA, anomaly detection and clustering."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.analysis.readings import analysis_value
from clearwell.functions.literals import is_in
from clearwell.models.features import (
    CORE_TESTS,
    FEATURES,
    MAX_CLASSES,
    drop_incomplete_samples,
    compute_moments_by_label,
    compute_moments,
    dot_product_sql,
)
from clearwell.scale.groups import exact_quantiles
from clearwell.scale.scratch import stored
from clearwell.schema import SAMPLE_KEY, SERIES_KEY, STATION_KEY
from clearwell.sources.tables import create_small_dataframe

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.458

# A correlation matrix with a smaller determinant cannot be inverted reliably.
_SINGULARITY_TOLERANCE = 1e-9

_LOADINGS_SCHEMA = "component INT, feature STRING, loading DOUBLE, variance_share DOUBLE, sample_count BIGINT"


def compute_principal_components(samples_df: DataFrame) -> DataFrame:
    """Return the eigenvectors of the feature correlation matrix, by descending eigenvalue.

    The result is empty unless complete samples outnumber features and no feature is constant.
    """
    moments = compute_moments(drop_incomplete_samples(samples_df))
    loadings = []
    if moments and moments.count > len(FEATURES) and moments.varies.all():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        for component, index in enumerate(np.argsort(-eigenvalues), start=1):
            vector, variance_share = eigenvectors[:, index], eigenvalues[index] / len(
                FEATURES
            )
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            loadings += [
                (component, feature, loading, variance_share, moments.count)
                for feature, loading in zip(FEATURES, vector, strict=True)
            ]
    return create_small_dataframe(samples_df.sparkSession, loadings, _LOADINGS_SCHEMA)


def score_anomalies(
    samples_df: DataFrame,
    min_samples: int = 30,
    threshold: float = ANOMALY_THRESHOLD,
    max_sample_types: int = MAX_CLASSES,
) -> DataFrame:
    """Score each complete sample by squared Mahalanobis distance from its sample type's mean."""
    complete_df = drop_incomplete_samples(samples_df)
    models = [
        (
            sample_type,
            moments.mean.tolist(),
            np.linalg.inv(np.linalg.cholesky(moments.covariance)).tolist(),
        )
        for sample_type, moments in compute_moments_by_label(
            complete_df, F.col("sample_type"), max_sample_types
        ).items()
        if moments.count >= min_samples
        and moments.varies.all()
        and np.linalg.det(moments.correlation) >= _SINGULARITY_TOLERANCE
    ]
    schema = "sample_type STRING, mean ARRAY<DOUBLE>, whitening ARRAY<ARRAY<DOUBLE>>"
    centred_exprs = (f"({name} - mean[{index}])" for index, name in enumerate(FEATURES))
    score_sql = f"aggregate(whitening, 0D, (total, w) -> total + pow({dot_product_sql('w', centred_exprs)}, 2))"
    return (
        complete_df.join(
            F.broadcast(
                create_small_dataframe(samples_df.sparkSession, models, schema)
            ),
            "sample_type",
        )
        .selectExpr(*SAMPLE_KEY, f"{score_sql} AS score")
        .withColumn("is_anomaly", F.col("score") > threshold)
    )


def build_station_profiles(readings_df: DataFrame) -> DataFrame:
    """Return exact feature medians per site and sample type, dropping incomplete profiles."""
    values_df = readings_df.filter(is_in("test", CORE_TESTS)).withColumn(
        "value", analysis_value()
    )
    medians_df = exact_quantiles(values_df, SERIES_KEY, "value", {"median": 0.5})
    profiles_df = (
        medians_df.groupBy(*STATION_KEY)
        .pivot("test", list(CORE_TESTS))
        .agg(F.first("median"))
    )
    return drop_incomplete_samples(profiles_df.toDF(*STATION_KEY, *FEATURES))


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Run k-means on standardised profiles and return each one's cluster and centroid distance."""
    profiles_df = stored(profiles_df)
    moments = compute_moments(profiles_df)
    if moments is None or not moments.varies.any():
        return profiles_df.selectExpr(*STATION_KEY, "0 AS cluster", "0D AS distance")
    scaled_cols = (
        (F.col(name) - float(mean)) / float(stddev) if has_variance else F.lit(0.0)
        for name, mean, stddev, has_variance in zip(
            FEATURES, moments.mean, moments.deviation, moments.varies, strict=True
        )
    )
    features_df = profiles_df.withColumns(dict(zip(FEATURES, scaled_cols, strict=True)))
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    # The default solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-3, solver="row")
    clustered_df = (
        kmeans.setPredictionCol("cluster").fit(features_df).transform(features_df)
    )

    centroids_df = clustered_df.groupBy("cluster").agg(
        *(F.avg(n).alias(f"mean_{n}") for n in FEATURES)
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in FEATURES
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster").selectExpr(
        *STATION_KEY, "cluster", f"sqrt({squared_distance_sql}) AS distance"
    )
