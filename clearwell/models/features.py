"""Model features built from each sample's core chemistry tests, and their moments."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.analysis.chemistry import column_name, build_sample_matrix
from clearwell.analysis.readings import analysis_value
from clearwell.scale.scratch import stored

CORE_TESTS = (
    "pH",
    "Temperature of Water",
    "Conductivity at 25 C",
    "Ammoniacal Nitrogen as N",
    "Nitrate as N",
    "Chloride",
)
FEATURES = tuple(map(column_name, CORE_TESTS))

# Samples before this year form the training set, and the rest form the test set.
FIRST_TEST_YEAR = 2020

# Moments are collected to the driver, so labels must have low cardinality, such as sample type.
MAX_CLASSES = 1000

# A feature whose range is below this tolerance is treated as constant.
_NOISE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Moments:
    """The count, mean, scatter matrix, minimum and maximum of a set of feature vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def pooled(cls, groups: Sequence[Moments]) -> Moments:
        """Merge the moments of all ``groups``."""
        count = sum(group.count for group in groups)
        mean = sum(group.count * group.mean for group in groups) / count
        scatter = sum(
            g.scatter + g.count * np.outer(g.mean - mean, g.mean - mean) for g in groups
        )
        lowest = np.min([group.lowest for group in groups], axis=0)
        return cls(
            count,
            mean,
            scatter,
            lowest,
            np.max([group.highest for group in groups], axis=0),
        )

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the features that vary by more than rounding noise."""
        return self.highest - self.lowest >= _NOISE_TOLERANCE

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.count - 1, 1)

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        return self.covariance / np.outer(self.deviation, self.deviation)


def build_core_features(readings: DataFrame) -> DataFrame:
    """Materialise a table with one row per sample and its ``FEATURES`` on their analysis scales."""
    return stored(build_sample_matrix(readings, CORE_TESTS, analysis_value()))


def drop_incomplete_samples(samples: DataFrame) -> DataFrame:
    """Drop samples with any missing feature."""
    return samples.dropna(subset=FEATURES)


def split_by_time(
    samples: DataFrame, first_test_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split samples into a training set and a test set that starts at ``first_test_year``."""
    is_training = F.year("sampled_at") < first_test_year
    return samples.filter(is_training), samples.filter(~is_training)


def compute_moments_by_label(
    samples: DataFrame, label: Column, max_classes: int = MAX_CLASSES
) -> dict[Hashable, Moments]:
    """Compute the feature moments for each value of ``label``, in one pass over ``samples``."""

    def aggregate_features(agg_name: str) -> Column:
        return F.expr(f"array({', '.join(f'{agg_name}({name})' for name in FEATURES)})")

    # Spark deduplicates identical aggregates, so sorting each pair's arguments halves the work.
    covar_exprs = (
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in FEATURES for b in FEATURES
    )
    summary = samples.groupBy(label.alias("label")).agg(
        F.count("*"),
        aggregate_features("avg"),
        F.expr(f"array({', '.join(covar_exprs)})"),
        aggregate_features("min"),
        aggregate_features("max"),
    )
    class_rows = summary.orderBy("label").limit(max_classes + 1).collect()
    if len(class_rows) > max_classes:
        raise ValueError(f"Cannot model more than {max_classes} classes of sample")
    shape = (len(FEATURES), len(FEATURES))
    return {
        name: Moments(
            n, np.array(mean), n * np.reshape(covariance, shape), *np.array(min_max)
        )
        for name, n, mean, covariance, *min_max in class_rows
    }


def compute_moments(samples: DataFrame) -> Moments | None:
    """Return the feature moments of all ``samples``, or None if there are no samples."""
    return compute_moments_by_label(samples, F.lit(True)).get(True)


def dot_product_sql(weights: str, terms: Iterable[str]) -> str:
    """Build a SQL expression for the dot product of the array ``weights`` with ``terms``."""
    return (
        "("
        + " + ".join(f"{weights}[{i}] * {term}" for i, term in enumerate(terms))
        + ")"
    )
