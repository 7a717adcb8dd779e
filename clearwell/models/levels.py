"""Small per-test and per-station models, all fitted together in a single job."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.analysis import kernels
from clearwell.functions.literals import constant
from clearwell.models import censored
from clearwell.rules import WATER_TEMPERATURE
from clearwell.scale.concurrent import run_together
from clearwell.scale.hot_keys import find_hot_keys
from clearwell.scale.scratch import stored
from clearwell.schema import SERIES_KEY, STATION_KEY
from clearwell.sources.tables import create_small_dataframe

_RADIANS_PER_DAY = 2 * math.pi / 365.25
_COMMON_YEAR = 2001


def fit_year_effects(readings: DataFrame) -> DataFrame:
    """Estimate each test's yearly level, adjusted for stations joining and leaving the network.

    Log results are fitted by least squares as a station effect plus a year effect. Eliminating
    the station effects leaves one equation per year, which is solved directly without iteration.
    """
    yearly_stats = (
        readings.filter("result > 0")
        .groupBy(*SERIES_KEY, F.col("source_year").alias("column"))
        .agg(F.count("*").alias("weight"), F.avg(F.ln("result")).alias("mean"))
    )
    stations = yearly_stats.groupBy(*SERIES_KEY).agg(
        F.expr("collect_list((column, weight, mean)) AS cells")
    )
    effects = (
        stations.selectExpr("test AS group", "cells")
        .mapInArrow(kernels.normal_equations, kernels.NORMAL_EQUATIONS_SCHEMA)
        .groupBy("group", "a", "b")
        .agg(*(F.sum(name).alias(name) for name in ("overlap", "weight", "excess")))
        .groupBy("group")
        .applyInArrow(kernels.solve_effects, kernels.LEVEL_EFFECTS_SCHEMA)
    )
    return effects.selectExpr(
        "group AS test",
        "level AS source_year",
        "bigint(weight) AS row_count",
        "base_level AS base_year",
        "exp(effect) AS year_index",
    )


def fit_censored_lognormal(
    readings: DataFrame, min_measured: int = 10, min_ratio: float = 1.01
) -> DataFrame:
    """Fit a lognormal by maximum likelihood to each test with results censored at a method limit.

    A test needs ``min_measured`` measured results with a max/min ratio above ``min_ratio``. Limits
    are used at their exact values. If a test has too many distinct limits for one task, each
    iteration of its fit is aggregated across tasks. A fit that does not converge fails the job.
    """
    side = F.expr("CASE qualifier WHEN '<' THEN 1 WHEN '>' THEN -1 ELSE 0 END")
    # Aggregate each test's measured results to one row, and its censored ones to one row per limit.
    summary = stored(
        readings.filter("result > 0")
        .select("test", side.alias("side"), "result", F.ln("result").alias("value"))
        .groupBy("test", "side", F.expr("side * result AS signed_limit"))
        .agg(
            F.count("*").alias("count"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.expr(f"max(result) > {min_ratio}D * min(result)").alias("varies"),
        )
        .withColumn(
            "suffices", F.expr(f"side = 0 AND count >= {min_measured} AND varies")
        )
    )
    hot_keys = find_hot_keys(summary, ["test"])
    unskewed = summary if hot_keys is None else hot_keys.outside(summary)
    fits = unskewed.groupBy("test").applyInArrow(
        censored.fit_normal, censored.FIT_SCHEMA
    )
    if hot_keys is not None:
        spark = readings.sparkSession
        hot_tests = hot_keys.within(summary).select("test").distinct().collect()
        hot_summaries = (
            summary.filter(F.col("test").eqNullSafe(row.test)) for row in hot_tests
        )
        hot_fits = run_together(
            spark, [partial(_fit_distributed, df) for df in hot_summaries]
        )
        fits = fits.union(
            create_small_dataframe(
                spark, list(filter(None, hot_fits)), censored.FIT_SCHEMA
            )
        )
    return fits.selectExpr(
        "test",
        "row_count",
        "censored_count",
        "exp(mean) AS geometric_mean",
        "exp(deviation) AS geometric_sd",
    )


def _fit_distributed(summary: DataFrame) -> tuple | None:
    limits = stored(summary.filter("side != 0").select("side", "count", "mean"))
    measured = summary.filter("suffices").first()
    if measured is None:
        return None

    def sum_terms(point: np.ndarray) -> np.ndarray:
        batch_fn = partial(
            censored.terms_by_batch, measured=measured.asDict(), point=point
        )
        partial_sums = limits.mapInArrow(
            batch_fn, ", ".join(f"{name} DOUBLE" for name in censored.LIKELIHOOD_TERMS)
        )
        return np.array(partial_sums.groupBy().sum().first())

    return censored.fit(
        measured.asDict(), limits.agg(F.sum("count")).first()[0], sum_terms
    )


def forecast_temperatures(
    readings: DataFrame, min_rows: int = 12, min_months: int = 6
) -> DataFrame:
    """Fit a yearly sine wave to each station's water temperature, and evaluate it mid-month."""
    angle = F.dayofyear("sampled_at") * _RADIANS_PER_DAY
    moments = (
        readings.filter(F.col("test") == WATER_TEMPERATURE)
        .withColumns({"c": F.cos(angle), "s": F.sin(angle), "y": F.col("result")})
        .groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.expr("bit_count(bit_or(shiftleft(1, month(sampled_at))))").alias(
                "months"
            ),
            *(F.avg(name).alias(name) for name in "csy"),
            *(
                F.covar_pop(a, b).alias(a + b)
                for a, b in ("cc", "ss", "cs", "cy", "sy", "yy")
            ),
        )
        .filter(f"row_count >= {min_rows} AND months >= {min_months}")
    )
    fits = moments.selectExpr(
        "*",
        "try_divide(cy * ss - sy * cs, cc * ss - cs * cs) AS cosine",
        "try_divide(sy * cc - cy * cs, cc * ss - cs * cs) AS sine",
    )
    mid_month_days = (
        date(_COMMON_YEAR, month, 15).timetuple().tm_yday for month in range(1, 13)
    )
    angles = constant([day * _RADIANS_PER_DAY for day in mid_month_days])
    return fits.select("*", F.posexplode(angles).alias("month", "angle")).selectExpr(
        *STATION_KEY,
        "month + 1 AS month_number",
        "y + cosine * (cos(angle) - c) + sine * (sin(angle) - s) AS expected_temperature",
        "row_count",
        "sqrt(greatest(yy - cosine * cy - sine * sy, 0)) AS rmse",
    )
