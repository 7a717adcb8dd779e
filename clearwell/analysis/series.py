"""Time series analysis. Each series is keyed by site, sample type and test, with unique timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.clock import DAY, HOUR, microseconds, month_start
from clearwell.functions.numbers import floor_divide
from clearwell.rules import WATER_TEMPERATURE
from clearwell.scale.groups import Groups, RunningAggregate, apply_per_group
from clearwell.scale.scratch import stored
from clearwell.schema import SERIES_KEY, STATION_KEY


def resample_monthly(readings: DataFrame, max_gap: int = 2) -> DataFrame:
    """Compute monthly means per series, linearly interpolating gaps of up to ``max_gap`` months."""
    monthly_df = readings.groupBy(
        *SERIES_KEY, month_start(F.col("sampled_at")).alias("month")
    ).agg(F.count("*").alias("rows"), F.avg("result").alias("level"))
    # After aggregation, a series has one row per calendar month regardless of sampling frequency.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    intervals_df = monthly_df.withColumns(
        {
            "span": F.months_between(F.lead("month").over(series_window), "month").cast(
                "int"
            ),
            "rise": F.lead("level").over(series_window) - F.col("level"),
        }
    )
    month_offsets = F.expr(
        f"explode(sequence(0, if(span <= {max_gap + 1}, span - 1, 0)))"
    )
    return intervals_df.withColumn("step", month_offsets).selectExpr(
        *SERIES_KEY,
        "add_months(month, step) AS month_start",
        "if(step = 0, rows, 0) AS row_count",
        "if(step = 0, level, level + rise * step / span) AS mean",
        "step > 0 AS is_filled",
    )


def trailing_statistics(readings: DataFrame, days: int = 365) -> DataFrame:
    """Compute the rolling count, mean and maximum of each reading's series over ``days`` days.

    Spark recomputes a sliding frame for every row, which is quadratic for high-frequency logger
    data. Instead, time is split into window-sized blocks, so that every window is the suffix of
    one block plus the prefix of the next, and both are running aggregates (van Herk, 1992).
    """
    window_micros = days * DAY

    def compute_rolling_stats(df: DataFrame, series_groups: Groups) -> DataFrame:
        time_micros = F.col("time")
        with_time_df = df.withColumn("time", microseconds(F.col("sampled_at")))
        with_previous_df = series_groups.scan(
            with_time_df, time_micros, previous=RunningAggregate("max", time_micros)
        )
        # Duplicate each reading into the next block, at the time it expires from the window.
        exploded_df = with_previous_df.withColumn(
            "expiry", F.expr("explode(array(0, 1))")
        ).withColumn(
            "block", floor_divide(time_micros, window_micros) + F.col("expiry")
        )
        head_value = F.expr("if(expiry = 0, result, NULL)")
        tail_value = F.expr("if(expiry = 1, result, NULL)")
        running_stats_df = series_groups.subdivided("block").scan(
            exploded_df,
            F.expr(f"2 * pmod(time, {window_micros}) - expiry"),
            head_count=RunningAggregate("sum", F.expr("1 - expiry")),
            head_sum=RunningAggregate("sum", head_value),
            head_max=RunningAggregate("max", head_value),
            tail_count=RunningAggregate("sum", F.col("expiry"), "after"),
            tail_sum=RunningAggregate("sum", tail_value, "after"),
            tail_max=RunningAggregate("max", tail_value, "after"),
        )
        count_sql = "(1 + coalesce(head_count, 0) + coalesce(tail_count, 0))"
        return running_stats_df.filter("expiry = 0").selectExpr(
            "record_id",
            f"{count_sql} AS window_count",
            f"(result + coalesce(head_sum, 0) + coalesce(tail_sum, 0)) / {count_sql} AS window_mean",
            "greatest(result, head_max, tail_max) AS window_max",
            f"(time - previous) / {DAY} AS days_since_previous",
        )

    return apply_per_group(readings, SERIES_KEY, compute_rolling_stats)


def with_latest_temperature(readings: DataFrame, max_hours: int = 72) -> DataFrame:
    """Add the station's latest water temperature to each non-temperature reading.

    This is an as-of join with a tolerance of ``max_hours``, implemented as a single ordered pass
    over both kinds of reading.
    """
    is_temperature = F.col("test") == WATER_TEMPERATURE

    def forward_fill_temperature(df: DataFrame, station_groups: Groups) -> DataFrame:
        temperature_first_order = F.struct(
            "sampled_at", F.when(~is_temperature, F.col("test"))
        )
        temperature_reading = F.when(is_temperature, F.struct("sampled_at", "result"))
        return station_groups.scan(
            df,
            temperature_first_order,
            latest=RunningAggregate("max", temperature_reading),
        )

    age_micros = microseconds(F.col("sampled_at")) - microseconds(
        F.col("latest.sampled_at")
    )
    matched_temperature = F.when(age_micros <= max_hours * HOUR, F.col("latest"))
    return (
        apply_per_group(readings, STATION_KEY, forward_fill_temperature)
        .filter(~is_temperature)
        .select(
            "record_id",
            "test",
            "result",
            matched_temperature["result"].alias("temperature"),
            matched_temperature["sampled_at"].alias("temperature_at"),
        )
    )


def find_episodes(final: DataFrame) -> DataFrame:
    """Find runs of consecutive outliers to separate sustained faults or spills from one-off errors."""

    def aggregate_episodes(df: DataFrame, series_groups: Groups) -> DataFrame:
        # Outliers belong to the same episode if they share the same next non-outlier timestamp.
        recovery_time = RunningAggregate(
            "min", F.expr("if(outlier_flag, NULL, sampled_at)"), "after"
        )
        return (
            series_groups.scan(df, F.col("sampled_at"), recovered_at=recovery_time)
            .filter("outlier_flag")
            .groupBy(*SERIES_KEY, "recovered_at")
            .agg(
                F.min("sampled_at").alias("started_at"),
                F.max("sampled_at").alias("ended_at"),
                F.count("*").alias("row_count"),
                F.min("result").alias("min_value"),
                F.max("result").alias("max_value"),
            )
        )

    valid_df = final.dropna(subset=["site", "sampled_at"])
    series_df = stored(
        valid_df.select(*SERIES_KEY, "sampled_at", "result", "outlier_flag")
    )
    output_columns = (
        "started_at",
        "ended_at",
        "row_count",
        "min_value",
        "max_value",
        "recovered_at",
    )
    return apply_per_group(series_df, SERIES_KEY, aggregate_episodes).select(
        *SERIES_KEY, *output_columns
    )
