"""Sensor time series in device time: resampling, cross-sensor alignment and water balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.times import (
    to_day,
    floor_period,
    seconds_between,
    period_to_timestamp,
    ceil_period,
)
from weirwatch.operators.ordered import FOLLOWING_ROWS, Slices, max_of, min_of
from weirwatch.operators.readings import (
    filter_not_null,
    filter_readings_by_type,
    valued,
)
from weirwatch.vocabulary import (
    HUMIDITY,
    INACTIVITY_THRESHOLD_SECONDS,
    TEMPERATURE,
    TICK_INTERVAL_SECONDS,
    WATER_LEVEL,
    WEATHER_TYPE_IDS,
    WIND,
)


def _steps(readings: DataFrame, slices: Slices) -> DataFrame:
    """Deduplicate by sensor and timestamp, keeping the latest arrival, and add the previous timestamp and value."""

    def deduplicate_and_lag(df: DataFrame, time_slices: Slices) -> DataFrame:
        deduplicated = df.groupBy("sensor_id", "gathered_at").agg(
            F.max_by("value", "id").alias("value")
        )
        return time_slices.with_previous(deduplicated, "gathered_at", "value")

    return slices.by_group(readings, deduplicate_and_lag)


def resample(
    readings: DataFrame,
    interval: int = TICK_INTERVAL_SECONDS,
    max_gap: int = INACTIVITY_THRESHOLD_SECONDS,
) -> DataFrame:
    """Resample to a grid of ``interval`` seconds, interpolating linearly across gaps of at most ``max_gap``."""
    slices = Slices.plan(readings, ["sensor_id"], ["gathered_at"])
    steps = _steps(valued(readings, "sensor_id", "gathered_at"), slices)
    start = F.col("previous_gathered_at")
    end = F.col("gathered_at")
    grid_time = F.col("grid_time")
    value = F.col("value")
    previous = F.col("previous_value")
    first_point = F.when(
        seconds_between(start, end) <= max_gap, floor_period(start, interval) + 1
    ).otherwise(ceil_period(end, interval))
    last_point = floor_period(end, interval)
    points = steps.withColumn(
        "point",
        F.explode(
            F.when(first_point <= last_point, F.sequence(first_point, last_point))
        ),
    )
    elapsed, duration = (
        (time - start).cast("decimal(18, 6)").cast("double")
        for time in (grid_time, end)
    )
    return points.withColumn(
        "grid_time", period_to_timestamp("point", interval)
    ).select(
        "sensor_id",
        "grid_time",
        F.when(grid_time == end, value)
        .otherwise(previous + (value - previous) * (elapsed / duration))
        .alias("value"),
        (grid_time != end).alias("interpolated"),
    )


def compute_water_balance(
    readings: DataFrame, sensors: DataFrame, max_gap: int = INACTIVITY_THRESHOLD_SECONDS
) -> DataFrame:
    """Compute the total rise, total fall and time-weighted mean per water level sensor and day."""
    gauge_readings = filter_readings_by_type(readings, sensors, [WATER_LEVEL.id])
    levels = valued(gauge_readings, "gathered_at").filter(F.col("value") >= 0)
    value = F.col("value")
    previous = F.col("previous_value")
    gap_seconds = seconds_between("previous_gathered_at", "gathered_at")
    return (
        _steps(levels, Slices.plan(gauge_readings, ["sensor_id"], ["gathered_at"]))
        .filter(gap_seconds <= max_gap)
        .groupBy("sensor_id", to_day("gathered_at").alias("day"))
        .agg(
            F.sum(F.greatest(value - previous, F.lit(0.0))).alias("risen"),
            F.sum(F.greatest(previous - value, F.lit(0.0))).alias("fallen"),
            F.sum(gap_seconds).alias("covered_seconds"),
            (F.sum((value + previous) / 2 * gap_seconds) / F.sum(gap_seconds)).alias(
                "mean_level"
            ),
        )
    )


def align_weather(
    readings: DataFrame, sensors: DataFrame, tolerance: int = TICK_INTERVAL_SECONDS
) -> DataFrame:
    """Match each temperature reading to its gateway's nearest humidity and wind within ``tolerance`` seconds.

    This is a nearest-match as-of join that avoids generating candidate pairs by forward-filling
    and backward-filling readings along each gateway's timeline. Ties are broken by the earlier
    timestamp, then by the greater id.
    """
    weather = filter_not_null(
        filter_readings_by_type(readings, sensors, WEATHER_TYPE_IDS),
        "gateway_id",
        "gathered_at",
    )
    timeline = weather.withColumn("seeks", F.col("type_id") == TEMPERATURE.id)
    slices = Slices.plan(timeline, ["gateway_id"], ["gathered_at", "seeks", "id"])

    def build_candidate(type_id: int, tie_breaker: Column) -> Column:
        return F.when(
            F.col("type_id") == type_id,
            F.struct("gathered_at", tie_breaker.alias("rank"), "id", "value"),
        )

    window_aggs, match_columns = {}, []
    for sensor_type in (HUMIDITY, WIND):
        window_aggs[f"past_{sensor_type.name}"] = max_of(
            build_candidate(sensor_type.id, F.col("id"))
        )
        window_aggs[f"future_{sensor_type.name}"] = min_of(
            build_candidate(sensor_type.id, F.bitwise_not("id")), FOLLOWING_ROWS
        )
        nearest = _pick_nearest(
            F.col(f"past_{sensor_type.name}"),
            F.col(f"future_{sensor_type.name}"),
            tolerance,
        )
        match_columns += [
            nearest["id"].alias(f"{sensor_type.name}_id"),
            nearest["value"].alias(sensor_type.name),
        ]
    temperatures = slices.with_totals(valued(timeline), **window_aggs).filter("seeks")
    return temperatures.select(
        F.col("id").alias("reading_id"),
        "gateway_id",
        "gathered_at",
        F.col("value").alias("temperature"),
        *match_columns,
    )


def _pick_nearest(past: Column, future: Column, tolerance: int) -> Column:
    past_ts = past["gathered_at"]
    current_ts = F.col("gathered_at")
    future_ts = future["gathered_at"]
    past_gap = seconds_between(past_ts, current_ts)
    future_gap = seconds_between(current_ts, future_ts)
    past_is_nearer = current_ts - past_ts <= future_ts - current_ts
    return F.when(
        (past_gap <= tolerance) & (future.isNull() | past_is_nearer), past
    ).when(future_gap <= tolerance, future)
