"""Detect per-sensor faults that could cause false or missed alerts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from weirwatch.functions.times import HOUR, seconds_between
from weirwatch.operators.ordered import Slices
from weirwatch.operators.readings import filter_not_null, valued
from weirwatch.operators.registry import get_sensor_details
from weirwatch.session import materialize
from weirwatch.vocabulary import INACTIVITY_THRESHOLD_SECONDS, TICK_INTERVAL_SECONDS

# Floating-point tolerance, so that a value exactly at the threshold is not flagged as a spike.
_EPSILON = 1e-6


def _prepare_series(readings: DataFrame) -> tuple[DataFrame, Slices]:
    series = valued(readings, "sensor_id", "gathered_at").select(
        "sensor_id", "gathered_at", "id", "value"
    )
    return series, Slices.plan(readings, ["sensor_id"], ["gathered_at", "id"])


def detect_spikes(
    readings: DataFrame, lookback: int = 12, spread_factor: float = 3.0
) -> DataFrame:
    """Find readings more than ``spread_factor`` times the range from the median of the previous ``lookback`` values."""
    series, slices = _prepare_series(readings)
    lag_cols = [f"back_{offset}" for offset in range(1, lookback + 1)]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag("value", offset).over(window)
            for offset, name in enumerate(lag_cols, start=1)
        }

    value = F.col("value")
    low = F.least(*lag_cols)
    high = F.greatest(*lag_cols)
    recent = F.col("recent")
    max_deviation = spread_factor * F.col("spread") + _EPSILON
    return (
        slices.with_lookback(series, lookback, build_lag_columns)
        .withColumn("spread", high - low)
        # The median lies between the min and max, so most readings can be filtered out without sorting.
        .filter(
            F.col(lag_cols[-1]).isNotNull()
            & (F.greatest(value - low, high - value) > max_deviation)
        )
        .withColumn("recent", F.sort_array(F.array(*lag_cols)))
        .withColumn(
            "baseline", (recent[(lookback - 1) // 2] + recent[lookback // 2]) / 2
        )
        .filter(F.abs(value - F.col("baseline")) > max_deviation)
        .select(
            F.col("id").alias("reading_id"),
            "sensor_id",
            "gathered_at",
            "value",
            "baseline",
            "spread",
        )
    )


def detect_flatlines(
    readings: DataFrame, min_readings: int = 6, min_seconds: int = 6 * HOUR
) -> DataFrame:
    """Find long runs of a repeated value. ``ongoing`` marks a run that includes the sensor's latest reading."""
    series, slices = _prepare_series(readings)
    # Most readings are not repeats, so group only those that are. In reverse order, `follows` is the next reading.
    runs = (
        filter_not_null(slices.with_runs(series, "value", backwards=True), "follows")
        .groupBy("sensor_id", "run")
        .agg(
            F.min("gathered_at").alias("started_at"),
            F.max("follows.gathered_at").alias("ended_at"),
            F.min("value").alias("value"),
            (F.count("*") + 1).alias("readings"),
        )
    )
    is_flatline = (F.col("readings") >= min_readings) & (
        seconds_between("started_at", "ended_at") >= min_seconds
    )
    return runs.filter(is_flatline).withColumn("ongoing", F.col("run") == 1).drop("run")


def find_silent_sensors(
    readings: DataFrame,
    sensors: DataFrame,
    rules: DataFrame,
    timeout_seconds: int = INACTIVITY_THRESHOLD_SECONDS,
) -> DataFrame:
    """Find registered sensors with no reading within ``timeout_seconds`` of the latest reading in the store.

    ``gateway_alive`` distinguishes a sensor failure from a gateway outage.
    """
    last_seen = materialize(
        readings.groupBy("sensor_id").agg(F.max("created_at").alias("last_seen"))
    )
    reference_time = last_seen.agg(F.max("last_seen")).scalar()
    sensor_status = (
        get_sensor_details(sensors)
        .join(last_seen, "sensor_id", "left")
        .withColumn("silent_seconds", seconds_between("last_seen", reference_time))
    )
    is_active = F.coalesce(F.col("silent_seconds") <= timeout_seconds, F.lit(False))
    gateway_status = sensor_status.groupBy("gateway_id").agg(
        F.bool_or(is_active).alias("gateway_alive")
    )
    return (
        sensor_status.filter(~is_active)
        .join(rules.groupBy("sensor_id").count(), "sensor_id", "left")
        .join(gateway_status, "gateway_id", "left")
        .select(
            "sensor_id",
            "gateway_id",
            "last_seen",
            "silent_seconds",
            F.coalesce("count", F.lit(0)).alias("rule_count"),
            "gateway_alive",
        )
    )


def detect_gaps(
    readings: DataFrame,
    interval_factor: float = 3.0,
    min_seconds: int = TICK_INTERVAL_SECONDS,
) -> DataFrame:
    """Find gaps longer than both ``min_seconds`` and ``interval_factor`` times the sensor's median interval.

    The built-in exact percentile is safe here: n distinct intervals add up to at least n(n+1)/2 seconds,
    so even a century of one sensor's readings has fewer than 80,000 of them.
    """
    timestamps = filter_not_null(readings, "sensor_id", "gathered_at").select(
        "sensor_id", "gathered_at", "id"
    )
    lagged = Slices.plan(readings, ["sensor_id"], ["gathered_at", "id"]).with_previous(
        timestamps, "gathered_at"
    )
    intervals = lagged.filter(
        F.col("previous_gathered_at") < F.col("gathered_at")
    ).select(
        "sensor_id",
        F.col("previous_gathered_at").alias("gap_start"),
        F.col("gathered_at").alias("gap_end"),
        seconds_between("previous_gathered_at", "gathered_at").alias("gap_seconds"),
    )
    medians = (
        intervals.groupBy("sensor_id", "gap_seconds")
        .count()
        .groupBy("sensor_id")
        .agg(F.percentile("gap_seconds", 0.5, F.col("count")).alias("usual_seconds"))
    )
    duration = F.col("gap_seconds")
    return (
        intervals.filter(duration > min_seconds)
        .join(medians, "sensor_id")
        .filter(duration > interval_factor * F.col("usual_seconds"))
    )
