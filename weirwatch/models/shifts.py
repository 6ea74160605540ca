"""Detect persistent shifts in a sensor's level, such as after a probe is fouled, moved or replaced.

Daily seasonality is removed first. The *step* at an hour is then the mean of the following day minus
the mean of the preceding day. A level shift is a step that is

* a local maximum in magnitude,
* abrupt and persistent: at least half of it appears within hours and holds over three days,
* large relative to the sensor's noise and to the typical drift of that sensor and its type, and
* well separated: the levels of the segments on either side barely overlap.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirwatch.functions.times import HOUR, period_to_timestamp
from weirwatch.models.hourly import (
    HOURS_PER_DAY,
    repartition_by_sensor,
    hour_of_day,
    compute_hourly_medians,
    with_corrected_timestamps,
)
from weirwatch.operators.medians import compute_medians
from weirwatch.operators.ordered import WHOLE_GROUP
from weirwatch.operators.readings import filter_not_null
from weirwatch.operators.registry import get_sensor_details
from weirwatch.session import materialize

_ABRUPT_HOURS = 3
_LASTING_HOURS = 72
# A step must exceed this many standard errors, to avoid false positives from noise.
_STANDARD_ERRORS = 5.0
# The fraction of a segment's hours that may overlap the levels of an adjacent segment.
_OVERLAP = 0.1
# Steps below this are floating-point rounding error.
_EPSILON = 1e-6


def detect_level_segments(
    readings: DataFrame, sensors: DataFrame, drift_multiplier: float = 3.0
) -> DataFrame:
    """Return one row per sensor and steady-level segment, with the ``shift`` from the previous segment.

    A shift must exceed ``drift_multiplier`` times the typical step. Readings from a reset clock use their ingest time.
    """
    sensor_types = get_sensor_details(sensors).select("sensor_id", "type_id")
    hourly_df = repartition_by_sensor(
        compute_hourly_medians(
            with_corrected_timestamps(filter_not_null(readings, "sensor_id")),
            "sensor_id",
        )
    )
    steps = materialize(_with_steps(_remove_daily_seasonality(hourly_df)))
    peaks = steps.filter("is_peak").join(
        _compute_step_thresholds(steps, sensor_types, drift_multiplier), "sensor_id"
    )
    candidates = materialize(peaks.filter(F.abs("step") > F.col("limit")))

    window = Window.partitionBy("sensor_id").orderBy("segment")
    is_separated = (F.col("low") > F.lag("high").over(window)) | (
        F.col("high") < F.lag("low").over(window)
    )
    candidate_segments = _summarize_segments(
        steps.join(candidates, "sensor_id", "left_semi"), candidates
    )
    shifts = (
        candidate_segments.withColumn("is_apart", is_separated)
        .filter("is_apart")
        .withColumnRenamed("first", "hour")
    )

    segments = _summarize_segments(steps, shifts).withColumn(
        "shift", F.col("level") - F.lag("level").over(window)
    )
    return segments.join(sensor_types, "sensor_id", "left").select(
        "sensor_id",
        "type_id",
        "segment",
        period_to_timestamp("first", HOUR).alias("first_hour"),
        period_to_timestamp("last", HOUR).alias("last_hour"),
        "hours",
        "level",
        "shift",
    )


def _sensor_time_window() -> WindowSpec:
    return Window.partitionBy("sensor_id").orderBy("hour")


def _remove_daily_seasonality(hourly_df: DataFrame) -> DataFrame:
    """Add the deseasonalized ``level``. Detrend with a moving mean first so shifts do not distort the seasonality."""
    half_day = HOURS_PER_DAY // 2
    detrended = F.col("value") - F.avg("value").over(
        _sensor_time_window().rangeBetween(-half_day, half_day - 1)
    )
    seasonality = F.median("swing").over(Window.partitionBy("sensor_id", hour_of_day()))
    return hourly_df.withColumn("swing", detrended).withColumn(
        "level", F.col("value") - seasonality
    )


def _with_steps(levels: DataFrame) -> DataFrame:
    """Add each hour's ``step`` and ``jitter``, and flag abrupt, persistent peaks in ``is_peak``."""
    window = _sensor_time_window()
    level = F.col("level")
    step = F.col("step")
    prev_level, next_level = (
        F.coalesce(F.lag("level", offset).over(window), level) for offset in (1, -1)
    )
    median_of_three = F.greatest(
        F.least(prev_level, level), F.least(F.greatest(prev_level, level), next_level)
    )
    running_totals = F.struct(
        F.sum("calm").over(window).alias("total"),
        F.count("*").over(window).alias("hours"),
    )

    def mean_between(start: Column, end: Column) -> Column:
        total, hours = (
            end[name] - F.coalesce(start[name], F.lit(0)) for name in ("total", "hours")
        )
        return total / hours

    def compute_mean_change(hours: int) -> Column:
        """Return the mean after minus the mean before. Use running totals, as Spark re-sums sliding frames per row."""
        start, middle = (
            F.lag("so_far", offset).over(window) for offset in (hours + 1, 1)
        )
        last = F.last("so_far").over(window.rowsBetween(*WHOLE_GROUP))
        end = F.coalesce(F.lead("so_far", hours - 1).over(window), last)
        return mean_between(middle, end) - mean_between(start, middle)

    def step_holds_over(hours: int) -> Column:
        return compute_mean_change(hours) * F.signum(step) >= F.abs(step) / 2

    has_enough_rows = F.lag("hour", HOURS_PER_DAY // 2).over(window) < F.lead(
        "hour", HOURS_PER_DAY // 2
    ).over(window)
    local_peak_hour = F.max_by("hour", F.abs(step)).over(
        window.rowsBetween(-HOURS_PER_DAY, HOURS_PER_DAY)
    )
    is_peak = (
        (F.col("hour") == local_peak_hour)
        & step_holds_over(_ABRUPT_HOURS)
        & step_holds_over(_LASTING_HOURS)
    )
    return (
        levels.withColumns(
            {"calm": median_of_three, "jitter": F.abs(level - prev_level)}
        )
        .withColumn("so_far", running_totals)
        .withColumn("step", F.when(has_enough_rows, compute_mean_change(HOURS_PER_DAY)))
        .select(
            "sensor_id", "hour", "level", "jitter", "step", is_peak.alias("is_peak")
        )
    )


def _compute_step_thresholds(
    steps: DataFrame, sensor_types: DataFrame, drift_multiplier: float
) -> DataFrame:
    """Return the per-sensor threshold (``limit``) that a step must exceed."""
    sensor_stats = (
        steps.groupBy("sensor_id")
        .agg(F.median(F.abs("step")).alias("value"), F.median("jitter").alias("noise"))
        .join(sensor_types, "sensor_id", "left")
        .transform(materialize)
    )
    type_medians = compute_medians(sensor_stats, ["type_id"], tie_break="sensor_id")
    standard_error = F.col("noise") * math.sqrt(2 / HOURS_PER_DAY)
    threshold = F.greatest(
        drift_multiplier * F.greatest("value", "median"),
        _STANDARD_ERRORS * standard_error,
        F.lit(_EPSILON),
    )
    return sensor_stats.join(type_medians, "type_id", "left").select(
        "sensor_id", threshold.alias("limit")
    )


def _summarize_segments(steps: DataFrame, change_points: DataFrame) -> DataFrame:
    """Split each sensor's hourly series at its ``change_points`` and aggregate per numbered ``segment``."""
    start_flags = change_points.select("sensor_id", "hour", F.lit(True).alias("starts"))
    quantiles = F.percentile("level", [_OVERLAP, 0.5, 1 - _OVERLAP])
    return (
        steps.join(start_flags, ["sensor_id", "hour"], "left")
        .withColumn("segment", F.count("starts").over(_sensor_time_window()) + 1)
        .groupBy("sensor_id", "segment")
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.count("*").alias("hours"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(["low", "level", "high"])
            ),
        )
    )
