"""Suggest alert thresholds by iteratively removing outliers from each sensor's values (sigma clipping).

Clipping only removes values from the tails, so each sensor is summarized as a bounded number of *bins*:
one for each of its smallest and largest distinct values, and a single middle bin holding the count,
mean and standard deviation of the rest. Clipping runs on those bins until a round removes nothing or
the bounds cut into the middle bin. In that case, the sensor's remaining values are binned again.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.operators.joins import lookup_join
from weirwatch.operators.ordered import WHOLE_GROUP, Slices, max_of, sum_of
from weirwatch.operators.readings import valued
from weirwatch.session import save_frame, ship_package

TAIL_VALUES = 256

# Prevents floating-point rounding from clipping a value that lies exactly on the boundary.
_EPSILON = 1e-6
# Values are divided by this power of two, which is exact and keeps sums of the largest doubles from overflowing.
_SCALE_FACTOR = 2.0**64
_OUTPUT_COLUMNS = ["sensor_id", "readings", "kept", "rounds", "low", "centre", "high"]
# `reach` is null once a sensor has converged. Otherwise, its last round keeps values within `reach` of `centre`.
_STATE_SCHEMA = "sensor_id string, readings long, kept long, rounds int, low double, centre double, high double, reach double"


def suggest_thresholds(
    readings: DataFrame,
    sigmas: float = 3.0,
    min_readings: int = 30,
    end_values: int = TAIL_VALUES,
) -> DataFrame:
    """Return the range and mean of each sensor's values after clipping at ``sigmas`` standard deviations converges.

    ``end_values``, the number of bins per tail, only trades summary size against the number of passes.
    """
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a round could remove every value"
        )
    ship_package(readings.sparkSession)
    value, converged_dfs = F.col("value"), []

    def clip_outliers(df: DataFrame, value_slices: Slices) -> DataFrame:
        grouped_bins = _summarize_bins(df, value_slices, end_values).groupBy(
            "sensor_id"
        )
        return grouped_bins.applyInArrow(
            lambda sensor_bins: _sigma_clip(sensor_bins, sigmas), _STATE_SCHEMA
        )

    counts = Slices.plan(readings, ["sensor_id"], []).by_group(
        valued(readings, "sensor_id"), _value_counts
    )
    while True:
        counts = save_frame(counts)
        states = save_frame(
            Slices.plan(counts, ["sensor_id"], ["value"]).by_group(
                counts, clip_outliers
            )
        )
        converged_dfs.append(states.filter(F.col("reach").isNull()))
        pending_df = states.filter(F.col("reach").isNotNull())
        if pending_df.isEmpty():
            return (
                union_by_name(converged_dfs)
                .filter(F.col("readings") >= min_readings)
                .select(_OUTPUT_COLUMNS)
            )
        counts = (
            lookup_join(
                counts.drop("readings", "rounds"), pending_df, "sensor_id", salt="value"
            )
            .filter(
                value.between(F.col("low"), F.col("high"))
                & (F.abs(value - F.col("centre")) <= F.col("reach"))
            )
            .select(counts.columns)
        )


def _value_counts(values: DataFrame, _: Slices) -> DataFrame:
    return values.groupBy("sensor_id", "value").agg(
        F.count("*").alias("weight"),
        F.lit(0).cast("long").alias("readings"),
        F.lit(0).alias("rounds"),
    )


def _summarize_bins(
    counts: DataFrame, value_slices: Slices, end_values: int
) -> DataFrame:
    """Return each bin's weight, min, max, mean and standard deviation, using a two-pass variance."""
    weight = F.col("weight")
    scaled = F.col("value") / _SCALE_FACTOR
    ranked_df = value_slices.with_totals(
        counts, below=sum_of(F.lit(1)), distinct=sum_of(F.lit(1), WHOLE_GROUP)
    )
    in_middle = (
        F.col("below")
        .between(end_values, F.col("distinct") - 1 - end_values)
        .eqNullSafe(True)
    )
    totals_df = value_slices.with_totals(
        ranked_df,
        middle_weight=sum_of(F.when(in_middle, weight), WHOLE_GROUP),
        middle_sum=sum_of(F.when(in_middle, weight * scaled), WHOLE_GROUP),
        middle_size=max_of(F.when(in_middle, F.abs(scaled)), WHOLE_GROUP),
    )
    mean = F.when(in_middle, F.col("middle_sum") / F.col("middle_weight")).otherwise(
        scaled
    )
    variance = F.sum(weight * F.try_divide(scaled - mean, "middle_size") ** 2) / F.sum(
        weight
    )
    return totals_df.groupBy(
        "sensor_id",
        "readings",
        "rounds",
        F.when(~in_middle, F.col("value")).alias("own"),
    ).agg(
        F.sum(weight).alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.max(mean).alias("mean"),
        F.coalesce(F.sqrt(variance) * F.max("middle_size"), F.lit(0.0)).alias(
            "deviation"
        ),
    )


def _sigma_clip(sensor_bins: pa.Table, sigmas: float) -> pa.Table:
    sensor_bins = sensor_bins.sort_by("low")
    bin_stats = np.array(
        [
            sensor_bins[name].to_numpy()
            for name in ("weight", "low", "high", "mean", "deviation")
        ]
    )
    num_readings = sensor_bins["readings"][0].as_py() or int(bin_stats[0].sum())
    rounds = np.int32(sensor_bins["rounds"][0].as_py())
    while True:
        weights, lows, highs, means, stddevs = bin_stats
        mean = np.average(means, weights=weights)
        stddev = np.hypot.reduce(
            np.hypot(means - mean, stddevs) * np.sqrt(weights / weights.sum())
        )
        radius = sigmas * stddev + _EPSILON / _SCALE_FACTOR
        outlier_mask = (
            np.maximum(mean - lows / _SCALE_FACTOR, highs / _SCALE_FACTOR - mean)
            > radius
        )
        rounds += outlier_mask.any()
        if not outlier_mask.any() or (outlier_mask & (lows < highs)).any():
            pending_radius = pa.scalar(
                float(radius) * _SCALE_FACTOR if outlier_mask.any() else None,
                pa.float64(),
            )
            row = (
                sensor_bins["sensor_id"][0],
                num_readings,
                int(weights.sum()),
                rounds,
                lows[0],
                mean * _SCALE_FACTOR,
                highs[-1],
            )
            return pa.table(
                [[value] for value in (*row, pending_radius)],
                names=[*_OUTPUT_COLUMNS, "reach"],
            )
        bin_stats = bin_stats[:, ~outlier_mask]
