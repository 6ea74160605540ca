"""Fleet-wide statistics computed from mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.times import HOUR, to_day, floor_period, period_to_timestamp
from weirwatch.operators.joins import lookup_join
from weirwatch.operators.readings import filter_not_null, valued
from weirwatch.operators.registry import get_sensor_details
from weirwatch.session import materialize

PERCENTS = (1, 5, 50, 95, 99)

# A quantile's rank error is at most 1 / 1000 of the group's size.
_RANK_ACCURACY = 1000
# 2 ** 14 registers take 8 KiB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_value_quantiles(
    readings: DataFrame, sensors: DataFrame, percentiles: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Estimate value quantiles for each sensor type, both per day and overall (with a null ``day``)."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    aggregated = (
        valued(
            lookup_join(
                readings,
                filter_not_null(get_sensor_details(sensors), "type_id"),
                "sensor_id",
            ),
            "gathered_at",
        )
        .withColumn("day", to_day("gathered_at"))
        .groupingSets([["type_id", "day"], ["type_id"]], "type_id", "day")
        .agg(F.count("*").alias("readings"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percentiles)))
    )
    exploded = aggregated.select(
        "type_id", "day", "readings", F.inline(F.arrays_zip("percent", "estimate"))
    )
    return exploded.select("type_id", "day", "percent", "readings", "estimate")


def hourly_activity(readings: DataFrame) -> DataFrame:
    """Count readings and build a HyperLogLog ``sketch`` of their sensor ids per arrival hour."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), _REGISTER_BITS)
    hourly = (
        filter_not_null(readings, "sensor_id", "created_at")
        .groupBy(floor_period("created_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("readings"), sketch.alias("sketch"))
    )
    return hourly.withColumn("hour_start", period_to_timestamp("hour_start", HOUR))


def active_sensors(activity: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_activity` to reading counts and estimated distinct sensors per hour, per day and overall."""
    # Merging a sketch with itself makes its estimate independent of insertion order.
    merged_sketch = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    aggregates = [
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        F.hll_sketch_estimate(merged_sketch).alias("active_sensors"),
    ]
    periods = F.create_map(
        F.lit("hour"),
        F.col("hour_start"),
        F.lit("day"),
        to_day("hour_start").cast("timestamp_ntz"),
    )
    by_period = activity.select("*", F.explode(periods).alias("grain", "period_start"))
    overall = activity.agg(F.lit("all").alias("grain"), *aggregates)
    return (
        by_period.groupBy("grain", "period_start")
        .agg(*aggregates)
        .unionByName(overall, allowMissingColumns=True)
    )


def find_heavy_hitter_sensors(
    readings: DataFrame, min_percent: float = 2.0
) -> DataFrame:
    """Find the sensors that sent at least ``min_percent`` of a day's readings.

    Each task's partial counts per sensor and day are already small, so no sketch is needed and ``estimate`` is exact.
    """
    counts = materialize(
        filter_not_null(readings, "sensor_id", "created_at")
        .groupBy(to_day("created_at").alias("day"), "sensor_id")
        .agg(F.count("*").alias("estimate"))
    )
    daily_totals = counts.groupBy("day").agg(F.sum("estimate").alias("day_readings"))
    is_heavy_hitter = F.col("estimate") * 100 >= F.col("day_readings") * min_percent
    heavy_hitters = lookup_join(counts, daily_totals, "day", salt="sensor_id").filter(
        is_heavy_hitter
    )
    return heavy_hitters.select("day", "sensor_id", "day_readings", "estimate")
