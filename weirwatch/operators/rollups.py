"""Aggregate readings into hourly, daily and sliding-window statistics by event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.times import HOUR, to_day, floor_period, period_to_timestamp
from weirwatch.operators.joins import lookup_join
from weirwatch.operators.medians import summarize_histogram
from weirwatch.operators.readings import to_rule_inputs, filter_not_null, valued
from weirwatch.vocabulary import TICK_INTERVAL_SECONDS

# Output schema of `stats_aggregates`. These statistics can be merged without the raw readings.
STATS_SCHEMA = (
    "readings BIGINT, valued BIGINT, min_value DOUBLE, max_value DOUBLE, total DOUBLE"
)


def stats_aggregates() -> list[Column]:
    """Return partial aggregates of the ``value`` column that :func:`merge_stats` can combine later."""
    return [
        F.count("*").alias("readings"),
        F.count("value").alias("valued"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("total"),
    ]


def merge_stats(
    partial_stats: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge :func:`stats_aggregates` results into one row per group, also computing any ``extra_aggs``."""
    merge_funcs = {
        "readings": F.sum,
        "valued": F.sum,
        "min_value": F.min,
        "max_value": F.max,
        "total": F.sum,
    }
    return partial_stats.groupBy(*keys).agg(
        *(merge(name).alias(name) for name, merge in merge_funcs.items()), *extra_aggs
    )


def mean_value() -> Column:
    """Compute the mean from the :func:`stats_aggregates` columns; null if there are no values."""
    return F.try_divide("total", "valued").alias("mean_value")


def hourly_figures(readings: DataFrame) -> DataFrame:
    """Compute counts and the min, max, mean, first and last value per sensor and hour."""
    sort_key = F.when(F.col("value").isNotNull(), F.struct("gathered_at", "reading_id"))
    hourly_stats = (
        to_rule_inputs(filter_not_null(readings, "sensor_id", "gathered_at"))
        .groupBy("sensor_id", floor_period("gathered_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("value").isNull()).alias("missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.min_by("value", sort_key).alias("opening_value"),
            F.max_by("value", sort_key).alias("closing_value"),
        )
    )
    return hourly_stats.withColumn(
        "hour_start", period_to_timestamp("hour_start", HOUR)
    )


def compute_daily_sensor_stats(parsed_readings: DataFrame) -> DataFrame:
    """Compute :func:`stats_aggregates` per sensor and day from readings with a nullable ``value``."""
    valid_readings = filter_not_null(parsed_readings, "sensor_id", "gathered_at")
    return valid_readings.groupBy("sensor_id", to_day("gathered_at").alias("day")).agg(
        *stats_aggregates()
    )


def compute_daily_fleet_stats(
    readings: DataFrame, sensor_locations: DataFrame
) -> DataFrame:
    """Compute daily statistics per type, including the exact median, at gateway, environment and fleet level.

    Higher levels are rolled up from the per-gateway value histograms. Each sensor belongs to one
    gateway, so distinct sensor counts are additive as well.
    """
    gateway_keys = ["day", "type_id", "environment_id", "gateway_id"]
    enriched = lookup_join(
        readings,
        filter_not_null(sensor_locations, "type_id", "gateway_id"),
        "sensor_id",
    )
    parsed = valued(enriched, "gathered_at").withColumn("day", to_day("gathered_at"))

    def roll_up_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
        def build_group_key(level: str, *level_keys: str) -> Column:
            location_cols = (
                F.when(F.lit(name in level_keys), F.col(name)).alias(name)
                for name in gateway_keys[2:]
            )
            return F.struct(
                "day", "type_id", F.lit(level).alias("level"), *location_cols
            )

        levels = F.array(
            build_group_key("gateway", *gateway_keys),
            build_group_key("environment", "environment_id"),
            build_group_key("fleet"),
        )
        grouped = counts.withColumn("group", F.explode(levels)).groupBy(
            "group", *extra_keys
        )
        return grouped.agg(F.sum("count").alias("weight"))

    sensor_counts = roll_up_counts(
        parsed.select(*gateway_keys, "sensor_id")
        .distinct()
        .groupBy(*gateway_keys)
        .count()
    )
    summary = summarize_histogram(
        roll_up_counts(parsed.groupBy(*gateway_keys, "value").count(), "value"),
        ["group"],
        F.sum("weight").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("mean_value"),
    )
    return summary.join(sensor_counts, "group").select(
        "group.*",
        "readings",
        F.col("weight").alias("sensor_count"),
        "min_value",
        "max_value",
        "mean_value",
        F.col("median").alias("median_value"),
    )


def compute_sliding_window_stats(
    readings: DataFrame,
    sensor_locations: DataFrame,
    window_seconds: int = HOUR,
    step_seconds: int = TICK_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute :func:`stats_aggregates` per environment, type and sliding window, advancing by ``step_seconds``.

    Readings are pre-aggregated per step, so only the partial aggregates are exploded into overlapping windows.
    """
    if window_seconds % step_seconds:
        raise ValueError("a window must be a whole number of steps")
    group_keys = ["environment_id", "type_id"]
    step_stats = (
        valued(
            lookup_join(
                readings, filter_not_null(sensor_locations, *group_keys), "sensor_id"
            ),
            "gathered_at",
        )
        .groupBy(*group_keys, floor_period("gathered_at", step_seconds).alias("step"))
        .agg(*stats_aggregates())
    )
    window_starts = F.explode(
        F.sequence(F.col("step") - (window_seconds // step_seconds - 1), F.col("step"))
    )
    window_stats = merge_stats(
        step_stats.withColumn("window_start", window_starts),
        [*group_keys, "window_start"],
    )
    return window_stats.withColumn(
        "window_start", period_to_timestamp("window_start", step_seconds)
    )
