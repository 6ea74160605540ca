"""Detect gateway-level faults: outages, late-arriving readings and clock errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.times import (
    DAY,
    HOUR,
    to_day,
    floor_period,
    seconds_between,
    add_seconds,
)
from weirwatch.operators.joins import lookup_join
from weirwatch.operators.medians import summarize_histogram
from weirwatch.operators.ordered import Slices, max_of
from weirwatch.operators.readings import filter_not_null
from weirwatch.operators.registry import get_sensor_details
from weirwatch.session import materialize
from weirwatch.vocabulary import INACTIVITY_THRESHOLD_SECONDS, TICK_INTERVAL_SECONDS

# An arrival delay longer than this is attributed to a device clock reset.
CLOCK_RESET_SECONDS = 365 * DAY


def get_gateway_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join readings to their sensor's ``gateway_id``, dropping those without an ingest time or a gateway."""
    return lookup_join(
        filter_not_null(readings, "created_at"),
        filter_not_null(get_sensor_details(sensors), "gateway_id"),
        "sensor_id",
    )


def detect_outages(
    readings: DataFrame,
    sensors: DataFrame,
    logs: DataFrame,
    max_gap_seconds: int = INACTIVITY_THRESHOLD_SECONDS,
    log_lookback_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Find gaps in each gateway's deliveries, summarizing the preceding logs and the readings backfilled afterwards."""
    gateway_readings = get_gateway_readings(readings, sensors)
    outages = materialize(_find_delivery_gaps(gateway_readings, max_gap_seconds))
    outage_keys = ["gateway_id", "silent_from"]
    silent_from = F.col("silent_from")
    back_at = F.col("back_at")
    created_at = F.col("created_at")

    def join_outages_by_day(
        df: DataFrame, time_column: str, start: Column, end: Column
    ) -> DataFrame:
        """Join rows to their gateway's outages whose ``start``-``end`` range overlaps their day (at most a few)."""
        outage_days = outages.withColumn(
            "day",
            F.explode(F.sequence(floor_period(start, DAY), floor_period(end, DAY))),
        )
        gateway_day = F.struct("gateway_id", "day").alias("gateway_day")
        outages_by_day = outage_days.groupBy(gateway_day).agg(
            F.collect_list(F.struct(silent_from, back_at)).alias("silences")
        )
        keyed = df.withColumn("day", floor_period(time_column, DAY)).select(
            "*", gateway_day
        )
        return lookup_join(keyed, outages_by_day, "gateway_day").select(
            *df.columns, F.inline("silences")
        )

    recovered = (
        join_outages_by_day(gateway_readings, "gathered_at", silent_from, back_at)
        .filter(
            (F.col("gathered_at") > silent_from)
            & (F.col("gathered_at") < back_at)
            & (created_at >= back_at)
        )
        .groupBy(*outage_keys)
        .agg(F.count("*").alias("recovered"))
    )
    lookback_start = add_seconds(silent_from, -log_lookback_seconds)
    preceding_logs = (
        join_outages_by_day(logs, "created_at", lookback_start, silent_from)
        .filter(created_at.between(lookback_start, silent_from))
        .groupBy(*outage_keys)
        .agg(
            F.count("*").alias("logs_before"),
            F.max_by("message", F.struct("created_at", "id")).alias("last_log"),
        )
    )
    return (
        outages.join(recovered, outage_keys, "left")
        .join(preceding_logs, outage_keys, "left")
        .fillna(0, ["recovered", "logs_before"])
    )


def _find_delivery_gaps(gateway_readings: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find each gateway's delivery gaps longer than ``max_gap_seconds``.

    Such a gap cannot fit inside a time bucket of that size, so each bucket's first and last arrival suffice.
    """
    buckets = gateway_readings.groupBy(
        "gateway_id", floor_period("created_at", max_gap_seconds)
    ).agg(
        F.min("created_at").alias("back_at"), F.max("created_at").alias("heard_until")
    )
    silent_from = F.lag("heard_until").over(
        Window.partitionBy("gateway_id").orderBy("back_at")
    )
    gaps = buckets.select("gateway_id", silent_from.alias("silent_from"), "back_at")
    return gaps.filter(seconds_between("silent_from", "back_at") > max_gap_seconds)


def summarize_arrival_delays(
    readings: DataFrame, sensors: DataFrame, late_seconds: int = TICK_INTERVAL_SECONDS
) -> DataFrame:
    """Count early, late and out-of-order readings per gateway and arrival day."""
    timestamped = filter_not_null(
        readings, "sensor_id", "gathered_at", "created_at"
    ).drop("data")
    with_running_max = Slices.plan(readings, ["sensor_id"], ["id"]).with_totals(
        timestamped, furthest=max_of(F.col("gathered_at"))
    )
    histogram = (
        lookup_join(with_running_max, get_sensor_details(sensors), "sensor_id", "left")
        .groupBy(
            "gateway_id",
            to_day("created_at").alias("day"),
            seconds_between("gathered_at", "created_at").alias("value"),
        )
        .agg(
            F.count("*").alias("weight"),
            F.count_if(F.col("gathered_at") < F.col("furthest")).alias("overtaken"),
        )
    )

    def count_readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    delay = F.col("value")
    return summarize_histogram(
        histogram,
        ["gateway_id", "day"],
        F.sum("weight").alias("readings"),
        count_readings_if(delay < 0).alias("ahead"),
        count_readings_if(
            (delay > late_seconds) & (delay <= CLOCK_RESET_SECONDS)
        ).alias("late"),
        count_readings_if(delay > CLOCK_RESET_SECONDS).alias("clock_resets"),
        F.sum("overtaken").alias("out_of_order"),
    ).withColumnRenamed("median", "median_delay")
