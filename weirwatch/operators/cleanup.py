"""Deduplication and retention for the readings table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.times import to_day
from weirwatch.operators.joins import lookup_join
from weirwatch.operators.ordered import WHOLE_GROUP, Slices, sum_of
from weirwatch.operators.readings import ARRIVAL_ORDER, filter_not_null
from weirwatch.session import materialize

RETENTION_DAYS = 3

# Deduplication key: readings that match on these columns are the same measurement, sent more than once.
MEASUREMENT_KEYS = ["sensor_id", "gathered_at", "data"]


def first_copies(readings: DataFrame) -> DataFrame:
    """Return the reading with the lowest id for each measurement, with its number of ``copies``.

    Readings with a null sensor or device time are never duplicates; ``alone`` holds their id to keep them distinct.
    """
    null_key_id = F.when(
        F.col("sensor_id").isNull() | F.col("gathered_at").isNull(), F.col("id")
    )
    return readings.groupBy(*MEASUREMENT_KEYS, null_key_id.alias("alone")).agg(
        F.min("id").alias("id"),
        F.min_by("created_at", "id").alias("created_at"),
        F.count("*").alias("copies"),
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate with :func:`first_copies`, flagging a ``conflict`` if data differs for a sensor and device time."""
    conflict_keys = ["sensor_id", "gathered_at"]

    def count_variants(df: DataFrame, sensor_slices: Slices) -> DataFrame:
        # Slice to handle skew: a stopped device clock gives all of a high-volume sensor's readings one timestamp.
        timestamp_slices = (
            Slices.plan(readings, conflict_keys, ["id"])
            if sensor_slices.cuts
            else Slices(conflict_keys, ["id"], cuts=())
        )
        return timestamp_slices.with_totals(
            first_copies(df), variants=sum_of(F.lit(1), WHOLE_GROUP)
        )

    deduplicated = Slices.plan(readings, ["sensor_id"], []).by_group(
        readings, count_variants
    )
    has_conflict = F.col("alone").isNull() & (F.col("variants") > 1)
    return deduplicated.select(
        *readings.columns, "copies", has_conflict.alias("conflict")
    )


def filter_new_measurements(readings: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the already deduplicated ``readings`` that are not in ``existing``. Data comparison is null-safe.

    ``existing`` is usually much larger, so it is scanned for the few duplicates instead of being shuffled.
    """
    join_key = F.struct(*MEASUREMENT_KEYS).alias("measurement")
    duplicates = lookup_join(
        existing.select(join_key, "id"),
        readings.select(join_key, F.col("id").alias("repeat")),
        "measurement",
    )
    return readings.join(
        duplicates.select(F.col("repeat").alias("id")), "id", "left_anti"
    )


class Expiry(NamedTuple):
    """Retention plan: ``created_at`` values identifying days with expired readings, and old readings to retain."""

    times: DataFrame
    spared: DataFrame

    def split(self, old_readings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the readings from the affected days into ``(retained, expired)``."""
        joined = lookup_join(old_readings, self.spared, "sensor_id", "left")
        is_retained = F.col("newest").isNotNull() & (
            F.struct(*ARRIVAL_ORDER) == F.col("newest")
        )
        return tuple(
            joined.filter(predicate).select(old_readings.columns)
            for predicate in (is_retained, ~is_retained)
        )


def plan_expiry(readings: DataFrame, keep_days: int = RETENTION_DAYS) -> Expiry:
    """Plan the expiry of readings dated more than ``keep_days`` days before the latest reading's date.

    Each sensor's latest reading is retained regardless of age, so conditions and alerts are unaffected.
    Readings without an ingest time are also retained. Daily aggregation uses only timestamps to avoid
    a sort; ids are compared only among the latest readings of inactive sensors.
    """
    daily_stats = materialize(
        filter_not_null(readings, "created_at")
        .groupBy("sensor_id", to_day("created_at").alias("day"))
        .agg(F.max("created_at").alias("last"), F.count("*").alias("readings"))
    )
    is_past_retention = F.col("day") < F.date_sub(
        F.lit(daily_stats.agg(F.max("day")).first()[0]), keep_days
    )
    last_seen_aggregates = F.max("last").alias("heard"), F.max("day").alias("day")
    inactive_sensors = materialize(
        filter_not_null(daily_stats, "sensor_id")
        .groupBy("sensor_id")
        .agg(*last_seen_aggregates)
        .filter(is_past_retention)
        .drop("day")
    )
    has_expirable_readings = (F.col("readings") > 1) | ~F.col("last").eqNullSafe(
        F.col("heard")
    )
    expired_times = (
        daily_stats.filter(is_past_retention)
        .join(inactive_sensors, "sensor_id", "left")
        .filter(has_expirable_readings)
        .select("last")
        .toDF("created_at")
    )
    latest_readings = lookup_join(readings, inactive_sensors, "sensor_id").filter(
        F.col("created_at") == F.col("heard")
    )
    retained = latest_readings.groupBy("sensor_id").agg(
        F.max(F.struct(*ARRIVAL_ORDER)).alias("newest")
    )
    return Expiry(expired_times, materialize(retained))
