"""Parse stored readings, enrich them with registry data and select the latest ones.

A reading's type, gateway and environment are looked up in the current registry rather than stored
with the reading, so a late announcement also applies to earlier readings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import with_expensive_columns
from weirwatch.functions.numbers import to_number
from weirwatch.operators.joins import lookup_join
from weirwatch.operators.ordered import last_per_group
from weirwatch.operators.registry import get_sensor_details, get_sensor_locations

# "Latest" is defined by ingestion time, not event time. Null timestamps sort as oldest.
ARRIVAL_ORDER = ["created_at", "id"]

# Caps the broadcast size regardless of fleet size. Hash collisions only increase the number of rows to sort.
_SENSOR_BUCKETS = 1 << 20


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``, using filters that support predicate pushdown."""
    for name in required_cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def valued(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Replace ``data`` with a numeric ``value``, dropping rows where it or any of ``required_cols`` is null."""
    parsed = with_expensive_columns(
        filter_not_null(readings, *required_cols), value=to_number(F.col("data"))
    )
    return filter_not_null(parsed, "value").drop("data")


def filter_readings_by_type(
    readings: DataFrame, sensors: DataFrame, type_ids: Sequence[int]
) -> DataFrame:
    """Return the readings whose sensor's current type is in ``type_ids``, joined with the sensor details."""
    return lookup_join(
        readings,
        get_sensor_details(sensors).filter(F.col("type_id").isin(*type_ids)),
        "sensor_id",
    )


def to_rule_inputs(readings: DataFrame) -> DataFrame:
    """Prepare readings for rules: rename ``id`` to ``reading_id`` and parse ``data`` into a nullable ``value``."""
    parsed = with_expensive_columns(readings, value=to_number(F.col("data")))
    return parsed.drop("data").withColumnRenamed("id", "reading_id")


def enrich_readings(
    readings: DataFrame,
    sensors: DataFrame,
    sensor_types: DataFrame,
    gateways: DataFrame,
    environments: DataFrame,
) -> DataFrame:
    """Parse each reading and add its sensor, unit and environment, with nulls where a lookup has no match.

    The registry tables are denormalized first, so the readings go through a single join.
    """
    units = sensor_types.select(F.col("id").alias("type_id"), "unit")
    env_names = environments.select(
        F.col("id").alias("environment_id"), F.col("name").alias("environment_name")
    )
    sensor_dim = (
        get_sensor_locations(sensors, gateways)
        .join(units, "type_id", "left")
        .join(env_names, "environment_id", "left")
    )
    return lookup_join(readings, sensor_dim, "sensor_id", "left").select(
        "id",
        "sensor_id",
        to_number(F.col("data")).alias("value"),
        "gathered_at",
        "created_at",
        "sensor_name",
        "type_id",
        "unit",
        "gateway_id",
        "environment_id",
        "environment_name",
    )


def get_latest_per_sensor(readings: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the latest row for each sensor, ordered by ``ARRIVAL_ORDER`` and then ``tiebreakers``.

    Selecting whole rows makes Spark sort each partition. To prune that input, a first pass aggregates
    one timestamp per sensor and derives a lower bound on the latest readings in each hash bucket.
    """
    bucketed = filter_not_null(readings, "sensor_id").withColumn(
        "_bucket", F.pmod(F.xxhash64("sensor_id"), _SENSOR_BUCKETS)
    )
    last_seen = bucketed.groupBy("_bucket", "sensor_id").agg(
        F.max("created_at").alias("last")
    )
    lower_bounds = last_seen.groupBy("_bucket").agg(
        F.when(F.count("last") == F.count("*"), F.min("last")).alias("_floor")
    )
    is_candidate = F.col("_floor").isNull() | (F.col("created_at") >= F.col("_floor"))
    candidates = (
        bucketed.join(F.broadcast(lower_bounds), "_bucket")
        .filter(is_candidate)
        .select(readings.columns)
    )
    return last_per_group(candidates, ["sensor_id"], [*ARRIVAL_ORDER, *tiebreakers])


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for every sensor, registered or not, even if its value is null."""
    return to_rule_inputs(get_latest_per_sensor(readings))


def get_latest_per_type(latest_readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the latest row per type from the output of :func:`get_latest_readings`, with its sensor details."""
    enriched = latest_readings.join(
        filter_not_null(get_sensor_details(sensors), "type_id"), "sensor_id"
    )
    return last_per_group(enriched, ["type_id"], ["created_at", "reading_id"])


def get_latest_reading_of_type(
    readings: DataFrame, sensors: DataFrame, type_id: int
) -> DataFrame:
    """Return the latest reading of the given type, if any. Each task keeps a single candidate."""
    candidates = filter_readings_by_type(readings, sensors, [type_id])
    return to_rule_inputs(
        candidates.orderBy(*(F.desc(name) for name in ARRIVAL_ORDER)).limit(1)
    )
