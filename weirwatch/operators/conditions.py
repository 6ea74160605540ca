"""Report environmental conditions: current, as of each request, and per site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.wording import format_conditions
from weirwatch.operators.alerts import evaluate_rules, match_rules_by_sensor
from weirwatch.operators.joins import fan_out
from weirwatch.operators.messages import (
    filter_accepted,
    is_sensor,
    driver_to_sensor_type,
)
from weirwatch.operators.ordered import Slices, last_per_group, max_of
from weirwatch.operators.readings import (
    to_rule_inputs,
    filter_not_null,
    filter_readings_by_type,
)
from weirwatch.operators.requests import get_requests_by_kind
from weirwatch.session import materialize
from weirwatch.vocabulary import (
    IDENTIFICATION,
    PUBLICATION,
    SNAPSHOT,
    TEMPERATURE,
    WEATHER_TYPE_IDS,
    WEATHER_TYPES,
)


def get_current_conditions(latest_by_type: DataFrame) -> DataFrame:
    """Return exactly one row with the latest temperature, humidity and wind, and the bot's reply.

    The reported time is the ingest time of the temperature reading.
    """

    def value_for_type(type_id: int, column: str) -> Column:
        return F.max(F.when(F.col("type_id") == type_id, F.col(column)))

    conditions = latest_by_type.agg(
        *(
            value_for_type(sensor_type.id, "value").alias(sensor_type.name)
            for sensor_type in WEATHER_TYPES
        ),
        value_for_type(TEMPERATURE.id, "created_at").alias("measured_at"),
    )
    values = (F.col(sensor_type.name) for sensor_type in WEATHER_TYPES)
    return conditions.withColumn(
        "message", format_conditions(F.col("measured_at"), *values)
    )


def conditions_from_messages(envelopes: DataFrame) -> DataFrame:
    """Compute :func:`get_current_conditions` directly from messages, without a store.

    Publications and device entries are combined in one aggregation by sensor, so payloads are parsed once.
    """
    is_reading = F.col("kind") == PUBLICATION
    device = F.col("device")
    device_entries = F.posexplode_outer(F.when(~is_reading, F.col("devices"))).alias(
        "position", "device"
    )
    exploded_messages = filter_accepted(envelopes, PUBLICATION, IDENTIFICATION).select(
        "*", device_entries
    )
    reading = F.struct(F.col("received_at").alias("created_at"), "seq", "value")
    announcement = F.struct(
        "seq", "position", driver_to_sensor_type(device["driver"]).alias("type_id")
    )
    latest_by_sensor = (
        exploded_messages.filter(is_reading | is_sensor(device))
        .select(
            F.coalesce(device["uuid"], "sensor_id").alias("sensor_id"),
            F.when(is_reading, reading).alias("reading"),
            F.when(~is_reading, announcement).alias("announcement"),
        )
        .groupBy("sensor_id")
        .agg(
            F.max("reading").alias("reading"),
            F.max("announcement")["type_id"].alias("type_id"),
        )
        .select("type_id", "reading.*")
    )
    return get_current_conditions(
        last_per_group(latest_by_sensor, ["type_id"], ["created_at", "seq"])
    )


def answer_snapshot_requests(
    requests: DataFrame, readings: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return the latest weather values as of each snapshot request's arrival time.

    This is an as-of join. Readings and requests are first aggregated to one row per second, so the time
    range bounds the row count. The latest reading of each type is forward-filled across those rows,
    which are then joined back to the requests on arrival time.
    """
    snapshot_requests = get_requests_by_kind(requests, SNAPSHOT).select(
        "seq", "code", "received_at"
    )
    weather_readings = to_rule_inputs(
        filter_readings_by_type(
            filter_not_null(readings, "created_at"), sensors, WEATHER_TYPE_IDS
        )
    )
    aggregates = [F.count("seq").alias("requests")]
    reading_columns = {}
    for sensor_type in WEATHER_TYPES:
        reading_id = F.when(F.col("type_id") == sensor_type.id, F.col("reading_id"))
        aggregates += [
            F.count(reading_id).alias(f"{sensor_type.name}_readings"),
            F.max_by("value", reading_id).alias(sensor_type.name),
        ]
        reading = F.struct("received_at", F.col(sensor_type.name).alias("value"))
        reading_columns[sensor_type.name] = F.when(
            F.col(f"{sensor_type.name}_readings") > 0, reading
        )
    events = union_by_name(
        [
            weather_readings.withColumnRenamed("created_at", "received_at"),
            snapshot_requests,
        ]
    )
    per_second = materialize(events.groupBy("received_at").agg(*aggregates))

    previous_readings = {
        f"earlier_{name}": max_of(reading) for name, reading in reading_columns.items()
    }
    forward_filled = {
        name: F.coalesce(reading, f"earlier_{name}")
        for name, reading in reading_columns.items()
    }
    snapshots = (
        Slices.plan(per_second, [], ["received_at"])
        .with_totals(per_second, **previous_readings)
        .filter(F.col("requests") > 0)
        .select(
            "received_at",
            *(reading["value"].alias(name) for name, reading in forward_filled.items()),
            forward_filled[TEMPERATURE.name]["received_at"].alias("measured_at"),
        )
    )
    return snapshot_requests.join(snapshots, "received_at").select(
        "seq", "code", *snapshots.columns
    )


def build_environment_dashboards(
    environments: DataFrame,
    sensor_types: DataFrame,
    sensor_locations: DataFrame,
    latest_readings: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Return the latest reading and firing rule count per environment and sensor type, even with no sensors."""
    firing_counts = (
        evaluate_rules(match_rules_by_sensor(rules, latest_readings))
        .groupBy("sensor_id")
        .count()
    )
    reading = F.struct("created_at", "reading_id", "sensor_id", "value")
    sensor_stats = (
        sensor_locations.join(
            latest_readings.select("sensor_id", reading.alias("reading")),
            "sensor_id",
            "left",
        )
        .join(firing_counts, "sensor_id", "left")
        .groupBy("environment_id", "type_id")
        .agg(
            F.count("*").alias("sensors"),
            F.max("reading").alias("newest"),
            F.sum("count").alias("firing"),
        )
    )
    environment_type_pairs = fan_out(
        environments.select(
            F.col("id").alias("environment_id"), F.col("name").alias("environment_name")
        ),
        sensor_types.select(F.col("id").alias("type_id"), "unit"),
    )
    return environment_type_pairs.join(
        sensor_stats, ["environment_id", "type_id"], "left"
    ).select(
        "environment_id",
        "type_id",
        "environment_name",
        "unit",
        F.coalesce("sensors", F.lit(0)).alias("sensor_count"),
        "newest.sensor_id",
        "newest.value",
        "newest.created_at",
        F.coalesce("firing", F.lit(0)).alias("firing_rules"),
    )
