"""Update the gateway and sensor registries from a batch of messages.

Processing messages sequentially in ``seq`` order reduces to two precedence rules, so no loop is needed
and the result is independent of batch boundaries:

* Gateways: keep the existing row, otherwise insert one from the first announcement or log.
* Sensors: use the latest announcement, falling back to the existing row and then to a placeholder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.operators.messages import filter_accepted
from weirwatch.operators.ordered import first_per_group, last_per_group
from weirwatch.vocabulary import IDENTIFICATION, LOG, PLACEHOLDER_PREFIX


def placeholder_name(id_column: str) -> Column:
    """Build the placeholder name for a device that has not announced itself."""
    return F.concat(F.lit(PLACEHOLDER_PREFIX), id_column)


def audit_timestamps(timestamp: Column) -> list[Column]:
    """Return ``created_at`` and ``updated_at`` columns, both set to ``timestamp``."""
    return [timestamp.alias("created_at"), timestamp.alias("updated_at")]


def register_gateways(gateways: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return rows to insert for the new gateways in ``envelopes``. Existing rows are never updated.

    The announcement or log with the lowest ``seq`` is used, so a gateway that logs first keeps its placeholder name.
    """
    name = F.when(F.col("kind") == LOG, placeholder_name("gateway_id")).otherwise(
        F.col("gateway_name")
    )
    candidates = filter_accepted(envelopes, IDENTIFICATION, LOG).select(
        F.col("gateway_id").alias("id"), "seq", name.alias("name"), "received_at"
    )
    new_gateways = first_per_group(candidates, ["id"], ["seq"]).join(
        gateways, "id", "left_anti"
    )
    null_environment_id = F.lit(None).cast("long").alias("environment_id")
    return new_gateways.select(
        "id", null_environment_id, "name", *audit_timestamps(F.col("received_at"))
    )


def upsert_sensors(sensors: DataFrame, announcements: DataFrame) -> DataFrame:
    """Upsert each sensor's latest announcement into ``sensors``, overwriting everything except the description."""
    updates = last_per_group(announcements, ["sensor_id"], ["seq", "position"]).select(
        F.col("sensor_id").alias("id"),
        F.struct(
            "gateway_id", "type_id", "name", *audit_timestamps(F.col("received_at"))
        ).alias("new"),
    )
    new_row = F.col("new")
    merged_cols = {
        name: F.when(new_row.isNotNull(), new_row[name]).otherwise(F.col(name))
        for name in ("gateway_id", "type_id", "name", "created_at", "updated_at")
    }
    return sensors.join(updates, "id", "full").withColumns(merged_cols).drop("new")


def build_placeholder_sensors(
    known_ids: DataFrame, publications: DataFrame
) -> DataFrame:
    """Build placeholder rows, with no gateway or type, for publishing sensors missing from ``known_ids``."""
    first_seen = publications.groupBy("sensor_id").agg(
        F.min_by("created_at", "id").alias("first_seen")
    )
    unregistered = first_seen.withColumnRenamed("sensor_id", "id").join(
        known_ids, "id", "left_anti"
    )
    return unregistered.select(
        "id",
        placeholder_name("id").alias("name"),
        *audit_timestamps(F.col("first_seen"))
    )


def merge_sensors(
    sensors: DataFrame, announcements: DataFrame, publications: DataFrame
) -> DataFrame:
    """Return the full sensor registry after upserting announcements and adding placeholders for unknown sensors."""
    known_ids = sensors.select("id").union(announcements.select("sensor_id").distinct())
    return union_by_name(
        [
            upsert_sensors(sensors, announcements),
            build_placeholder_sensors(known_ids, publications),
        ]
    )


def get_sensor_details(sensors: DataFrame) -> DataFrame:
    """Select ``sensor_id``, ``sensor_name``, ``type_id`` and ``gateway_id`` for joining to readings."""
    return sensors.select(
        F.col("id").alias("sensor_id"),
        F.col("name").alias("sensor_name"),
        "type_id",
        "gateway_id",
    )


def get_sensor_locations(sensors: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return :func:`get_sensor_details` with the ``environment_id`` of each sensor's gateway, null if unknown."""
    gateway_environments = gateways.select(
        F.col("id").alias("gateway_id"), "environment_id"
    )
    return get_sensor_details(sensors).join(gateway_environments, "gateway_id", "left")
