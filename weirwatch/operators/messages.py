"""Parse raw broker payloads into validated readings, log lines and device announcements.

``parse_messages`` and ``normalize_messages`` produce one *envelope* per message, regardless of its kind or
validity. The other functions select from envelopes. Nothing in this module triggers a shuffle.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import lookup, with_expensive_columns
from weirwatch.functions.numbers import round_to_tenth, to_number
from weirwatch.functions.payloads import listed_objects, may_contain_any, with_json_body
from weirwatch.functions.times import device_time
from weirwatch.vocabulary import (
    IDENTIFICATION,
    KNOWN_TYPES,
    LOG,
    MAX_ID_CHARS,
    MAX_LOG_BYTES,
    MAX_NAME_CHARS,
    MESSAGE_KINDS,
    PUBLICATION,
)

# Announcements also carry access tokens and passwords. Those fields are deliberately excluded from the schema.
MESSAGE_FIELDS = [
    "type STRING",
    "uuid STRING",
    "data STRING",
    "gathered_at STRING",
    "gateway STRUCT<uuid: STRING, name: STRING>",
    "devices ARRAY<STRING>",
]
DEVICE_FIELDS = "uuid STRING, name STRING, driver STRING, status STRING, operation_time STRUCT<period: STRING>"


def parse_messages(raw: DataFrame, *extra_fields: str) -> DataFrame:
    """Add the fields of each payload as columns; ``extra_fields`` (DDL strings) are parsed into ``body``."""
    return with_json_body(raw, [*MESSAGE_FIELDS, *extra_fields]).withColumns(
        {
            "kind": F.col("body.type"),
            "sensor_id": F.col("body.uuid"),
            "gateway_id": F.col("body.gateway.uuid"),
            "gateway_name": F.col("body.gateway.name"),
            "data": F.col("body.data"),
            "time_text": F.col("body.gathered_at"),
            "devices": listed_objects("devices", DEVICE_FIELDS),
        }
    )


def driver_to_sensor_type(driver: Column) -> Column:
    """Map a device driver to its sensor type id, or null if the driver is unknown."""
    return lookup(
        driver, {sensor_type.name: sensor_type.id for sensor_type in KNOWN_TYPES}
    ).cast("long")


def normalize_messages(parsed: DataFrame) -> DataFrame:
    """Add ``gathered_at``, a publication's rounded ``value``, and ``reject_reason`` (null if accepted)."""
    typed = with_expensive_columns(parsed, **_typed_columns())
    return with_expensive_columns(typed, **_validation_columns()).drop(
        "number", "time_text"
    )


def to_envelopes(raw: DataFrame, only: str | None = None) -> DataFrame:
    """Parse and validate raw messages. With ``only``, most messages of other kinds are filtered out before parsing."""
    candidates = raw.filter(may_contain_any(F.col("payload"), only)) if only else raw
    return normalize_messages(parse_messages(candidates))


# Cache these expressions: building them in Python takes longer than Spark takes to process a small batch.
@cache
def _typed_columns() -> dict[str, Column]:
    number = F.when(F.col("kind") == PUBLICATION, to_number(F.col("data")))
    return {"gathered_at": device_time(F.col("time_text")), "number": number}


@cache
def _validation_columns() -> dict[str, Column]:
    return {"reject_reason": _reject_reason(), "value": round_to_tenth(F.col("number"))}


def _reject_reason() -> Column:
    kind, data = F.col("kind"), F.col("data")
    device_field_too_long = F.exists(
        "devices",
        lambda device: is_sensor(device)
        & (
            (F.length(device["uuid"]) > MAX_ID_CHARS)
            | (F.length(device["name"]) > MAX_NAME_CHARS)
        ),
    )
    too_long = (
        (F.length(owner_id()) > MAX_ID_CHARS)
        | ((kind == LOG) & (F.octet_length(data) > MAX_LOG_BYTES))
        | (
            (kind == IDENTIFICATION)
            & ((F.length("gateway_name") > MAX_NAME_CHARS) | device_field_too_long)
        )
    )
    return (
        F.when(F.col("body").isNull(), "malformed_json")
        .when(kind.isNull() | ~kind.isin(*MESSAGE_KINDS), "unknown_type")
        .when(F.col("gathered_at").isNull(), "bad_timestamp")
        .when(owner_id().isNull(), "missing_id")
        .when(
            (kind == PUBLICATION) & data.isNotNull() & F.col("number").isNull(),
            "bad_value",
        )
        .when(too_long, "too_long")
    )


def owner_id() -> Column:
    """Return the sensor id for a publication, or the gateway id for any other envelope."""
    return F.when(F.col("kind") == PUBLICATION, F.col("sensor_id")).otherwise(
        F.col("gateway_id")
    )


def is_sensor(device: Column) -> Column:
    """Check whether a device entry belongs in the registry, i.e. has an id and a known device driver."""
    return (
        device["uuid"].isNotNull() & driver_to_sensor_type(device["driver"]).isNotNull()
    )


def filter_accepted(envelopes: DataFrame, *kinds: str) -> DataFrame:
    """Return the accepted envelopes of the given kinds."""
    return envelopes.filter(
        F.col("reject_reason").isNull() & F.col("kind").isin(*kinds)
    )


def extract_rejected_messages(envelopes: DataFrame) -> DataFrame:
    """Return quarantine rows. They only reference the raw payload by ``seq``, because it may contain secrets."""
    rejected = envelopes.filter(F.col("reject_reason").isNotNull())
    return rejected.select("seq", "received_at", F.col("reject_reason").alias("reason"))


def extract_publications(envelopes: DataFrame) -> DataFrame:
    """Return one reading per accepted publication, with numeric ``data`` and the ingest time."""
    return filter_accepted(envelopes, PUBLICATION).select(
        F.col("seq").alias("id"),
        "sensor_id",
        F.col("value").alias("data"),
        "gathered_at",
        F.col("received_at").alias("created_at"),
    )


def extract_logs(envelopes: DataFrame) -> DataFrame:
    """Return one row per accepted log message. Unlike for readings, ``created_at`` is the device time."""
    return filter_accepted(envelopes, LOG).select(
        F.col("seq").alias("id"),
        "gateway_id",
        F.col("data").alias("message"),
        F.col("gathered_at").alias("created_at"),
    )


def extract_identifications(envelopes: DataFrame) -> DataFrame:
    """Return one row per accepted announcement, with the gateway and its list of devices."""
    columns = ["seq", "received_at", "gateway_id", "gateway_name", "devices"]
    return filter_accepted(envelopes, IDENTIFICATION).select(*columns)


def route_messages(envelopes: DataFrame) -> dict[str, DataFrame]:
    """Split accepted messages by kind, each with its own schema. Cache ``envelopes`` first to parse only once."""
    return {
        PUBLICATION: extract_publications(envelopes),
        IDENTIFICATION: extract_identifications(envelopes),
        LOG: extract_logs(envelopes),
    }


def explode_devices(identifications: DataFrame) -> DataFrame:
    """Return one row per announced device, with its ``position`` in the list."""
    entries = identifications.select(
        "*", F.posexplode("devices").alias("position", "device")
    )
    return entries.select(
        "seq",
        "position",
        "received_at",
        "gateway_id",
        "gateway_name",
        F.col("device.uuid").alias("sensor_id"),
        "device.name",
        "device.driver",
        "device.status",
        "device.operation_time.period",
    )


def classify_devices(devices: DataFrame) -> DataFrame:
    """Add ``type_id`` and ``outcome``, which is either 'typed' or the reason the registry skips the device."""
    outcome = (
        F.when(F.col("sensor_id").isNull(), "no_uuid")
        .when(F.col("type_id").isNull(), "unknown_driver")
        .otherwise("typed")
    )
    return devices.withColumn(
        "type_id", driver_to_sensor_type(F.col("driver"))
    ).withColumn("outcome", outcome)


def extract_announced_sensors(identifications: DataFrame) -> DataFrame:
    """Return the device entries eligible for the registry, regardless of status."""
    typed = classify_devices(explode_devices(identifications)).filter(
        F.col("outcome") == "typed"
    )
    return typed.select(
        "sensor_id", "seq", "position", "received_at", "gateway_id", "type_id", "name"
    )
