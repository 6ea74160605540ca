"""Derive fleet metadata that the registry does not store from raw messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.times import seconds_between
from weirwatch.operators.components import find_connected_components
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.operators.messages import (
    filter_accepted,
    extract_announced_sensors,
    explode_devices,
    extract_identifications,
    to_envelopes,
)
from weirwatch.operators.ordered import Slices, last_per_group
from weirwatch.operators.readings import filter_not_null
from weirwatch.operators.registry import placeholder_name, get_sensor_details
from weirwatch.session import materialize
from weirwatch.vocabulary import IDENTIFICATION, PUBLICATION


def parse_identifications(raw: DataFrame) -> DataFrame:
    """Return the accepted announcements in raw messages, prefiltering to avoid parsing readings."""
    return extract_identifications(to_envelopes(raw, only=IDENTIFICATION))


def _parse_publications(raw: DataFrame) -> DataFrame:
    return filter_accepted(to_envelopes(raw), PUBLICATION)


def build_sensor_versions(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's announced gateway, type and name."""
    tracked_columns = ["gateway_id", "type_id", "name"]
    entries = materialize(
        last_per_group(
            extract_announced_sensors(parse_identifications(raw)),
            ["sensor_id", "seq"],
            ["position"],
        )
    )
    versions = (
        Slices.plan(entries, ["sensor_id"], ["seq"])
        .with_runs(entries, *tracked_columns)
        .groupBy("sensor_id", F.col("run").alias("version"), *tracked_columns)
        .agg(
            F.min("seq").alias("from_seq"),
            F.min_by("received_at", "seq").alias("valid_from"),
            F.count("*").alias("announcements"),
        )
    )
    end_times = versions.select(
        "sensor_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["sensor_id", "version"], "left").select(
        "sensor_id",
        "version",
        *tracked_columns,
        "from_seq",
        "valid_from",
        "valid_to",
        "announcements"
    )


def suggest_placeholder_details(
    raw: DataFrame, sensors: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Return the latest reported name, device driver and gateway for each placeholder row."""

    def select_placeholders(registry: DataFrame, kind: str) -> DataFrame:
        return registry.filter(F.col("name") == placeholder_name("id")).select(
            F.lit(kind).alias("kind"), "id"
        )

    def get_latest_values(
        messages: DataFrame, key: str, field: str, alias: str
    ) -> DataFrame:
        return (
            filter_not_null(messages, field)
            .groupBy(F.col(key).alias("id"))
            .agg(F.max_by(field, "seq").alias(alias))
        )

    identifications = materialize(parse_identifications(raw))
    entries = explode_devices(identifications).select(
        F.col("sensor_id").alias("id"),
        "seq",
        "position",
        F.col("name").alias("suggested_name"),
        "driver",
    )
    gateway_names = get_latest_values(
        identifications, "gateway_id", "gateway_name", "suggested_name"
    )
    sensor_gateways = get_latest_values(
        _parse_publications(raw), "sensor_id", "gateway_id", "gateway_id"
    )
    suggestions = [
        select_placeholders(gateways, "gateway").join(gateway_names, "id", "left"),
        select_placeholders(sensors, "sensor")
        .join(last_per_group(entries, ["id"], ["seq", "position"]), "id", "left")
        .join(sensor_gateways, "id", "left"),
    ]
    return union_by_name(suggestions).select(
        "kind", "id", "suggested_name", "driver", "gateway_id"
    )


def compute_sampling_completeness(raw: DataFrame) -> DataFrame:
    """Compare each enabled device's measurement count with the count expected from its announced sampling period."""
    period = F.when(
        F.col("period").rlike(r"\A[0-9]+\z"), F.col("period").try_cast("long")
    )
    entries = filter_not_null(
        explode_devices(parse_identifications(raw)), "sensor_id"
    ).select(
        "sensor_id",
        "seq",
        "position",
        "gateway_id",
        "status",
        period.alias("period_seconds"),
    )
    enabled_devices = last_per_group(
        entries, ["sensor_id"], ["seq", "position"]
    ).filter((F.col("status") == "true") & (F.col("period_seconds") > 0))
    received_counts = (
        _parse_publications(raw)
        .groupBy("sensor_id")
        .agg(F.count_distinct("gathered_at").alias("instants"))
    )
    observed_seconds = raw.agg(
        seconds_between(F.min("received_at"), F.max("received_at"))
    ).scalar()
    sample_counts = enabled_devices.join(received_counts, "sensor_id", "left").select(
        "sensor_id",
        "gateway_id",
        "period_seconds",
        (F.floor(observed_seconds / F.col("period_seconds")) + 1).alias("expected"),
        F.coalesce("instants", F.lit(0)).alias("received"),
    )
    return sample_counts.withColumn(
        "completeness", F.col("received") / F.col("expected")
    )


def find_sensor_swap_groups(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Group gateways into connected components, linked by the sensors that moved between them."""
    sources = (
        filter_not_null(get_sensor_details(sensors), "gateway_id"),
        extract_announced_sensors(parse_identifications(raw)),
    )
    edges = materialize(
        union_by_name(df.select("gateway_id", "sensor_id") for df in sources).distinct()
    )
    members = materialize(find_connected_components(edges, "gateway_id", ["sensor_id"]))
    # All gateways of a sensor are in the same group, so assign it to just one to avoid double counting.
    sensor_assignments = edges.groupBy("sensor_id").agg(
        F.min("gateway_id").alias("gateway_id")
    )
    groups = (
        members.join(
            sensor_assignments.groupBy("gateway_id").count(), "gateway_id", "left"
        )
        .groupBy("component")
        .agg(
            F.min("gateway_id").alias("group_id"),
            F.count("*").alias("group_gateways"),
            F.sum("count").alias("group_sensors"),
        )
    )
    return skewed_lookup_join(members, groups, "component", salt="gateway_id").drop(
        "component"
    )
