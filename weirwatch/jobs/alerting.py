"""Evaluate alert rules and write notifications to an outbox for downstream delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.jobs.ingest import ingest_folder
from weirwatch.operators.alerts import (
    build_alerts_by_label,
    build_alerts_by_sensor,
    fan_out_alerts,
)
from weirwatch.operators.readings import to_rule_inputs, get_latest_per_sensor
from weirwatch.sources.folders import BATCH
from weirwatch.sources.store import Append, Mark, Replace, Store
from weirwatch.tables import (
    ALERT_RULES,
    SENSOR_DATA,
    SENSOR_LABELS,
    SENSOR_TYPES,
    SENSORS,
    SUBSCRIBERS,
    Partition,
    Table,
)

LATEST_READINGS = Table("newest_readings", SENSOR_DATA.schema)
OUTBOX = Table(
    "outbox",
    "tick BIGINT, rule_id BIGINT, subscriber_id BIGINT, code STRING, sensor_id STRING, type_id BIGINT,"
    " reading_id BIGINT, value DOUBLE, message STRING",
    Partition("tick", "BIGINT", "tick"),
)

_LAST_REFRESHED_VERSION_KEY = "newest_readings_version"


def refresh_latest_readings(store: Store) -> DataFrame:
    """Incrementally refresh and return the table of each sensor's latest reading.

    Only readings appended since the last refresh are scanned, so the cost is independent of history
    size. If a job has rewritten the readings, the table is fully rebuilt. Ties on both timestamp and
    id are resolved in favor of the newly appended reading.
    """
    current_version = store.version
    refreshed_version = store.mark(_LAST_REFRESHED_VERSION_KEY)
    if refreshed_version is None or store.replaced_since(
        SENSOR_DATA, refreshed_version
    ):
        candidates_df = store.scan(SENSOR_DATA).drop(SENSOR_DATA.partition.column)
    else:
        existing_df = store.read(LATEST_READINGS)
        appended_df = store.appended_since(SENSOR_DATA, refreshed_version)
        candidates_df = union_by_name(
            [
                existing_df.withColumn(BATCH, F.lit(refreshed_version)),
                appended_df.withColumn(BATCH, F.lit(current_version)),
            ]
        )
    latest_df = get_latest_per_sensor(candidates_df, BATCH)
    store.commit(
        Replace(LATEST_READINGS, latest_df),
        Mark(_LAST_REFRESHED_VERSION_KEY, current_version),
    )
    return store.read(LATEST_READINGS)


def run_tick(store: Store, tick: int, by_label: bool = False) -> None:
    """Evaluate every rule once and queue the resulting alerts for every active subscriber."""
    store.require(ALERT_RULES, SUBSCRIBERS)
    latest_df = to_rule_inputs(refresh_latest_readings(store))
    rules_df = store.read(ALERT_RULES)
    sensors_df = store.read(SENSORS)
    if by_label:
        store.require(SENSOR_LABELS)
        alerts_df = build_alerts_by_label(
            rules_df, latest_df, sensors_df, store.read(SENSOR_LABELS)
        )
    else:
        alerts_df = build_alerts_by_sensor(
            rules_df, latest_df, sensors_df, store.read(SENSOR_TYPES)
        )
    write_outbox(store, tick, fan_out_alerts(alerts_df, store.read(SUBSCRIBERS)))


def write_outbox(store: Store, tick: int, notifications_df: DataFrame) -> None:
    """Write a tick's notifications, overwriting any from a previous attempt at the same tick."""
    outbox_df = notifications_df.withColumn("tick", F.lit(tick))
    last_tick = store.mark(OUTBOX.name, tick - 1)
    change = (
        Append(OUTBOX, outbox_df)
        if tick > last_tick
        else Replace(OUTBOX, outbox_df, [str(tick)])
    )
    store.commit(change, Mark(OUTBOX.name, max(tick, last_tick)))


def ingest_and_alert(
    spark: SparkSession, message_folder: str, location: str, tick: int
) -> Store:
    """Run the pipeline end to end: ingest landed messages, then run one tick on the updated store."""
    store = ingest_folder(spark, message_folder, location)
    run_tick(store, tick)
    return store
