"""Streams that incrementally maintain derived tables.

Late data must be included regardless of delay, so no watermark could ever evict entries from Spark's
state store. The derived table is therefore the only state. It is partitioned by time or by sensor,
and each batch reads and rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.times import clock_time
from weirwatch.jobs.summaries import merge_partitions
from weirwatch.operators import logs, rollups
from weirwatch.operators.cleanup import first_copies, filter_new_measurements
from weirwatch.operators.crossings import advance_rule_states
from weirwatch.operators.messages import extract_publications, to_envelopes
from weirwatch.operators.registry import get_sensor_locations
from weirwatch.session import materialize
from weirwatch.sources.folders import get_partition_names
from weirwatch.sources.landed import stream_landed
from weirwatch.sources.store import Append, Change, Replace, Store
from weirwatch.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_exactly_once_stream,
)
from weirwatch.tables import (
    ALERT_RULES,
    GATEWAY_LOGS,
    GATEWAYS,
    RAW_MESSAGES,
    SENSOR_DATA,
    SENSORS,
    Partition,
    Table,
)

SENSOR_STATES = Table(
    "sensor_states",
    "sensor_id STRING, reading_id BIGINT, value DOUBLE, gathered_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ,"
    " readings BIGINT",
    Partition.by_hash("sensor_id", buckets=16),
)
SLIDING_WINDOWS = Table(
    "sliding_windows",
    f"environment_id BIGINT, type_id BIGINT, window_start TIMESTAMP_NTZ, {rollups.STATS_SCHEMA}",
    Partition.by_device_day("window_start"),
)
DEDUPLICATED_READINGS = Table(
    "first_copies",
    "id BIGINT, sensor_id STRING, data DOUBLE, gathered_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ",
    Partition.by_device_hour("gathered_at"),
)
LOG_BURSTS = Table("log_bursts", logs.RUN_SCHEMA, Partition.by_device_day("started_at"))
SHORT_LOG_RUNS = Table("short_log_runs", logs.RUN_SCHEMA, LOG_BURSTS.partition)
RULE_STATES = Table(
    "rule_states",
    "rule_id BIGINT, times_raised BIGINT, times_cleared BIGINT, is_raised BOOLEAN, last_change_id BIGINT",
)


def start_sensor_states(
    spark: SparkSession,
    message_folder: str,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain each sensor's latest reading and reading count in ``SENSOR_STATES``."""

    def merge_states(partial_states: DataFrame) -> DataFrame:
        latest_reading = F.max(
            F.struct("created_at", "reading_id", "value", "gathered_at")
        ).alias("newest")
        states = partial_states.groupBy("sensor_id").agg(
            latest_reading, F.sum("readings").alias("readings")
        )
        return states.select("sensor_id", "newest.*", "readings")

    def upsert_states(store: Store, batch: DataFrame) -> list[Change]:
        readings = extract_publications(to_envelopes(batch)).withColumnsRenamed(
            {"id": "reading_id", "data": "value"}
        )
        return [
            merge_partitions(
                store,
                SENSOR_STATES,
                merge_states(readings.withColumn("readings", F.lit(1))),
                merge_states,
            )
        ]

    messages = stream_landed(spark, message_folder, RAW_MESSAGES, trigger.batch_bytes)
    return start_exactly_once_stream(
        messages, location, SENSOR_STATES.name, upsert_states, trigger
    )


def start_sliding_windows(
    spark: SparkSession,
    reading_folder: str,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain one-hour sliding window statistics per environment and sensor type in ``SLIDING_WINDOWS``."""

    def merge_windows(partial_stats: DataFrame) -> DataFrame:
        return rollups.merge_stats(
            partial_stats, ["environment_id", "type_id", "window_start"]
        )

    def upsert_windows(store: Store, batch: DataFrame) -> list[Change]:
        sensor_locations = get_sensor_locations(
            store.read(SENSORS), store.read(GATEWAYS)
        )
        return [
            merge_partitions(
                store,
                SLIDING_WINDOWS,
                rollups.compute_sliding_window_stats(batch, sensor_locations),
                merge_windows,
            )
        ]

    readings = stream_landed(spark, reading_folder, SENSOR_DATA, trigger.batch_bytes)
    return start_exactly_once_stream(
        readings, location, SLIDING_WINDOWS.name, upsert_windows, trigger
    )


def start_deduplication(
    spark: SparkSession,
    message_folder: str,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Append new measurements to ``DEDUPLICATED_READINGS``, dropping duplicates however late they arrive."""

    def deduplicate_batch(store: Store, batch: DataFrame) -> list[Change]:
        candidates = materialize(
            first_copies(extract_publications(to_envelopes(batch)))
        )
        if not (
            hour_partitions := get_partition_names(candidates, DEDUPLICATED_READINGS)
        ):
            return []
        time_range = map(
            clock_time,
            candidates.agg(F.min("gathered_at"), F.max("gathered_at")).first(),
        )
        existing = store.read(DEDUPLICATED_READINGS, hour_partitions).filter(
            F.col("gathered_at").between(*time_range)
        )
        return [
            Append(
                DEDUPLICATED_READINGS,
                filter_new_measurements(candidates, existing),
                rebalance=True,
            )
        ]

    messages = stream_landed(spark, message_folder, RAW_MESSAGES, trigger.batch_bytes)
    return start_exactly_once_stream(
        messages, location, DEDUPLICATED_READINGS.name, deduplicate_batch, trigger
    )


def start_burst_detection(
    spark: SparkSession,
    log_folder: str,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain log bursts, including ongoing ones, for :func:`read_bursts`.

    Stored runs are split at midnight, so a log line only affects its own day's partition. A late line
    can extend or merge runs that were below the burst threshold, so those are kept in a separate table.
    """

    def update_runs(store: Store, batch: DataFrame) -> list[Change]:
        partial_runs = materialize(logs.build_partial_runs(batch))
        day_partitions = get_partition_names(partial_runs, LOG_BURSTS)
        existing_runs = (
            store.read(table, day_partitions) for table in (LOG_BURSTS, SHORT_LOG_RUNS)
        )
        runs = materialize(
            logs.merge_runs(
                union_by_name([*existing_runs, partial_runs]), within_days=True
            )
        )
        return [
            Replace(
                LOG_BURSTS,
                runs.filter(logs.may_be_in_burst()),
                day_partitions,
                rebalance=True,
            ),
            Replace(
                SHORT_LOG_RUNS,
                runs.filter(~logs.may_be_in_burst()),
                day_partitions,
                rebalance=True,
            ),
        ]

    log_lines = stream_landed(spark, log_folder, GATEWAY_LOGS, trigger.batch_bytes)
    return start_exactly_once_stream(
        log_lines, location, LOG_BURSTS.name, update_runs, trigger
    )


def read_bursts(store: Store) -> DataFrame:
    """Return the bursts detected so far, merging those that were split at midnight."""
    return (
        logs.merge_runs(store.read(LOG_BURSTS))
        .filter(F.col("lines") >= logs.MIN_BURST_LINES)
        .drop("first_id")
    )


def start_rule_states(
    spark: SparkSession,
    reading_folder: str,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Update each rule's raised or cleared state in ``RULE_STATES`` per reading, independently of the alert timer."""

    def update_states(store: Store, batch: DataFrame) -> list[Change]:
        return [
            Replace(
                RULE_STATES,
                advance_rule_states(
                    store.read(RULE_STATES), batch, store.read(ALERT_RULES)
                ),
            )
        ]

    readings = stream_landed(spark, reading_folder, SENSOR_DATA, trigger.batch_bytes)
    return start_exactly_once_stream(
        readings, location, RULE_STATES.name, update_states, trigger
    )
