"""Tables derived from the readings for dashboards, downstream teams and long-term retention."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.jobs.ledger import get_pending_rows
from weirwatch.operators import rollups, sketches
from weirwatch.operators.cleanup import deduplicate_readings
from weirwatch.operators.messages import filter_accepted, to_envelopes
from weirwatch.operators.readings import to_rule_inputs, enrich_readings
from weirwatch.session import materialize
from weirwatch.sources.folders import get_partition_names
from weirwatch.sources.store import Append, Mark, Replace, Store, write_table
from weirwatch.tables import (
    ENVIRONMENTS,
    GATEWAYS,
    SENSOR_DATA,
    SENSOR_TYPES,
    SENSORS,
    Partition,
    Table,
)
from weirwatch.vocabulary import PUBLICATION

ENRICHED_READINGS = Table(
    "enriched_readings",
    "id BIGINT, sensor_id STRING, value DOUBLE, gathered_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ,"
    " sensor_name STRING, type_id BIGINT, unit STRING, gateway_id STRING, environment_id BIGINT,"
    " environment_name STRING",
)
CLEAN_READINGS = Table(
    "clean_readings", f"{SENSOR_DATA.schema}, copies BIGINT, conflict BOOLEAN"
)
HOURLY_STATS = Table(
    "hourly_figures",
    "sensor_id STRING, hour_start TIMESTAMP_NTZ, readings BIGINT, missing BIGINT, min_value DOUBLE,"
    " max_value DOUBLE, mean_value DOUBLE, opening_value DOUBLE, closing_value DOUBLE",
)
HOURLY_ACTIVITY = Table(
    "hourly_activity", "hour_start TIMESTAMP_NTZ, readings BIGINT, sketch BINARY"
)
# `first_merge` and `last_merge` identify the merges that inserted and last updated a row; the initial build is 0.
DAILY_SUMMARY = Table(
    "daily_summary",
    f"sensor_id STRING, day DATE, {rollups.STATS_SCHEMA}, first_merge INT, last_merge INT",
    Partition.by_device_day("day"),
)
SUMMARIZED_MESSAGES = Table("summarized_messages", "seq BIGINT")


def publish_enriched_readings(store: Store) -> DataFrame:
    """Rebuild and return the table of numeric readings enriched with sensor, unit and environment."""
    tables = map(
        store.read, (SENSOR_DATA, SENSORS, SENSOR_TYPES, GATEWAYS, ENVIRONMENTS)
    )
    return write_table(store, ENRICHED_READINGS, enrich_readings(*tables))


def publish_clean_readings(store: Store) -> DataFrame:
    """Rebuild and return the table of deduplicated readings, leaving the source table unchanged."""
    return write_table(
        store, CLEAN_READINGS, deduplicate_readings(store.read(SENSOR_DATA))
    )


def publish_hourly_figures(store: Store) -> DataFrame:
    """Rebuild and return the hourly statistics for each sensor."""
    return write_table(
        store, HOURLY_STATS, rollups.hourly_figures(store.read(SENSOR_DATA))
    )


def publish_hourly_activity(store: Store) -> DataFrame:
    """Rebuild and return the hourly sketches, which roll up to longer periods without rescanning the readings."""
    return write_table(
        store, HOURLY_ACTIVITY, sketches.hourly_activity(store.read(SENSOR_DATA))
    )


def merge_partitions(
    store: Store,
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Replace:
    """Build the change that merges ``updates_df`` into a table, rewriting only the affected partitions."""
    updates_df = materialize(updates_df)
    partition_names = get_partition_names(updates_df, table)
    return Replace(
        table,
        merge_fn(store.read(table, partition_names).unionByName(updates_df)),
        partition_names,
        rebalance=True,
    )


def build_daily_summary(store: Store) -> None:
    """Rebuild the daily summary for each sensor from the stored readings, discarding all previous merges."""
    summary_df = _with_merge_number(
        rollups.compute_daily_sensor_stats(to_rule_inputs(store.read(SENSOR_DATA))), 0
    )
    changes = [
        Replace(DAILY_SUMMARY, summary_df, rebalance=True),
        Mark(DAILY_SUMMARY.name, 0),
    ]
    if store.has(SUMMARIZED_MESSAGES):
        changes.append(Replace(SUMMARIZED_MESSAGES, store.empty(SUMMARIZED_MESSAGES)))
    store.commit(*changes)


def merge_into_daily_summary(store: Store, raw_df: DataFrame) -> None:
    """Merge readings from new messages into the summary, however late they arrive, without rescanning history."""
    pending = get_pending_rows(store, SUMMARIZED_MESSAGES, raw_df)
    if pending is None:
        return

    def merge_daily_stats(partial_stats_df: DataFrame) -> DataFrame:
        merge_number_aggs = F.min("first_merge").alias("first_merge"), F.max(
            "last_merge"
        ).alias("last_merge")
        return rollups.merge_stats(
            partial_stats_df, ["sensor_id", "day"], *merge_number_aggs
        )

    merge_number = store.mark(DAILY_SUMMARY.name, 0) + 1
    updates_df = rollups.compute_daily_sensor_stats(
        filter_accepted(to_envelopes(pending.rows), PUBLICATION)
    )
    store.commit(
        merge_partitions(
            store,
            DAILY_SUMMARY,
            _with_merge_number(updates_df, merge_number),
            merge_daily_stats,
        ),
        Mark(DAILY_SUMMARY.name, merge_number),
        Append(SUMMARIZED_MESSAGES, pending.rows),
        pending.mark,
    )


def read_daily_summary(store: Store) -> DataFrame:
    """Return the daily summary with each row flagged as 'inserted', 'updated' or 'kept' by the last merge."""
    merge_number = max(store.mark(DAILY_SUMMARY.name, 0), 1)
    change_type = (
        F.when(F.col("first_merge") == merge_number, "inserted")
        .when(F.col("last_merge") == merge_number, "updated")
        .otherwise("kept")
    )
    return store.read(DAILY_SUMMARY).select(
        "sensor_id",
        "day",
        "readings",
        "valued",
        "min_value",
        "max_value",
        rollups.mean_value(),
        change_type.alias("change"),
    )


def _with_merge_number(stats_df: DataFrame, merge_number: int) -> DataFrame:
    return stats_df.withColumns(
        {"first_merge": F.lit(merge_number), "last_merge": F.lit(merge_number)}
    )
