"""Maintenance jobs: equipment removal, sensor type retirement, archiving and compaction.

These jobs rewrite only the affected partitions and replace only the batches they have read, so
ingestion can run concurrently.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.jobs.ingest import INGESTED_MESSAGES
from weirwatch.jobs.requests import build_rule_removal_changes
from weirwatch.jobs.turns import (
    REMOVALS_MARK,
    run_with_lock_and_retry,
    require_unchanged,
)
from weirwatch.operators import integrity
from weirwatch.operators.cleanup import RETENTION_DAYS, plan_expiry
from weirwatch.session import run_concurrently, save_frame
from weirwatch.sources.folders import BATCH, get_partition_names
from weirwatch.sources.store import Append, Change, Mark, Replace, Store
from weirwatch.tables import (
    ALERT_RULES,
    GATEWAY_LOGS,
    GATEWAYS,
    SENSOR_DATA,
    SENSORS,
    ForeignKey,
    Table,
)

REMOVED_ROWS = Table("removed_rows", "table_name STRING, row_id STRING, cause STRING")
TYPE_RETIREMENTS = Table(
    "type_retirements",
    "table_name STRING, row_id STRING, type_id BIGINT, action STRING",
)
ARCHIVED_READINGS = Table(
    "archived_readings", SENSOR_DATA.schema, SENSOR_DATA.partition
)

_FACT_FOREIGN_KEYS = (
    ForeignKey(GATEWAY_LOGS, "gateway_id", GATEWAYS),
    ForeignKey(SENSOR_DATA, "sensor_id", SENSORS),
    ForeignKey(ARCHIVED_READINGS, "sensor_id", SENSORS),
)


def remove_equipment(store: Store, requests_df: DataFrame) -> None:
    """Cascade-delete environments, gateways and sensors, recording each deleted row in ``REMOVED_ROWS``.

    Readings and logs are deleted first, without blocking other jobs. The job then takes the lock and deletes
    the registry rows along with any facts added since. An interruption between the phases leaves no orphans.
    """

    def plan_removal() -> integrity.Removal:
        return integrity.cascade_delete(
            {table: store.read(table) for table in integrity.REGISTRY_TABLES},
            requests_df,
        )

    def read_rows_to_recheck(fk: ForeignKey, removal: integrity.Removal) -> DataFrame:
        has_new_deletions = (
            not removal.gone[fk.parent]
            .join(initial_plan.gone[fk.parent], "id", "left_anti")
            .isEmpty()
        )
        return (
            store.read(fk.child)
            if has_new_deletions
            else store.appended_since(fk.child, start_version)
        )

    def finalize_removal(_: Store) -> None:
        removal, purge_changes = initial_plan, []
        if store.version > start_version + 1:
            removal = plan_removal()
            purge_changes = _build_purge_changes(
                store, removal, lambda fk: read_rows_to_recheck(fk, removal)
            )
        store.commit(
            *purge_changes, *_build_registry_changes(store, removal, REMOVED_ROWS)
        )

    start_version = store.version
    initial_plan = plan_removal()
    store.commit(
        *_build_purge_changes(store, initial_plan, lambda fk: store.read(fk.child))
    )
    run_with_lock_and_retry(store, finalize_removal)


def retire_sensor_types(store: Store, requests_df: DataFrame) -> None:
    """Delete sensor types, recording each affected row in ``TYPE_RETIREMENTS``."""

    def retire_types(_: Store) -> None:
        tables = {table: store.read(table) for table in integrity.TYPED_TABLES}
        store.commit(
            *_build_registry_changes(
                store,
                integrity.delete_sensor_types(tables, requests_df),
                TYPE_RETIREMENTS,
            )
        )

    run_with_lock_and_retry(store, retire_types)


def archive_old_readings(store: Store, retention_days: int = RETENTION_DAYS) -> None:
    """Atomically move expired readings to ``ARCHIVED_READINGS``, so each is always in exactly one table."""
    expiry = plan_expiry(store.read(SENSOR_DATA), retention_days)
    if partition_names := get_partition_names(expiry.times, SENSOR_DATA):
        retained_df, expired_df = expiry.split(store.read(SENSOR_DATA, partition_names))
        store.commit(
            Append(ARCHIVED_READINGS, expired_df),
            Replace(SENSOR_DATA, retained_df, partition_names, rebalance=True),
        )


def compact(store: Store, table: Table) -> None:
    """Compact a table's small appended batches into a few evenly sized files.

    For a partitioned table, only partitions that span multiple batches are rewritten.
    """
    store.require(table)
    if table.partition is None:
        run_with_lock_and_retry(
            store,
            lambda _: store.commit(Replace(table, store.read(table), rebalance=True)),
        )
        return
    partitions_df = (
        store.scan(table)
        .groupBy(table.partition.column)
        .agg((F.min(BATCH) < F.max(BATCH)).alias("scattered"))
    )
    if partition_names := get_partition_names(partitions_df.filter("scattered"), table):
        store.commit(
            Replace(
                table,
                store.read(table, partition_names),
                partition_names,
                rebalance=True,
            )
        )


def _build_purge_changes(
    store: Store,
    removal: integrity.Removal,
    read_candidates: Callable[[ForeignKey], DataFrame],
) -> list[Change]:
    """Build changes that purge deleted parents' fact rows from the partitions where ``read_candidates`` finds any."""

    def plan_table_purge(fk: ForeignKey) -> tuple[list[Replace], DataFrame]:
        deleted_parents_df = removal.gone[fk.parent]
        deleted_df = save_frame(
            integrity.split_by_owner(read_candidates(fk), fk, deleted_parents_df)[
                1
            ].select("id", "created_at")
        )
        partition_names = get_partition_names(deleted_df, fk.child)
        remaining_df = integrity.split_by_owner(
            store.read(fk.child, partition_names), fk, deleted_parents_df
        )[0]
        report_df = deleted_df.select(
            *integrity.row_key(fk.child), F.lit("cascade").alias("cause")
        )
        return (
            [Replace(fk.child, remaining_df, partition_names)]
            if partition_names
            else []
        ), report_df

    results = run_concurrently(
        store.spark,
        plan_table_purge,
        [fk for fk in _FACT_FOREIGN_KEYS if store.has(fk.child)],
    )
    audit_df = union_by_name(
        [store.empty(REMOVED_ROWS), *(report_df for _, report_df in results)]
    )
    return [
        *(change for changes, _ in results for change in changes),
        Append(REMOVED_ROWS, audit_df),
    ]


def _build_registry_changes(
    store: Store, removal: integrity.Removal, audit_table: Table
) -> list[Change]:
    return [
        *(
            Replace(table, remaining_df)
            for table, remaining_df in removal.remaining.items()
        ),
        *build_rule_removal_changes(store, removal.gone[ALERT_RULES]),
        Append(audit_table, removal.report),
        Mark(REMOVALS_MARK, store.mark(REMOVALS_MARK, 0) + 1),
        require_unchanged(store, INGESTED_MESSAGES.name),
    ]
