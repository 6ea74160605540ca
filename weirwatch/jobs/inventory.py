"""Register gateways and sensors manually, e.g. to assign a gateway's environment before it sends data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.times import current_local_time, clock_time
from weirwatch.jobs.turns import (
    REMOVALS_MARK,
    run_with_lock_and_retry,
    require_unchanged,
)
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.session import materialize
from weirwatch.sources.store import Append, Store
from weirwatch.tables import FOREIGN_KEYS, GATEWAYS, SENSORS, Table
from weirwatch.vocabulary import MAX_DESCRIPTION_BYTES, MAX_ID_CHARS, MAX_NAME_CHARS

STATUS_ADDED = "added"
REGISTRY_BY_KIND = {"gateway": GATEWAYS, "sensor": SENSORS}

# `submission` is the permanent identifier of an inventory row, and `kind` is a key of REGISTRY_BY_KIND.
INVENTORY = Table(
    "inventory",
    f"submission STRING, kind STRING, environment_id BIGINT, {SENSORS.schema}",
)
SUBMISSIONS = Table(
    "equipment_submissions", "submission STRING, kind STRING, status STRING, id STRING"
)


def add_equipment(
    inventory_df: DataFrame, location: str, now: datetime | None = None
) -> Store:
    """Register the gateways and then the sensors in ``inventory_df``, recording each status in ``SUBMISSIONS``.

    Only ``submission`` and ``kind`` are required. Missing ids default to a random UUID, and missing audit
    timestamps to ``now`` (the current time if omitted). A row can be rejected as 'too_long', 'unknown_parent'
    or 'duplicate' (its id is already stored or used by an earlier submission). Submissions that already
    have a status are skipped, so reruns are idempotent and preserve the generated ids.
    """
    store = Store(inventory_df.sparkSession, location)
    audit_time = clock_time(now) if now else current_local_time()
    conformed_df = union_by_name([store.empty(INVENTORY), inventory_df])
    for kind, table in REGISTRY_BY_KIND.items():
        run_with_lock_and_retry(
            store,
            lambda _: _register_equipment(
                store, table, conformed_df.filter(F.col("kind") == kind), audit_time
            ),
        )
    return store


def _register_equipment(
    store: Store, table: Table, submissions_df: DataFrame, audit_time: Column
) -> None:
    defaults = {"id": F.uuid(), "created_at": audit_time, "updated_at": audit_time}
    pending_df = submissions_df.dropDuplicates(["submission"]).join(
        store.read(SUBMISSIONS), ["submission", "kind"], "left_anti"
    )
    # Materialize so that a task retry cannot generate UUIDs that differ from those used in the shuffle.
    candidates_df = materialize(
        pending_df.withColumns(
            {name: F.coalesce(name, value) for name, value in defaults.items()}
        )
    )
    if candidates_df.isEmpty():
        return

    is_orphan = F.lit(False)
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == table):
        parents_df = store.read(fk.parent).select(
            F.col("id").alias(fk.column), F.lit(True).alias(fk.parent.name)
        )
        candidates_df = skewed_lookup_join(
            candidates_df, parents_df, fk.column, "left", salt="submission"
        )
        is_orphan |= F.col(fk.column).isNotNull() & F.col(fk.parent.name).isNull()
    is_too_long = (
        (F.length("id") > MAX_ID_CHARS)
        | (F.length("name") > MAX_NAME_CHARS)
        | (F.octet_length("description") > MAX_DESCRIPTION_BYTES)
    )
    validated_df = candidates_df.withColumn(
        "fault", F.when(is_too_long, "too_long").when(is_orphan, "unknown_parent")
    )
    accepted_df = (
        validated_df.filter(F.col("fault").isNull())
        .groupBy("id")
        .agg(F.min("submission").alias("submission"))
        .join(store.read(table), "id", "left_anti")
        .select("submission", F.lit(STATUS_ADDED).alias("status"))
    )
    status = F.coalesce("fault", "status", F.lit("duplicate"))
    results_df = materialize(
        validated_df.join(accepted_df, "submission", "left").withColumn(
            "status", status
        )
    )
    added_df = results_df.filter(F.col("status") == STATUS_ADDED)
    store.commit(
        Append(table, added_df),
        Append(SUBMISSIONS, results_df),
        require_unchanged(store, REMOVALS_MARK),
    )
