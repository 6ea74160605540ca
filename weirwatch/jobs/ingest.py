"""Ingest gateway messages into a store."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.numbers import printed
from weirwatch.jobs.ledger import get_pending_rows
from weirwatch.jobs.turns import (
    REMOVALS_MARK,
    run_with_lock_and_retry,
    require_unchanged,
)
from weirwatch.operators.dialects import parse_mixed_envelopes
from weirwatch.operators.messages import (
    extract_announced_sensors,
    extract_rejected_messages,
    route_messages,
    to_envelopes,
)
from weirwatch.operators.registry import (
    merge_sensors,
    build_placeholder_sensors,
    register_gateways,
)
from weirwatch.session import cached
from weirwatch.sources.landed import read_messages
from weirwatch.sources.store import Append, Change, Replace, Store
from weirwatch.tables import GATEWAY_LOGS, GATEWAYS, SENSOR_DATA, SENSORS, Table
from weirwatch.vocabulary import IDENTIFICATION, LOG, PUBLICATION

REJECTS = Table("rejects", "seq BIGINT, received_at TIMESTAMP_NTZ, reason STRING")
INGESTED_MESSAGES = Table("ingested_messages", "seq BIGINT")
TRANSLATED_MESSAGES = Table("translated_messages", "seq BIGINT")

INGEST_TARGETS = (GATEWAYS, SENSORS, SENSOR_DATA, GATEWAY_LOGS, REJECTS)


def ingest_folder(
    spark: SparkSession,
    message_folder: str,
    location: str,
    driver_aliases: Mapping[str, str] | None = None,
) -> Store:
    """Ingest the unprocessed messages in ``message_folder`` into the store at ``location``."""
    store = Store(spark, location)
    run_with_lock_and_retry(
        store,
        lambda _: ingest_batch(
            store, read_messages(spark, message_folder), driver_aliases
        ),
    )
    return store


def ingest_batch(
    store: Store,
    raw_df: DataFrame,
    driver_aliases: Mapping[str, str] | None = None,
    targets: Collection[Table] = INGEST_TARGETS,
) -> None:
    """Validate ``raw_df``, update both registries, append readings and logs, and quarantine rejected messages.

    All tables are committed atomically, so readings and logs are never orphaned. The sensors table is
    rewritten only if the batch announces sensors. Passing ``driver_aliases`` enables the second message
    dialect. To maintain only a subset of the tables, pass it as ``targets`` on every call.
    """
    pending = get_pending_rows(store, INGESTED_MESSAGES, raw_df)
    if pending is None:
        return
    should_translate = driver_aliases is not None
    parsed_df = (
        parse_mixed_envelopes(pending.rows, driver_aliases)
        if should_translate
        else to_envelopes(pending.rows)
    )
    should_cache = should_translate or len(targets) > 1 or SENSORS in targets
    with (cached if should_cache else nullcontext)(
        parsed_df.drop("topic", "payload", "body")
    ) as envelopes_df:
        changes = list(_build_changes(store, envelopes_df, targets))
        if should_translate:
            changes.append(
                Append(TRANSLATED_MESSAGES, envelopes_df.filter("second_dialect"))
            )
        store.commit(
            *changes,
            Append(INGESTED_MESSAGES, pending.rows),
            pending.mark,
            require_unchanged(store, REMOVALS_MARK)
        )


def _build_changes(
    store: Store, envelopes_df: DataFrame, targets: Collection[Table]
) -> Iterator[Change]:
    messages_by_kind = route_messages(envelopes_df)
    if GATEWAYS in targets:
        yield Append(GATEWAYS, register_gateways(store.read(GATEWAYS), envelopes_df))
    if SENSORS in targets:
        announced_df = extract_announced_sensors(messages_by_kind[IDENTIFICATION])
        if announced_df.isEmpty():
            placeholders_df = build_placeholder_sensors(
                store.read(SENSORS), messages_by_kind[PUBLICATION]
            )
            yield Append(
                SENSORS, union_by_name([store.empty(SENSORS), placeholders_df])
            )
        else:
            yield Replace(
                SENSORS,
                merge_sensors(
                    store.read(SENSORS), announced_df, messages_by_kind[PUBLICATION]
                ),
            )
    if SENSOR_DATA in targets:
        yield Append(
            SENSOR_DATA,
            messages_by_kind[PUBLICATION].withColumn("data", printed(F.col("data"))),
        )
    if GATEWAY_LOGS in targets:
        yield Append(GATEWAY_LOGS, messages_by_kind[LOG])
    if REJECTS in targets:
        yield Append(REJECTS, extract_rejected_messages(envelopes_df))
