"""Apply chat requests to the subscriber and rule tables, recording a status and a reply for each."""

from collections.abc import Collection
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.times import clock_time
from weirwatch.jobs.ledger import get_pending_rows
from weirwatch.jobs.turns import REMOVALS_MARK, require_unchanged
from weirwatch.operators.readings import filter_readings_by_type
from weirwatch.operators.replies import build_all_replies
from weirwatch.operators.requests import (
    CREATED,
    DELETED,
    resolve_add_requests,
    add_rules,
    resolve_delete_requests,
    delete_rules,
    register_subscribers,
    resolve_start_requests,
)
from weirwatch.operators.rules import label_rules, list_rules, paginate_rules
from weirwatch.session import materialize, run_concurrently
from weirwatch.sources.store import Append, Change, Mark, Replace, Store
from weirwatch.tables import (
    ALERT_RULES,
    SENSOR_DATA,
    SENSOR_LABELS,
    SENSORS,
    SUBSCRIBERS,
    Table,
)
from weirwatch.vocabulary import ADD, DELETE, LIST, SNAPSHOT, START, WEATHER_TYPE_IDS

MUTATING_KINDS = (START, ADD, DELETE)
ALL_KINDS = (*MUTATING_KINDS, SNAPSHOT, LIST)

# `row_id` identifies the registered subscriber or the created or deleted rule; `rule_id` is a delete request's target.
REQUEST_STATUSES = Table(
    "request_statuses",
    "seq BIGINT, kind STRING, received_at TIMESTAMP_NTZ, status STRING, row_id BIGINT, rule_id BIGINT,"
    " sensor_id STRING, condition STRING, value STRING",
)
REPLIES = Table(
    "replies",
    "seq BIGINT, kind STRING, code STRING, reply STRING, follow_up STRING, rule_count BIGINT",
)
# Append-only: one row is written when a rule is created and another when it is deleted.
RULE_HISTORY = Table(
    "rule_history",
    "id BIGINT, sensor_id STRING, condition STRING, value STRING, from_seq BIGINT, to_seq BIGINT,"
    " added_by STRING, deleted_by STRING",
)

# Request batches that need more daily partitions than this fall back to a full scan of the readings.
_MAX_LISTED_DAYS = 31


class _ServeResult(NamedTuple):
    outcomes: list[DataFrame]
    changes: list[Change]


def serve_requests(
    store: Store,
    requests: DataFrame,
    kinds: Collection[str] = MUTATING_KINDS,
    write_replies: bool = False,
) -> None:
    """Apply unprocessed requests of the given ``kinds`` as if they ran sequentially in ``seq`` order.

    With ``write_replies``, the bot's replies are written to ``REPLIES`` in the same commit, so a reply never
    confirms an uncommitted change. Users delete rules by id, so ids are never reused: the maximum id is
    persisted as a high-water mark even after its rule is deleted.
    """
    pending = get_pending_rows(
        store, REQUEST_STATUSES, requests.filter(F.col("kind").isin(*kinds))
    )
    if pending is None:
        return
    # Subscriber and rule requests are independent, so their handlers run concurrently.
    handlers = [_serve_starts, _serve_rules, _serve_read_requests]
    results = run_concurrently(
        store.spark, lambda handler: handler(store, pending.rows, kinds), handlers
    )
    statuses_df = union_by_name(
        [
            store.empty(REQUEST_STATUSES),
            *(df for result in results for df in result.outcomes),
        ]
    )
    changes = [change for result in results for change in result.changes]
    if write_replies:
        tables = (
            store.read(ALERT_RULES),
            _load_snapshot_readings(store, pending.rows),
            store.read(SENSORS),
        )
        changes.append(
            Append(REPLIES, build_all_replies(pending.rows, statuses_df, *tables))
        )
    store.commit(
        *changes,
        Append(REQUEST_STATUSES, statuses_df),
        pending.mark,
        require_unchanged(store, REMOVALS_MARK)
    )


def build_rule_removal_changes(store: Store, deleted_ids_df: DataFrame) -> list[Change]:
    """Build the additional changes a job must commit when it deletes rules outside of a chat request.

    Each rule's history is closed after the last processed request with a null ``deleted_by``, and its id stays reserved.
    """
    rules_df = store.read(ALERT_RULES)
    to_seq = F.lit(store.mark(REQUEST_STATUSES.name, -1) + 1)
    closed_df = (
        list_rules(rules_df)
        .join(deleted_ids_df, "id", "left_semi")
        .withColumn("to_seq", to_seq)
    )
    return [
        Append(RULE_HISTORY, union_by_name([store.empty(RULE_HISTORY), closed_df])),
        _get_max_id_mark(store, ALERT_RULES, rules_df),
    ]


def read_rule_history(store: Store) -> DataFrame:
    """Return one row per current or past rule, valid strictly between ``from_seq`` and ``to_seq`` (null is unbounded)."""
    history_df = union_by_name(
        [list_rules(store.read(ALERT_RULES)), store.read(RULE_HISTORY)]
    )
    return history_df.groupBy("id").agg(
        *(F.max(name).alias(name) for name in history_df.columns[1:])
    )


def get_rule_report_as_of(store: Store, seq: int) -> DataFrame:
    """Return the paginated and labelled rules as of the arrival of request ``seq``."""
    has_started = ~(F.col("from_seq") >= seq).eqNullSafe(True)
    has_ended = (F.col("to_seq") <= seq).eqNullSafe(True)
    rules_df = materialize(
        list_rules(read_rule_history(store).filter(has_started & ~has_ended))
    )
    return paginate_rules(label_rules(rules_df, store.read(SENSOR_LABELS)))


def _get_max_id_mark(store: Store, table: Table, df: DataFrame) -> Mark:
    """Return a mark with the greater of the maximum id in ``df`` and the table's stored mark, defaulting to 0."""
    max_ids = (df.agg(F.max("id")).first()[0], store.mark(table.name))
    return Mark(
        table.name, max((max_id for max_id in max_ids if max_id is not None), default=0)
    )


def _serve_starts(
    store: Store, requests: DataFrame, kinds: Collection[str]
) -> _ServeResult:
    if START not in kinds:
        return _ServeResult([], [])
    subscribers_df = store.read(SUBSCRIBERS)
    starts_df = materialize(
        resolve_start_requests(
            requests,
            subscribers_df,
            _get_max_id_mark(store, SUBSCRIBERS, subscribers_df).value,
        )
    )
    return _ServeResult(
        [starts_df], [Append(SUBSCRIBERS, register_subscribers(starts_df))]
    )


def _serve_rules(
    store: Store, requests: DataFrame, kinds: Collection[str]
) -> _ServeResult:
    """Process add and delete requests. New rules are appended; the table is rewritten only if a rule is deleted."""
    rules_df = store.read(ALERT_RULES)
    outcome_dfs = []
    history_dfs = [store.empty(RULE_HISTORY)]
    change = None
    if ADD in kinds:
        max_id = _get_max_id_mark(store, ALERT_RULES, rules_df).value
        adds_df = materialize(
            resolve_add_requests(
                requests, store.read(SENSOR_LABELS), store.read(SENSORS), max_id
            )
        )
        rules_df = union_by_name([rules_df, add_rules(adds_df)])
        change = Append(ALERT_RULES, add_rules(adds_df))
        outcome_dfs.append(adds_df)
        created_df = adds_df.filter(F.col("status") == CREATED)
        history_dfs.append(
            created_df.withColumnsRenamed(
                {"row_id": "id", "seq": "from_seq", "code": "added_by"}
            )
        )
    if DELETE in kinds:
        deletes_df = materialize(resolve_delete_requests(requests, rules_df))
        outcome_dfs.append(deletes_df)
        deleted_df = deletes_df.filter(F.col("status") == DELETED).select(
            "row_id", "seq", "code"
        )
        if not deleted_df.isEmpty():
            change = Replace(ALERT_RULES, delete_rules(rules_df, deletes_df))
            history_dfs.append(
                list_rules(rules_df).join(
                    deleted_df.toDF("id", "to_seq", "deleted_by"), "id"
                )
            )
    if change is None:
        return _ServeResult(outcome_dfs, [])
    return _ServeResult(
        outcome_dfs,
        [
            change,
            Append(RULE_HISTORY, union_by_name(history_dfs)),
            _get_max_id_mark(store, ALERT_RULES, rules_df),
        ],
    )


def _serve_read_requests(
    store: Store, requests: DataFrame, kinds: Collection[str]
) -> _ServeResult:
    if SNAPSHOT not in kinds and LIST not in kinds:
        return _ServeResult([], [])
    read_requests_df = (
        requests.filter(F.col("kind").isin(SNAPSHOT, LIST))
        .select("seq", "kind", "received_at")
        .distinct()
    )
    return _ServeResult([read_requests_df.withColumn("status", F.lit("answered"))], [])


def _load_snapshot_readings(store: Store, requests: DataFrame) -> DataFrame:
    """Read the partitions from the day before the first snapshot request through the day of the last.

    Fall back to a full scan if that range is too long or lacks a reading of some weather type at or
    before the first request.
    """
    time_bounds = F.min("received_at"), F.max("received_at")
    min_time, max_time = (
        requests.filter(F.col("kind") == SNAPSHOT).agg(*time_bounds).first()
    )
    if min_time is None:
        return store.empty(SENSOR_DATA)
    day_offsets = range(-1, (max_time.date() - min_time.date()).days + 1)
    if len(day_offsets) <= _MAX_LISTED_DAYS:
        recent_df = store.read(
            SENSOR_DATA,
            [str(min_time.date() + timedelta(days)) for days in day_offsets],
        )
        prior_df = recent_df.filter(F.col("created_at") <= clock_time(min_time))
        observed_types_df = (
            filter_readings_by_type(prior_df, store.read(SENSORS), WEATHER_TYPE_IDS)
            .select("type_id")
            .distinct()
        )
        if observed_types_df.count() == len(WEATHER_TYPE_IDS):
            return recent_df
    return store.read(SENSOR_DATA)
