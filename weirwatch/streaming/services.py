"""Core streaming services: message landing, ingestion, chat requests and the alert timer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirwatch.jobs.alerting import run_tick
from weirwatch.jobs.ingest import ingest_batch
from weirwatch.jobs.requests import ALL_KINDS, MUTATING_KINDS, serve_requests
from weirwatch.session import materialize
from weirwatch.sources.broker import to_raw_messages
from weirwatch.sources.landed import stream_landed
from weirwatch.sources.store import Append, Change, Mark, Store
from weirwatch.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_exactly_once_stream,
    start_stream,
)
from weirwatch.tables import BOT_REQUESTS, RAW_MESSAGES, SENSOR_DATA
from weirwatch.vocabulary import TICK_INTERVAL_SECONDS


def start_landing(
    records: DataFrame, message_folder: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Assign sequence numbers to broker records and write them exactly once to ``message_folder`` for ingestion."""

    def land_batch(store: Store, batch: DataFrame) -> list[Change]:
        batch = materialize(batch)
        last_seq = store.mark(RAW_MESSAGES.name, 0)
        messages = to_raw_messages(batch, last_seq)
        return [
            Append(RAW_MESSAGES, messages),
            Mark(RAW_MESSAGES.name, last_seq + batch.count()),
        ]

    return start_exactly_once_stream(
        records, message_folder, "landing", land_batch, trigger
    )


def start_ingest(
    spark: SparkSession,
    message_folder: str,
    location: str,
    driver_aliases: Mapping[str, str] | None = None,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Ingest message files as they land. There is no watermark: late messages are stored like any other."""

    def process_batch(store: Store, batch: DataFrame, _: int) -> None:
        ingest_batch(store, batch, driver_aliases)

    messages = stream_landed(spark, message_folder, RAW_MESSAGES, trigger.batch_bytes)
    return start_stream(messages, location, "ingest", process_batch, trigger)


def start_reading_feed(
    spark: SparkSession,
    reading_folder: str,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Append already parsed readings as they land, such as those replicated from another store."""
    readings = stream_landed(spark, reading_folder, SENSOR_DATA, trigger.batch_bytes)
    return start_exactly_once_stream(
        readings,
        location,
        "reading_feed",
        lambda _, batch: [Append(SENSOR_DATA, batch)],
        trigger,
    )


def start_request_service(
    spark: SparkSession,
    request_folder: str,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    reply: bool = True,
) -> StreamingQuery:
    """Serve chat requests as their files land, and write the bot's replies to an outbox.

    If ``reply`` is False, only registrations, new rules and deletions are applied.
    """

    def process_batch(store: Store, batch: DataFrame, _: int) -> None:
        serve_requests(store, batch, ALL_KINDS if reply else MUTATING_KINDS, reply)

    requests = stream_landed(spark, request_folder, BOT_REQUESTS, trigger.batch_bytes)
    return start_stream(requests, location, "requests", process_batch, trigger)


def start_alert_timer(
    spark: SparkSession,
    location: str,
    interval_seconds: int = TICK_INTERVAL_SECONDS,
    by_label: bool = False,
    single_tick: bool = False,
) -> StreamingQuery:
    """Evaluate all rules immediately, then every ``interval_seconds``. Ticks count from 1 and continue across restarts.

    A stream of readings runs no batches while idle, but a rule must keep firing while its condition holds.
    The timer therefore uses a rate source that emits one row per trigger, and each tick reads the store.
    """

    def process_batch(store: Store, _: DataFrame, batch_id: int) -> None:
        run_tick(store, batch_id + 1, by_label)

    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    # Use `once`: catching up after an interrupted tick would run two ticks and send duplicate notifications.
    trigger = Trigger(
        {"once": True}
        if single_tick
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    return start_stream(ticks, location, "alert_timer", process_batch, trigger)
