"""Helpers for starting streaming queries that write micro-batches to a store."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirwatch.jobs.turns import run_with_lock_and_retry
from weirwatch.sources.store import Change, Mark, Store

BATCH_BYTES = 1024**3


class Trigger(NamedTuple):
    """Keyword arguments for ``DataStreamWriter.trigger`` and the maximum input bytes per micro-batch."""

    timing: Mapping[str, object]
    batch_bytes: int | None = BATCH_BYTES


PROCESSING_TIME_TRIGGER = Trigger({"processingTime": "1 minute"})
AVAILABLE_NOW_TRIGGER = Trigger({"availableNow": True})
SINGLE_BATCH_TRIGGER = AVAILABLE_NOW_TRIGGER._replace(batch_bytes=None)


def start_stream(
    df: DataFrame,
    location: str,
    name: str,
    process_batch: Callable[[Store, DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start or resume a stream that calls ``process_batch(store, batch, batch_id)``, which must be idempotent.

    Each batch runs under the store's lock and sees what other jobs have committed. The checkpoint
    is kept inside the store, so progress and results are always retained or lost together.
    """
    store = Store(df.sparkSession, location)
    return (
        df.writeStream.option("checkpointLocation", f"{location}/_checkpoints/{name}")
        .trigger(**trigger.timing)
        .foreachBatch(
            lambda batch, batch_id: run_with_lock_and_retry(
                store, lambda _: process_batch(store, batch, batch_id)
            )
        )
        .start()
    )


def start_exactly_once_stream(
    df: DataFrame,
    location: str,
    name: str,
    build_changes: Callable[[Store, DataFrame], Iterable[Change]],
    trigger: Trigger,
) -> StreamingQuery:
    """Wrap :func:`start_stream` for non-idempotent changes, such as incrementing a count.

    The batch id is committed together with the changes, and a replayed batch is skipped.
    """

    def commit_batch_once(store: Store, batch: DataFrame, batch_id: int) -> None:
        progress_key = f"{name}_batch"
        if batch_id > store.mark(progress_key, -1):
            store.commit(*build_changes(store, batch), Mark(progress_key, batch_id))

    return start_stream(df, location, name, commit_batch_once, trigger)
