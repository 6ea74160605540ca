"""Process each input row exactly once, regardless of redelivery or batch boundaries.

A job records the ``seq`` of each processed row in a *ledger* table, in the same commit as its results.
The maximum ``seq`` is also stored as a high-water mark, so a batch entirely above it (the common case)
skips the ledger lookup. A high-water mark alone would miss files that arrive out of order.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.sources.store import Mark, Store
from weirwatch.tables import Table


class PendingBatch(NamedTuple):
    """Unprocessed rows and the high-water mark to commit with their ledger entries."""

    rows: DataFrame
    mark: Mark


def get_pending_rows(
    store: Store, ledger: Table, batch_df: DataFrame
) -> PendingBatch | None:
    """Return the rows of ``batch_df`` not yet recorded in ``ledger``, or None if there are none."""
    min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return None
    high_water_mark = store.mark(ledger.name)
    if high_water_mark is None or high_water_mark < min_seq:
        return PendingBatch(batch_df, Mark(ledger.name, max_seq))
    pending_df = batch_df.join(
        store.read(ledger).filter(F.col("seq").between(min_seq, max_seq)),
        "seq",
        "left_anti",
    )
    return (
        None
        if pending_df.isEmpty()
        else PendingBatch(pending_df, Mark(ledger.name, max(high_water_mark, max_seq)))
    )
