"""Backfill a stream by replaying a historical table in arrival order."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirwatch.session import run_concurrently, temporary_folder
from weirwatch.sources.files import Files
from weirwatch.sources.store import Store
from weirwatch.streaming.runner import SINGLE_BATCH_TRIGGER

NUM_DELIVERIES = 3


def land_batches(df: DataFrame, filters: list[Column]) -> Iterator[str]:
    """Stage one batch per filter, then move them one by one into a landing folder, yielding its path each time."""
    spark = df.sparkSession
    folder = temporary_folder(spark)
    batch_ids = range(len(filters))
    run_concurrently(
        spark,
        lambda i: df.filter(filters[i]).write.parquet(f"{folder}/staged/{i}"),
        batch_ids,
    )
    files = Files(spark, folder)
    for batch_id in batch_ids:
        files.move_once(f"{folder}/staged/{batch_id}", f"{folder}/landed/{batch_id}")
        yield f"{folder}/landed"


def build_range_filters(df: DataFrame, order_col: str, num_ranges: int) -> list[Column]:
    """Return ``num_ranges`` filters that split ``df`` into contiguous, similarly sized ranges of a non-null column."""
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        or [0] * num_ranges
    )
    above_bound = [
        F.lit(True),
        *(F.col(order_col) > bound for bound in upper_bounds[:-1]),
        F.lit(False),
    ]
    return [above_bound[i] & ~above_bound[i + 1] for i in range(num_ranges)]


def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[..., StreamingQuery],
    location: str,
    num_batches: int = NUM_DELIVERIES,
) -> Store:
    """Replay ``df`` through a stream in batches ordered by ``order_col``, and return the populated store.

    The stream stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    for folder in land_batches(df, build_range_filters(df, order_col, num_batches)):
        start_query(
            spark, folder, location, trigger=SINGLE_BATCH_TRIGGER
        ).awaitTermination()
    return Store(spark, location)
