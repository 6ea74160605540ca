"""Store setup, validation, migration and pruning."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.times import to_day
from weirwatch.jobs import maintenance
from weirwatch.jobs.ingest import ingest_batch
from weirwatch.jobs.requests import serve_requests
from weirwatch.jobs.setup import set_up_store
from weirwatch.session import new_work_folder, run_concurrently
from weirwatch.tables import (
    BOT_REQUESTS,
    CORE_TABLES,
    ENVIRONMENTS,
    RAW_MESSAGES,
    REMOVAL_REQUESTS,
    SENSOR_DATA,
    SENSOR_LABELS,
    SENSOR_TYPES,
    SUBSCRIBERS,
)


def _split_at_last_day(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows before the lowest ``seq`` received on the last day, and the remaining rows."""
    cutoff_seq = (
        df.agg(
            F.max(F.struct(to_day("received_at"), -F.col("seq"), "seq"))["seq"]
        ).first()[0]
        or 0
    )
    return df.filter(F.col("seq") < cutoff_seq), df.filter(F.col("seq") >= cutoff_seq)
