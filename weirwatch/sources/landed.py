"""Readers for input files that an upstream process writes to a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.tables import RAW_MESSAGES, Table


def read_landed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read all Parquet files under ``folder`` using the table's schema."""
    return spark.read.schema(table.schema).parquet(folder, recursiveFileLookup=True)


def stream_landed(
    spark: SparkSession, folder: str, table: Table, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream landed files oldest first, in micro-batches of at most ``max_batch_bytes`` but at least one file."""
    rate_limit = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(table.schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed broker messages with columns ``seq``, ``topic``, ``payload`` and ``received_at``."""
    return read_landed(spark, folder, RAW_MESSAGES)
