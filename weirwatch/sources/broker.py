"""Kafka source for gateway messages, which an MQTT bridge forwards to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.times import truncate_to_seconds
from weirwatch.operators.ordered import Slices

BATCH_RECORDS = 10_000_000


def subscribe(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic from its earliest offsets. Requires Spark's Kafka connector on the classpath."""
    default_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_RECORDS,
    }
    return (
        spark.readStream.format("kafka").options(**(default_options | options)).load()
    )


def to_raw_messages(records: DataFrame, last_seq: int) -> DataFrame:
    """Convert a Kafka batch to raw messages, with payloads unchanged and ``seq`` starting after ``last_seq``.

    Offsets advance independently in each partition, so records are ordered by timestamp first.
    """
    numbered = Slices.plan(
        records, [], ["timestamp", "topic", "partition", "offset"]
    ).with_row_number(records, "seq")
    return numbered.select(
        (F.col("seq") + last_seq).alias("seq"),
        "topic",
        F.coalesce("value", F.lit(b"")).alias("payload"),
        truncate_to_seconds(F.col("timestamp")).alias("received_at"),
    )
