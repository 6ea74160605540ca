"""Ingestion of raw messages into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.numbers import to_number
from weirwatch.functions.times import to_day
from weirwatch.jobs.ingest import (
    REJECTS,
    TRANSLATED_MESSAGES,
    ingest_batch,
    ingest_folder,
)
from weirwatch.operators.dialects import DRIVER_ALIASES, describe_second_dialect
from weirwatch.operators.readings import to_rule_inputs
from weirwatch.streaming.replay import replay
from weirwatch.streaming.services import start_ingest
from weirwatch.tables import (
    GATEWAY_LOGS,
    GATEWAYS,
    RAW_MESSAGES,
    SENSOR_DATA,
    SENSORS,
    Table,
)
