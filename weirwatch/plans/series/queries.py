"""Cleaning, reshaping and summarizing the readings."""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.jobs import summaries
from weirwatch.operators import series, sketches
from weirwatch.operators.registry import get_sensor_locations
from weirwatch.operators.rollups import compute_daily_fleet_stats
from weirwatch.streaming import views
from weirwatch.streaming.replay import replay
from weirwatch.tables import (
    ENVIRONMENTS,
    GATEWAYS,
    RAW_MESSAGES,
    SENSOR_DATA,
    SENSOR_TYPES,
    SENSORS,
)
