"""Fault detection for sensors and gateways."""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.jobs.summaries import publish_hourly_activity
from weirwatch.operators import gateway_health, logs, sensor_health, sketches
from weirwatch.streaming import views
from weirwatch.streaming.replay import replay
from weirwatch.tables import ALERT_RULES, GATEWAY_LOGS, SENSOR_DATA, SENSORS
