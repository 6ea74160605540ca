"""Alert rule evaluation against current or historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.times import to_day
from weirwatch.jobs.alerting import LATEST_READINGS, OUTBOX, ingest_and_alert, run_tick
from weirwatch.operators import alert_history
from weirwatch.operators.alerts import (
    evaluate_rules,
    match_rules_by_sensor,
    find_matching_discrepancies,
)
from weirwatch.operators.crossings import backtest_rules
from weirwatch.operators.readings import to_rule_inputs, get_latest_readings
from weirwatch.operators.registry import get_sensor_details, get_sensor_locations
from weirwatch.streaming import services, views
from weirwatch.streaming.replay import land_batches, replay
from weirwatch.streaming.runner import AVAILABLE_NOW_TRIGGER
from weirwatch.tables import (
    ALERT_RULES,
    GATEWAY_LOGS,
    GATEWAYS,
    RAW_MESSAGES,
    SENSOR_DATA,
    SENSOR_LABELS,
    SENSOR_TYPES,
    SENSORS,
    SUBSCRIBERS,
)

_TICK_TABLES = (SENSORS, ALERT_RULES, SUBSCRIBERS)
