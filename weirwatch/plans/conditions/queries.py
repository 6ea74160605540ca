"""Latest readings and current conditions."""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.operators import conditions
from weirwatch.operators.messages import to_envelopes
from weirwatch.operators.readings import (
    get_latest_per_type,
    get_latest_reading_of_type,
    get_latest_readings,
)
from weirwatch.operators.registry import get_sensor_details, get_sensor_locations
from weirwatch.operators.rollups import mean_value
from weirwatch.streaming import views
from weirwatch.streaming.replay import replay
from weirwatch.tables import (
    ALERT_RULES,
    BOT_REQUESTS,
    ENVIRONMENTS,
    GATEWAYS,
    RAW_MESSAGES,
    SENSOR_DATA,
    SENSOR_TYPES,
    SENSORS,
)
from weirwatch.vocabulary import TEMPERATURE

_TYPE_COLUMNS = [
    "type_id",
    "reading_id",
    "sensor_id",
    "sensor_name",
    "value",
    "created_at",
]
