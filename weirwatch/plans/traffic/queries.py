"""Traffic and fleet analysis based on raw messages."""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.operators import fleet, traffic
from weirwatch.operators.messages import classify_devices, explode_devices
from weirwatch.tables import GATEWAYS, RAW_MESSAGES, SENSORS
