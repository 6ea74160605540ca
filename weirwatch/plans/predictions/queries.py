"""Models fitted to the readings."""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.models import thresholds
from weirwatch.models.calibration import estimate_sensor_offsets
from weirwatch.models.forecast import forecast_breaches, forecast_day
from weirwatch.models.humidity import estimate_humidity
from weirwatch.models.level_profiles import cluster_profiles, build_daily_profiles
from weirwatch.models.outage_risk import predict_outage_risk
from weirwatch.models.sensor_typing import infer_types
from weirwatch.models.shifts import detect_level_segments
from weirwatch.models.water_quality import score_hours, score_probes
from weirwatch.operators.registry import get_sensor_locations
from weirwatch.tables import ALERT_RULES, GATEWAY_LOGS, GATEWAYS, SENSOR_DATA, SENSORS
