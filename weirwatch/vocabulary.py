"""Constants and limits shared by the gateways, the store and the chat bot."""

from typing import NamedTuple


class SensorType(NamedTuple):
    """A measurement type. ``name`` is the device driver name that gateways report for it."""

    id: int
    name: str
    description: str
    unit: str


# Sensor types seeded into every store.
TEMPERATURE = SensorType(1, "temperature", "Temperature", "°C")
HUMIDITY = SensorType(2, "humidity", "Air Humidity", "%")
CONDUCTIVITY = SensorType(3, "conductivity", "Electric Conductivity", "uS/cm")
PH = SensorType(4, "ph", "Water pH", "ph")
WATER_LEVEL = SensorType(5, "pressure", "Water Level", "m3")
WIND = SensorType(6, "wind", "Wind Velocity", "km/h")
KNOWN_TYPES = (TEMPERATURE, HUMIDITY, CONDUCTIVITY, PH, WATER_LEVEL, WIND)
KNOWN_TYPE_IDS = [sensor_type.id for sensor_type in KNOWN_TYPES]

# Sensor types that the bot reports on, in lookup order.
WEATHER_TYPES = (TEMPERATURE, HUMIDITY, WIND)
WEATHER_TYPE_IDS = [sensor_type.id for sensor_type in WEATHER_TYPES]

# Values outside these ranges indicate a faulty sensor rather than real weather.
PLAUSIBLE_VALUE_RANGES = {TEMPERATURE: (-40.0, 60.0), HUMIDITY: (0.0, 100.0)}

# Environments seeded into every store, named with this prefix followed by 1 to 24.
ENVIRONMENT_PREFIX = "Reservatório R"
ENVIRONMENT_COUNT = 24

# A device that sends data before identifying itself is registered under this prefix followed by its id.
PLACEHOLDER_PREFIX = "temporary_name_"

# Gateway message kinds.
PUBLICATION = "publication"
IDENTIFICATION = "identification"
LOG = "log"
MESSAGE_KINDS = (PUBLICATION, IDENTIFICATION, LOG)

# Chat request kinds.
START = "start"
SNAPSHOT = "snapshot"
ADD = "add"
LIST = "list"
DELETE = "delete"

# Alert rule conditions.
EQUAL = "IGUAL"
BELOW = "MENOR_QUE"
ABOVE = "MAIOR_QUE"
CONDITIONS = (EQUAL, BELOW, ABOVE)

# Maximum lengths of the stored string columns.
MAX_ID_CHARS = 36
MAX_NAME_CHARS = 255
MAX_LOG_BYTES = 65_535
MAX_DESCRIPTION_BYTES = 65_535
MAX_THRESHOLD_CHARS = 12
MAX_CODE_CHARS = 16

# Seconds between alert evaluations.
TICK_INTERVAL_SECONDS = 600

# Sensors report at least hourly, so a gap longer than this indicates a fault.
INACTIVITY_THRESHOLD_SECONDS = 7200
