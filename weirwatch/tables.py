"""Schemas and keys of the input and core tables. Derived tables are declared by their jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Partition:
    """A partition column and the SQL expression that derives it if it is not already in the table.

    Faulty device clocks can report arbitrary timestamps, so partition values based on device time
    wrap around to keep the number of partitions bounded.
    """

    column: str
    type: str
    expression: str

    @classmethod
    def by_day(cls, time_col: str) -> "Partition":
        """Partition by the date of a server-assigned timestamp."""
        return cls("day", "DATE", f"date({time_col})")

    @classmethod
    def by_device_day(cls, time_col: str) -> "Partition":
        """Partition by days since the Unix epoch, modulo 1,024."""
        return cls("day_slot", "INT", f"pmod(unix_date(date({time_col})), 1024)")

    @classmethod
    def by_device_hour(cls, time_col: str) -> "Partition":
        """Partition by hours since the Unix epoch, modulo 8,192."""
        return cls(
            "hour_slot",
            "INT",
            f"pmod(pmod(unix_date(date({time_col})), 1024) * 24 + hour({time_col}), 8192)",
        )

    @classmethod
    def by_hash(cls, key_col: str, buckets: int) -> "Partition":
        """Hash-partition by ``key_col`` into a fixed number of buckets."""
        return cls("bucket", "INT", f"pmod(hash({key_col}), {buckets})")


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and optional partition spec."""

    name: str
    schema: str
    partition: Partition | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A nullable foreign key from ``child.column`` to the ``id`` column of ``parent``."""

    child: Table
    column: str
    parent: Table


_AUDIT_COLUMNS_DDL = "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"

RAW_MESSAGES = Table(
    "raw_messages",
    "seq BIGINT, topic STRING, payload BINARY, received_at TIMESTAMP_NTZ",
)
BOT_REQUESTS = Table(
    "bot_requests",
    "seq BIGINT, code STRING, kind STRING, sensor STRING, condition STRING, value STRING,"
    " received_at TIMESTAMP_NTZ",
)
REMOVAL_REQUESTS = Table(
    "removal_requests",
    "seq BIGINT, environment_id BIGINT, gateway_id STRING, sensor_id STRING, type_id BIGINT,"
    " received_at TIMESTAMP_NTZ",
)
SENSOR_LABELS = Table("sensor_labels", "sensor_id STRING, label STRING")

ENVIRONMENTS = Table("environments", f"id BIGINT, name STRING, {_AUDIT_COLUMNS_DDL}")
GATEWAYS = Table(
    "gateways", f"id STRING, environment_id BIGINT, name STRING, {_AUDIT_COLUMNS_DDL}"
)
SENSOR_TYPES = Table(
    "sensor_types",
    f"id BIGINT, name STRING, description STRING, unit STRING, {_AUDIT_COLUMNS_DDL}",
)
SENSORS = Table(
    "sensors",
    f"id STRING, gateway_id STRING, type_id BIGINT, name STRING, description STRING, {_AUDIT_COLUMNS_DDL}",
)
SENSOR_DATA = Table(
    "sensor_data",
    "id BIGINT, sensor_id STRING, data STRING, gathered_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ",
    Partition.by_day("created_at"),
)
ALERT_RULES = Table(
    "alert_rules",
    f"id BIGINT, sensor_id STRING, type_id BIGINT, condition STRING, value STRING, {_AUDIT_COLUMNS_DDL}",
)
GATEWAY_LOGS = Table(
    "gateway_logs",
    "id BIGINT, gateway_id STRING, message STRING, created_at TIMESTAMP_NTZ",
    Partition.by_device_day("created_at"),
)
SUBSCRIBERS = Table(
    "subscribers", "id BIGINT, code STRING, active BOOLEAN, created_at TIMESTAMP_NTZ"
)

# Parents come before their children.
CORE_TABLES = (
    ENVIRONMENTS,
    GATEWAYS,
    SENSOR_TYPES,
    SENSORS,
    SENSOR_DATA,
    ALERT_RULES,
    GATEWAY_LOGS,
    SUBSCRIBERS,
)

# The site and equipment hierarchy, top down. Deletes cascade from parent to child.
OWNERSHIP_KEYS = (
    ForeignKey(GATEWAYS, "environment_id", ENVIRONMENTS),
    ForeignKey(SENSORS, "gateway_id", GATEWAYS),
    ForeignKey(GATEWAY_LOGS, "gateway_id", GATEWAYS),
    ForeignKey(SENSOR_DATA, "sensor_id", SENSORS),
    ForeignKey(ALERT_RULES, "sensor_id", SENSORS),
)
FOREIGN_KEYS = (
    *OWNERSHIP_KEYS,
    ForeignKey(SENSORS, "type_id", SENSOR_TYPES),
    ForeignKey(ALERT_RULES, "type_id", SENSOR_TYPES),
)
