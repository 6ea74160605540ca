"""Hourly time series used as input by most models.

Hourly medians are robust to spikes and weight sensors equally regardless of reporting rate. They also
limit each sensor to one row per hour, so per-sensor windows are safe at any data volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import to_number
from weirwatch.functions.times import DAY, HOUR, floor_period, seconds_between
from weirwatch.operators.medians import compute_medians
from weirwatch.operators.readings import filter_not_null
from weirwatch.session import shuffle_partitions

HOURS_PER_DAY = 24

# How long a gateway may buffer a reading, and how far ahead a clock in the wrong time zone may be.
_LONGEST_DELAY, _GREATEST_LEAD = 30 * DAY, DAY
# Without an ingest time, a clock reset can only be detected from the year the clock resets to.
_CLOCK_RESET_YEAR = 2000


def compute_hourly_medians(readings: DataFrame, *keys: str) -> DataFrame:
    """Return the median ``value`` per group and ``hour``, a sequential hour index based on the device clock."""
    columns = {
        "hour": floor_period("gathered_at", HOUR),
        "value": to_number(F.col("data")),
    }
    values = filter_not_null(readings, "gathered_at").withColumns(columns)
    return compute_medians(values, [*keys, "hour"]).withColumnRenamed("median", "value")


def repartition_by_sensor(hourly_df: DataFrame) -> DataFrame:
    """Repartition by sensor for expensive per-row work, which AQE would otherwise coalesce into too few tasks."""
    return hourly_df.repartition(
        shuffle_partitions(hourly_df.sparkSession), "sensor_id"
    )


def hour_of_day() -> Column:
    """Return the hour of day (0 to 23) for the ``hour`` index."""
    return F.pmod("hour", F.lit(HOURS_PER_DAY))


def with_corrected_timestamps(readings: DataFrame) -> DataFrame:
    """Replace ``gathered_at`` with the ingest time where the device clock was reset or is far ahead."""
    delay = seconds_between("gathered_at", "created_at")
    is_invalid = F.coalesce(
        (delay > _LONGEST_DELAY) | (delay < -_GREATEST_LEAD),
        F.year("gathered_at") <= _CLOCK_RESET_YEAR,
    )
    return readings.withColumn(
        "gathered_at",
        F.when(is_invalid, F.col("created_at")).otherwise(F.col("gathered_at")),
    )
