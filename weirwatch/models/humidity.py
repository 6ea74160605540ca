"""Impute missing humidity readings with a per-gateway linear regression on temperature."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.numbers import to_number
from weirwatch.functions.times import HOUR, period_to_timestamp
from weirwatch.models.hourly import compute_hourly_medians
from weirwatch.operators.readings import filter_not_null, filter_readings_by_type
from weirwatch.vocabulary import (
    HUMIDITY,
    PLAUSIBLE_VALUE_RANGES,
    TEMPERATURE,
    SensorType,
)


def estimate_humidity(
    readings: DataFrame, sensors: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Return the measured humidity, if any, and the regression estimate per gateway and hour with a temperature.

    A gateway needs at least ``min_hours`` hours with both measurements, covering two or more distinct temperatures.
    """

    def when_type(sensor_type: SensorType, column: Column) -> Column:
        return F.when(F.col("type_id") == sensor_type.id, column)

    sensor_types = (TEMPERATURE, HUMIDITY)
    value = to_number(F.col("data"))
    is_plausible = F.coalesce(
        *(when_type(t, value.between(*PLAUSIBLE_VALUE_RANGES[t])) for t in sensor_types)
    )
    weather_df = filter_not_null(
        filter_readings_by_type(readings, sensors, [t.id for t in sensor_types]),
        "gateway_id",
    )
    hourly_df = (
        compute_hourly_medians(weather_df.filter(is_plausible), "gateway_id", "type_id")
        .groupBy("gateway_id", "hour")
        .agg(*(F.max(when_type(t, F.col("value"))).alias(t.name) for t in sensor_types))
    )

    gateway_window = Window.partitionBy("gateway_id")
    temperature = F.col("temperature")
    humidity = F.col("humidity")
    paired_temp = F.when(humidity.isNotNull(), temperature)
    intercept, slope = (
        fit(humidity, temperature).over(gateway_window)
        for fit in (F.regr_intercept, F.regr_slope)
    )
    min_humidity, max_humidity = map(F.lit, PLAUSIBLE_VALUE_RANGES[HUMIDITY])
    fitted_df = filter_not_null(hourly_df, "temperature").select(
        "gateway_id",
        period_to_timestamp("hour", HOUR).alias("hour_start"),
        temperature,
        humidity,
        F.count(paired_temp).over(gateway_window).alias("fitted_hours"),
        F.least(
            F.greatest(intercept + slope * temperature, min_humidity), max_humidity
        ).alias("estimate"),
        (
            F.min(paired_temp).over(gateway_window)
            < F.max(paired_temp).over(gateway_window)
        ).alias("varies"),
    )
    return fitted_df.filter(
        (F.col("fitted_hours") >= min_hours) & F.col("varies")
    ).drop("varies")
