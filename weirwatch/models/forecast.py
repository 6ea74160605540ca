"""Forecast a day of hourly values from each sensor's daily seasonality and its recent residual."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.times import HOUR, floor_period, period_to_timestamp
from weirwatch.models.hourly import (
    HOURS_PER_DAY,
    repartition_by_sensor,
    hour_of_day,
    compute_hourly_medians,
)
from weirwatch.operators.joins import salted_join
from weirwatch.operators.readings import (
    filter_not_null,
    get_latest_readings,
    filter_readings_by_type,
)
from weirwatch.operators.rules import meets_condition, get_usable_rules
from weirwatch.vocabulary import KNOWN_TYPE_IDS

MIN_HISTORY_HOURS = 72

# The residual is the median over the last few hours with readings, and decays by the damping factor each hour.
_RECENT_HOURS = 5
_DAMPING_FACTOR = 0.95


def forecast_day(
    readings: DataFrame, sensors: DataFrame, held_out_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return 24 hourly forecasts per sensor with enough history, from ``held_out_hours`` before the current hour.

    ``forecast`` and ``baseline`` (the sensor's overall median) use only readings both measured and
    ingested before that cutoff. ``actual`` is the observed value, if any, so the default backtests
    on the last day, and ``held_out_hours=-1`` forecasts from the next hour.
    """
    current_hour = readings.agg(floor_period(F.max("created_at"), HOUR)).first()[0] or 0
    cutoff = current_hour - held_out_hours
    event_hour = floor_period("gathered_at", HOUR)
    ingest_hour = floor_period("created_at", HOUR)
    usable_readings = filter_readings_by_type(
        filter_not_null(readings, "created_at"), sensors, KNOWN_TYPE_IDS
    ).filter(
        F.when(event_hour < cutoff, ingest_hour < cutoff).otherwise(
            event_hour < cutoff + HOURS_PER_DAY
        )
    )

    hour, value = F.col("hour"), F.col("value")
    history_value = F.when(hour < cutoff, value)
    holdout_value = F.when(hour >= cutoff, value)
    recency_window = Window.partitionBy("sensor_id").orderBy(F.desc("hour"))
    is_recent = F.col("age") <= _RECENT_HOURS
    models = (
        repartition_by_sensor(compute_hourly_medians(usable_readings, "sensor_id"))
        .withColumn("age", F.count(history_value).over(recency_window))
        .withColumn(
            "usual",
            F.median(history_value).over(
                Window.partitionBy("sensor_id", hour_of_day())
            ),
        )
        .groupBy("sensor_id")
        .agg(
            F.count(history_value).alias("history_hours"),
            F.median(history_value).alias("baseline"),
            F.median(F.when(is_recent, history_value - F.col("usual"))).alias(
                "departure"
            ),
            F.max(F.when(hour < cutoff, hour)).alias("last_hour"),
            F.map_from_entries(F.collect_set(F.struct(hour_of_day(), "usual"))).alias(
                "cycle"
            ),
            F.map_from_entries(
                F.collect_list(F.when(hour >= cutoff, F.struct(hour, holdout_value)))
            ).alias("actuals"),
        )
        .filter(F.col("history_hours") >= MIN_HISTORY_HOURS)
    )
    seasonal_value = F.coalesce(F.try_element_at("cycle", hour_of_day()), "baseline")
    forecast_hours = F.sequence(
        F.lit(cutoff).cast("long"), F.lit(cutoff + HOURS_PER_DAY - 1)
    )
    return models.withColumn("hour", F.explode(forecast_hours)).select(
        "sensor_id",
        period_to_timestamp("hour", HOUR).alias("hour_start"),
        F.try_element_at("actuals", hour).alias("actual"),
        "baseline",
        (
            seasonal_value
            + F.col("departure") * _DAMPING_FACTOR ** (hour - F.col("last_hour"))
        ).alias("forecast"),
    )


def forecast_breaches(
    readings: DataFrame, sensors: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return rules forecast to fire in the next 24 full hours, with the first hour, its value and the hour count.

    ``firing`` flags rules that the latest reading already triggers, which need no advance warning.
    """
    monitored_sensors = sensors.join(
        rules.select(F.col("sensor_id").alias("id")).distinct(), "id", "left_semi"
    )
    latest_values = get_latest_readings(readings).select(
        "sensor_id", F.col("value").alias("newest")
    )
    forecasts = forecast_day(readings, monitored_sensors, held_out_hours=-1).join(
        latest_values, "sensor_id"
    )
    breaches = salted_join(get_usable_rules(rules), forecasts, "sensor_id").filter(
        meets_condition(F.col("forecast"))
    )
    return breaches.groupBy("rule_id", "sensor_id").agg(
        F.min("hour_start").alias("first_hour"),
        F.min_by("forecast", "hour_start").alias("first_value"),
        F.count("*").alias("hours"),
        F.bool_or(meets_condition(F.col("newest"))).alias("firing"),
    )
