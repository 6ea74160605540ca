"""Run one alert check: match rules to readings, evaluate them, format alerts and fan out to subscribers.

There are two matching modes. *By sensor*, a rule uses the latest reading from its own sensor, which
suits a fleet. *By label*, it uses the latest temperature, humidity or wind reading in the whole store,
provided the source sensor's name matches the rule's label. This is how the single-station bot works.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.wording import format_alert
from weirwatch.operators.joins import fan_out, skewed_lookup_join
from weirwatch.operators.ordered import first_per_group
from weirwatch.operators.readings import get_latest_per_type
from weirwatch.operators.registry import get_sensor_details
from weirwatch.operators.rules import meets_condition, get_usable_rules, with_thresholds
from weirwatch.vocabulary import WEATHER_TYPE_IDS


def match_rules_by_sensor(rules: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Join each usable rule to the latest reading from its own sensor."""
    return skewed_lookup_join(
        get_usable_rules(rules), latest_readings, "sensor_id", salt="rule_id"
    )


def get_readings_by_label(
    latest_by_type: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one weather reading per ``label`` and group, taking the lowest type id if sensors share a name."""
    weather_readings = latest_by_type.filter(F.col("type_id").isin(WEATHER_TYPE_IDS))
    labeled_readings = weather_readings.select(
        *group_keys,
        F.upper("sensor_name").alias("label"),
        "type_id",
        "reading_id",
        "value"
    )
    return first_per_group(labeled_readings, [*group_keys, "label"], ["type_id"])


def match_rules_by_label(
    rules: DataFrame, labels: DataFrame, latest_by_type: DataFrame
) -> DataFrame:
    """Join each usable rule to the reading that matches its sensor's label."""
    labeled_readings = labels.join(get_readings_by_label(latest_by_type), "label")
    return skewed_lookup_join(
        get_usable_rules(rules), labeled_readings, "sensor_id", salt="rule_id"
    )


def evaluate_rules(matched_rules: DataFrame) -> DataFrame:
    """Return the matched rules whose condition is met, regardless of the reading's age."""
    return matched_rules.filter(meets_condition(F.col("value")))


def build_alerts_by_sensor(
    rules: DataFrame,
    latest_readings: DataFrame,
    sensors: DataFrame,
    sensor_types: DataFrame,
) -> DataFrame:
    """Return the rules that fire when matched by sensor, each with its alert ``message``."""
    type_details = sensor_types.select(
        F.col("id").alias("type_id"), "description", "unit"
    )
    sensor_details = get_sensor_details(sensors).join(type_details, "type_id", "left")
    fired_rules = evaluate_rules(
        match_rules_by_sensor(
            rules, latest_readings.join(sensor_details, "sensor_id", "left")
        )
    )
    display_name = F.coalesce(
        "description", "sensor_name", F.concat(F.lit("Sensor "), "sensor_id")
    )
    return _format_alerts(fired_rules, display_name, F.col("unit"))


def build_alerts_by_label(
    rules: DataFrame, latest_readings: DataFrame, sensors: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the rules that fire when matched by label, each with its alert ``message``."""
    fired_rules = evaluate_rules(
        match_rules_by_label(
            rules, labels, get_latest_per_type(latest_readings, sensors)
        )
    )
    return _format_alerts(fired_rules, F.col("label"), F.lit(None))


def _format_alerts(
    fired_rules: DataFrame, display_name: Column, unit: Column
) -> DataFrame:
    message = format_alert(
        F.col("condition"),
        F.col("threshold_text"),
        F.col("value"),
        F.col("type_id"),
        display_name,
        unit,
    )
    return fired_rules.select(
        "rule_id",
        "sensor_id",
        "type_id",
        "reading_id",
        "value",
        message.alias("message"),
    )


def get_active_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return active subscribers with a non-null code. A code stored twice receives every alert twice."""
    active = subscribers.filter(F.col("active") & F.col("code").isNotNull())
    return active.select(F.col("id").alias("subscriber_id"), "code")


def fan_out_alerts(alerts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return one notification per alert and active subscriber, since rules have no owner."""
    return fan_out(alerts, get_active_subscribers(subscribers))


def find_matching_discrepancies(
    rules: DataFrame, latest_readings: DataFrame, sensors: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the rules for which the two matching modes select different readings, with the ``cause``."""

    def prefix_columns(readings: DataFrame, key: str, prefix: str) -> DataFrame:
        return readings.select(
            key, *(F.col(name).alias(prefix + name) for name in ("reading_id", "value"))
        )

    readings_by_label = prefix_columns(
        get_readings_by_label(get_latest_per_type(latest_readings, sensors)),
        "label",
        "label_",
    )
    per_sensor = prefix_columns(latest_readings, "sensor_id", "own_").join(
        labels.join(readings_by_label, "label", "left"), "sensor_id", "full"
    )
    comparison = skewed_lookup_join(
        with_thresholds(rules), per_sensor, "sensor_id", "left", salt="rule_id"
    )
    cause = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("label_reading_id").isNull(), "silenced")
        .otherwise("other_sensor")
    )
    return comparison.filter(
        ~F.col("own_reading_id").eqNullSafe(F.col("label_reading_id"))
    ).select(
        "rule_id",
        "own_reading_id",
        "label_reading_id",
        cause.alias("cause"),
        meets_condition(F.col("own_value")).alias("fires_by_sensor"),
        meets_condition(F.col("label_value")).alias("fires_by_label"),
    )
