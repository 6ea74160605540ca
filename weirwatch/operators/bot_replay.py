"""Replay each subscriber's notifications, applying rule and subscriber changes as requests arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.times import period_to_timestamp, ceil_period
from weirwatch.operators.alert_history import (
    split_spans_by_day,
    day_number_to_date,
    find_firing_runs,
)
from weirwatch.operators.alerts import get_active_subscribers
from weirwatch.operators.joins import fan_out
from weirwatch.operators.requests import CREATED, DELETED, REGISTERED
from weirwatch.session import materialize
from weirwatch.vocabulary import TICK_INTERVAL_SECONDS


def count_notifications_by_subscriber(
    readings: DataFrame,
    rule_history: DataFrame,
    subscribers: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """Count notifications and fired rules per subscriber and day, with the first and last notification times.

    Rules and subscribers take effect at the first tick at or after their request, or from the start if no
    request created them. A rule applies only before its delete request. All subscribers get the same alerts, so
    rest-of-day totals are computed once per tick and looked up by registration tick. Empty days are omitted.
    """

    def get_status_ticks(status: str, key: str, tick_column: str) -> DataFrame:
        tick = ceil_period(F.col("received_at"), TICK_INTERVAL_SECONDS)
        return statuses.filter(F.col("status") == status).select(
            F.col("row_id").alias(key), tick.alias(tick_column)
        )

    runs = (
        find_firing_runs(readings, rule_history)
        .join(get_status_ticks(CREATED, "rule_id", "begins"), "rule_id", "left")
        .join(get_status_ticks(DELETED, "rule_id", "ends"), "rule_id", "left")
        .withColumns(
            {
                "first": F.greatest("first", "begins"),
                "last": F.least("last", F.col("ends") - 1),
            }
        )
        .filter(F.col("first") <= F.col("last"))
    )
    registrations = get_status_ticks(REGISTERED, "subscriber_id", "joins")
    recipients = get_active_subscribers(subscribers).join(
        registrations, "subscriber_id", "left"
    )
    totals_since_registration = F.filter(
        "totals", lambda entry: F.coalesce(entry["tick"] >= F.col("joins"), F.lit(True))
    )
    return (
        fan_out(recipients, materialize(_compute_remaining_daily_totals(runs)))
        .select(
            "subscriber_id",
            "day",
            "code",
            "final",
            F.inline(F.slice(totals_since_registration, 1, 1)),
        )
        .select(
            "subscriber_id",
            day_number_to_date().alias("day"),
            "code",
            "notifications",
            "fired_rules",
            period_to_timestamp("tick", TICK_INTERVAL_SECONDS).alias("first_tick"),
            period_to_timestamp("final", TICK_INTERVAL_SECONDS).alias("last_tick"),
        )
    )


def _compute_remaining_daily_totals(runs: DataFrame) -> DataFrame:
    """Return each day's ``final`` firing tick and the ``totals`` from each firing tick until midnight."""
    is_last_run_of_day = F.col("last") == F.max("last").over(
        Window.partitionBy("rule_id", "day")
    )
    is_last_firing_of_day = F.col("is_rules_last") & (F.col("tick") == F.col("last"))
    rest_of_day_window = Window.partitionBy("day").orderBy(F.desc("tick"))
    count_columns = ["notifications", "fired_rules"]
    return (
        split_spans_by_day(
            runs.select("rule_id", "first", "last"), TICK_INTERVAL_SECONDS
        )
        .withColumn("is_rules_last", is_last_run_of_day)
        .groupBy("day", "first", "last", "is_rules_last")
        .count()
        .withColumn("tick", F.explode(F.sequence("first", "last")))
        .groupBy("day", "tick")
        .agg(
            F.sum("count").alias(count_columns[0]),
            F.sum(F.when(is_last_firing_of_day, F.col("count"))).alias(
                count_columns[1]
            ),
        )
        .withColumns(
            {name: F.sum(name).over(rest_of_day_window) for name in count_columns}
        )
        .groupBy("day")
        .agg(
            F.max("tick").alias("final"),
            F.sort_array(F.collect_list(F.struct("tick", *count_columns))).alias(
                "totals"
            ),
        )
    )
