"""Detect recurring message patterns and bursts in gateway logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.times import (
    DAY,
    MINUTE,
    to_day,
    floor_period,
    seconds_between,
    to_epoch_seconds,
)
from weirwatch.operators.readings import filter_not_null

# The minimum gap that ends a run of log lines, and the minimum line count that makes a run a burst.
BURST_GAP_SECONDS = MINUTE
MIN_BURST_LINES = 5

RUN_SCHEMA = (
    "gateway_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, lines BIGINT,"
    " first_id BIGINT, first_message STRING"
)


def extract_log_pattern(message: Column) -> Column:
    """Lowercase ``message``, replace each number with ``#`` and normalize whitespace."""
    masked = F.regexp_replace(F.lower(message), "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, r"[ \t\r\n]+", " "))


def summarize_log_patterns(logs: DataFrame) -> DataFrame:
    """Return one row per pattern with its line count, gateway count and most frequent gateway."""
    per_gateway = (
        filter_not_null(logs, "message")
        .groupBy(extract_log_pattern(F.col("message")).alias("pattern"), "gateway_id")
        .agg(
            F.count("*").alias("lines"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    gateway_sort_key = F.when(
        F.col("gateway_id").isNotNull(), F.struct(-F.col("lines"), "gateway_id")
    )
    return per_gateway.groupBy("pattern").agg(
        F.sum("lines").alias("lines"),
        F.count("gateway_id").alias("gateway_count"),
        F.min("first").alias("first_at"),
        F.max("last").alias("last_at"),
        F.min(gateway_sort_key)["gateway_id"].alias("top_gateway"),
    )


def build_partial_runs(logs: DataFrame) -> DataFrame:
    """Pre-aggregate log lines into one partial run per gateway and minute, which cannot contain a run-ending gap."""
    lines = filter_not_null(logs, "gateway_id", "created_at").select(
        "gateway_id",
        F.col("created_at").alias("started_at"),
        F.col("created_at").alias("ended_at"),
        F.lit(1).alias("lines"),
        F.col("id").alias("first_id"),
        F.col("message").alias("first_message"),
    )
    return _aggregate_runs(
        lines.withColumn("run", floor_period("started_at", BURST_GAP_SECONDS))
    )


def merge_runs(partial_runs: DataFrame, within_days: bool = False) -> DataFrame:
    """Merge each gateway's partial runs that overlap or are less than ``BURST_GAP_SECONDS`` apart.

    With ``within_days``, only runs that start on the same day are merged. Partial and finished runs each take
    up at least a minute, so a gateway's window partition is bounded by the time span regardless of log volume.
    """
    partial_runs = partial_runs.withColumn(
        "day", to_day("started_at") if within_days else F.lit(0)
    )
    window = Window.partitionBy("gateway_id", "day").orderBy("started_at", "first_id")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_runs.withColumn(
        "after_pause",
        seconds_between(max_previous_end, "started_at") >= BURST_GAP_SECONDS,
    )
    return _aggregate_runs(
        flagged.withColumn("run", F.count_if("after_pause").over(window)), "day"
    )


def may_be_in_burst() -> Column:
    """Check whether a single-day run is a burst, or is close enough to midnight that it may be part of one."""
    after_midnight = F.pmod(to_epoch_seconds("started_at"), DAY)
    before_midnight = F.pmod(-1 - to_epoch_seconds("ended_at"), DAY)
    return (F.col("lines") >= MIN_BURST_LINES) | (
        F.least(after_midnight, before_midnight) < BURST_GAP_SECONDS
    )


def _aggregate_runs(partial_runs: DataFrame, *extra_keys: str) -> DataFrame:
    runs = partial_runs.groupBy("gateway_id", *extra_keys, "run").agg(
        F.min(F.struct("started_at", "first_id", "first_message")).alias("first"),
        F.max("ended_at").alias("ended_at"),
        F.sum("lines").alias("lines"),
    )
    return runs.select(
        "gateway_id",
        "first.started_at",
        "ended_at",
        "lines",
        "first.first_id",
        "first.first_message",
    )
