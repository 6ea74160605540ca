"""Predict which gateways will stop reporting within six hours.

Each day is split into quarters of three two-hour blocks, and a prediction is made at the cutoff
(``mark``) that ends each quarter. The features (``sign``) come from that quarter: the gateway's log
patterns and gaps in its reporting. A naive Bayes model learns from earlier cutoffs how much each
feature raises the odds of an outage, so new kinds of warning need no code changes.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.times import (
    HOUR,
    floor_period,
    period_to_timestamp,
    to_epoch_seconds,
)
from weirwatch.operators.gateway_health import get_gateway_readings
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.operators.logs import extract_log_pattern
from weirwatch.operators.readings import filter_not_null
from weirwatch.session import materialize

BLOCK_SECONDS = 2 * HOUR
QUARTER_SECONDS = 6 * HOUR

# Smooth each feature with this many pseudo-observations at the base rate, which shrinks the weights of rare ones.
_PRIOR_PSEUDO_COUNT = 10
# Weights are fixed-point integers (millionths), so their sum does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_EXAMPLE_KEYS = ["gateway_id", "mark"]


def predict_outage_risk(
    readings: DataFrame, sensors: DataFrame, logs: DataFrame, test_cutoffs: int = 8
) -> DataFrame:
    """Return the risk and actual outcome for each gateway online at one of the last ``test_cutoffs`` cutoffs.

    These are the latest cutoffs with a known outcome. The model is trained only on outcomes that were
    already final at the first test cutoff.
    """
    last_cutoff = (
        readings.agg(floor_period(F.max("created_at"), QUARTER_SECONDS)).first()[0] or 0
    ) - 1
    is_training = F.col("mark") <= last_cutoff - test_cutoffs
    examples = materialize(
        _build_examples(get_gateway_readings(readings, sensors)).filter(
            F.col("mark") <= last_cutoff
        )
    )
    features = materialize(_extract_features(examples, logs))

    num_outages, num_examples = (
        examples.filter(is_training)
        .agg(F.count_if("went_silent"), F.count("*"))
        .first()
    )
    base_rate = (num_outages + 1) / (num_examples + 2)
    prior_odds = base_rate / (1 - base_rate)
    odds = (F.count_if("went_silent") + _PRIOR_PSEUDO_COUNT * base_rate) / (
        F.count_if(~F.col("went_silent")) + _PRIOR_PSEUDO_COUNT * (1 - base_rate)
    )
    weights = (
        features.filter(is_training)
        .groupBy("sign")
        .agg(F.floor(F.log(odds / prior_odds) * _FIXED_POINT_SCALE).alias("weight"))
    )

    log_odds = (
        math.log(prior_odds)
        + F.coalesce(F.sum("weight"), F.lit(0)) / _FIXED_POINT_SCALE
    )
    return (
        skewed_lookup_join(
            features.filter(~is_training), weights, "sign", "left", salt="gateway_id"
        )
        .groupBy(*_EXAMPLE_KEYS, "went_silent")
        .agg((1 / (1 + F.exp(-log_odds))).alias("risk"))
        .withColumn("mark", period_to_timestamp("mark", QUARTER_SECONDS))
    )


def _build_examples(gateway_readings: DataFrame) -> DataFrame:
    """Return one row per gateway and cutoff at which it was online, with its reporting status and outcome label."""
    block = floor_period("created_at", BLOCK_SECONDS)
    blocks = gateway_readings.groupBy("gateway_id", block).agg(
        F.max("created_at").alias("at")
    )
    quarters = blocks.groupBy(
        "gateway_id", (floor_period("at", QUARTER_SECONDS) + 1).alias("mark")
    ).agg(
        (F.count("*") == QUARTER_SECONDS // BLOCK_SECONDS).alias("unbroken"),
        F.max("at").alias("last_heard"),
    )
    gateway_window = Window.partitionBy("gateway_id").orderBy("mark")
    next_cutoff_if_gapless = F.lead(F.when(F.col("unbroken"), F.col("mark"))).over(
        gateway_window
    )
    examples = quarters.select(
        *_EXAMPLE_KEYS,
        "unbroken",
        (F.col("mark") * QUARTER_SECONDS - to_epoch_seconds("last_heard")).alias(
            "quiet_seconds"
        ),
        (~next_cutoff_if_gapless.eqNullSafe(F.col("mark") + 1)).alias("went_silent"),
    )
    return examples.filter(F.col("quiet_seconds") <= BLOCK_SECONDS)


def _extract_features(examples: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per example and feature. Every example has exactly one reporting status feature."""
    reporting_status = (
        F.when(F.col("quiet_seconds") > HOUR, "reporting: overdue")
        .when(~F.col("unbroken"), "reporting: just back")
        .otherwise("reporting: steady")
    )
    log_features = filter_not_null(logs, "gateway_id", "created_at", "message").select(
        "gateway_id",
        (floor_period("created_at", QUARTER_SECONDS) + 1).alias("mark"),
        F.concat(F.lit("log: "), extract_log_pattern(F.col("message"))).alias("sign"),
    )
    return examples.withColumn("sign", reporting_status).unionByName(
        examples.join(log_features.distinct(), _EXAMPLE_KEYS)
    )
