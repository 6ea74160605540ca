"""Evaluate every reading against every rule of its sensor without a many-to-many join.

A hot sensor has both the most readings and the most rules, so joining them is too expensive.
Instead, values and thresholds are sorted together per sensor. Running aggregates over that order then
give the totals below, at and above each threshold.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.operators.joins import lookup_join
from weirwatch.operators.ordered import (
    FOLLOWING_ROWS,
    PRECEDING_ROWS,
    Slices,
    MergeableAggregate,
    max_of,
    min_of,
    sum_of,
)
from weirwatch.operators.readings import filter_not_null, valued
from weirwatch.operators.rules import get_usable_rules, with_thresholds
from weirwatch.session import materialize
from weirwatch.vocabulary import ABOVE, BELOW, EQUAL


def _clamp_values_to_thresholds(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the values of sensors with rules, mapping those outside a sensor's threshold range to +/-infinity.

    This changes no rule's result. Most values are out of range, so far fewer distinct values remain to be sorted.
    """
    ranges = rules.groupBy("sensor_id").agg(
        F.min("threshold").alias("lowest"), F.max("threshold").alias("highest")
    )
    value = F.col("value")
    clamped = (
        F.when(value < F.col("lowest"), -math.inf)
        .when(value > F.col("highest"), math.inf)
        .otherwise(value)
    )
    monitored_readings = valued(lookup_join(readings, ranges, "sensor_id"))
    return monitored_readings.select(
        "sensor_id", "id", "created_at", clamped.alias("value")
    )


def _with_threshold_totals(
    rules: DataFrame, points: DataFrame, **measures: Callable[..., MergeableAggregate]
) -> DataFrame:
    """Add ``below_<name>``, ``<name>`` and ``above_<name>`` to each rule for every measure column of ``points``.

    These aggregate the measure over the points of the rule's sensor whose ``value`` is below, equal to
    and above the ``threshold``, and are null if there are no such points.
    """
    thresholds = rules.select(
        "sensor_id",
        F.col("threshold").alias("value"),
        F.lit(True).alias("is_threshold"),
    )
    value_aggs = (
        agg_fn(F.col(name)).aggregate(name).alias(name)
        for name, agg_fn in measures.items()
    )
    per_value = materialize(
        union_by_name([points, thresholds])
        .groupBy("sensor_id", F.col("value").alias("threshold"))
        .agg(F.max("is_threshold").alias("is_threshold"), *value_aggs)
    )
    window_aggs = {
        f"{side}_{name}": agg_fn(F.col(name), frame)
        for side, frame in (("below", PRECEDING_ROWS), ("above", FOLLOWING_ROWS))
        for name, agg_fn in measures.items()
    }
    totals = Slices.plan(per_value, ["sensor_id"], ["threshold"]).with_totals(
        per_value, **window_aggs
    )
    return rules.join(
        totals.filter("is_threshold").drop("is_threshold"),
        ["sensor_id", "threshold"],
        "left",
    )


def _select_by_condition(below: Column, equal: Column, above: Column) -> Column:
    condition = F.col("condition")
    return (
        F.when(condition == BELOW, below)
        .when(condition == EQUAL, equal)
        .when(condition == ABOVE, above)
    )


def _threshold_total_columns(name: str) -> tuple[Column, Column, Column]:
    return F.col(f"below_{name}"), F.col(name), F.col(f"above_{name}")


def _total_meeting_rule(name: str) -> Column:
    """Return a measure's aggregate over the values that meet the rule."""
    return _select_by_condition(*_threshold_total_columns(name))


def _zero_if_null(count: Column) -> Column:
    return F.coalesce(count, F.lit(0))


def backtest_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the values that met each rule, valid or not, and report the first and last hit times."""
    # A rule without a threshold still reports its sensor's reading count; any placeholder threshold works for that.
    filled_rules = with_thresholds(rules).withColumns(
        {
            "has_threshold": F.col("threshold").isNotNull(),
            "threshold": F.coalesce("threshold", F.lit(0.0)),
        }
    )
    measures = {
        "seen": F.lit(1),
        "first": F.col("created_at"),
        "last": F.col("created_at"),
    }
    points = _clamp_values_to_thresholds(readings, filled_rules).withColumns(measures)

    def aggregate_hits(name: str) -> Column:
        return F.when(F.col("has_threshold"), _total_meeting_rule(name))

    total = sum(map(_zero_if_null, _threshold_total_columns("seen")))
    hits = _zero_if_null(aggregate_hits("seen"))
    return _with_threshold_totals(
        filled_rules, points, seen=sum_of, first=min_of, last=max_of
    ).select(
        "rule_id",
        total.alias("readings"),
        hits.alias("hits"),
        F.try_divide(hits, total).alias("hit_share"),
        aggregate_hits("first").alias("first_hit"),
        aggregate_hits("last").alias("last_hit"),
    )


def advance_rule_states(
    states: DataFrame, readings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``states`` updated with a new batch of readings, applied in ``id`` order.

    A reading that meets a cleared rule raises it, and one that fails a raised rule clears it. Rules
    that were never raised have no state.
    """
    usable_rules = get_usable_rules(rules)
    values = _clamp_values_to_thresholds(readings, usable_rules)
    transitions = Slices.plan(readings, ["sensor_id"], ["id"]).with_previous(
        values, "value"
    )
    measures = {"rises": sum_of, "falls": sum_of, "arrivals": sum_of}
    measures |= {"first_id": min_of, "last_id": max_of, "next_id": max_of}
    totals = _with_threshold_totals(
        usable_rules, _build_transition_endpoints(transitions), **measures
    )

    # The last state change occurs at the reading right after the last one in the opposite state.
    below, equal, above = _threshold_total_columns("next_id")
    id_after_last_miss = _select_by_condition(
        F.greatest(equal, above), F.greatest(below, above), F.greatest(below, equal)
    )
    ends_raised = _total_meeting_rule("last_id").eqNullSafe(
        F.greatest(*_threshold_total_columns("last_id"))
    )
    batch_changes = totals.select(
        "rule_id",
        F.coalesce(*_threshold_total_columns("first_id")).alias("first_id"),
        _total_meeting_rule("first_id").isNotNull().alias("starts_raised"),
        ends_raised.alias("ends_raised"),
        _select_by_condition(
            F.col("below_falls"), F.col("arrivals"), F.col("above_rises")
        ).alias("inner_raises"),
        F.when(ends_raised, id_after_last_miss)
        .otherwise(_total_meeting_rule("next_id"))
        .alias("inner_change"),
    )
    return _apply_state_changes(states, filter_not_null(batch_changes, "first_id"))


def _apply_state_changes(states: DataFrame, batch_changes: DataFrame) -> DataFrame:
    """Merge a batch's changes into the prior state, which determines whether its first reading is a state change."""
    was_raised = F.coalesce("is_raised", F.lit(False))
    starts_raised = F.col("starts_raised")
    raise_counts = [
        F.col("times_raised"),
        (starts_raised & ~was_raised).cast("long"),
        F.col("inner_raises"),
    ]
    times_raised = sum(map(_zero_if_null, raise_counts))
    is_raised = F.coalesce("ends_raised", "is_raised")
    initial_change_id = F.when(starts_raised != was_raised, F.col("first_id"))
    updated_states = states.join(batch_changes, "rule_id", "full").select(
        "rule_id",
        times_raised.alias("times_raised"),
        (times_raised - is_raised.cast("long")).alias("times_cleared"),
        is_raised.alias("is_raised"),
        F.coalesce("inner_change", initial_change_id, "last_change_id").alias(
            "last_change_id"
        ),
    )
    return updated_states.filter(F.col("times_raised") > 0)


def _build_transition_endpoints(transitions: DataFrame) -> DataFrame:
    """Emit two points per change between consecutive values: one at the new value and one at the previous value.

    A rise counts +1 at its upper end and -1 at its lower end, so the sum above a threshold is the
    number of rises across it. Falls are symmetric. A sensor's first value emits only the new-value point.
    """
    value = F.col("value")
    previous = F.col("previous_value")
    reading_id = F.col("id")
    rises = (value > previous).cast("int")
    falls = (value < previous).cast("int")
    is_new_value = F.col("sign") == 1
    endpoints = transitions.filter(~value.eqNullSafe(previous)).withColumn(
        "sign", F.explode(F.lit([1, -1]))
    )
    return endpoints.filter(is_new_value | previous.isNotNull()).select(
        "sensor_id",
        F.when(is_new_value, value).otherwise(previous).alias("value"),
        (rises * F.col("sign")).alias("rises"),
        (falls * F.col("sign")).alias("falls"),
        F.when(is_new_value, rises + falls).alias("arrivals"),
        F.when(previous.isNull(), reading_id).alias("first_id"),
        F.when(is_new_value, reading_id).alias("last_id"),
        F.when(~is_new_value, reading_id).alias("next_id"),
    )
