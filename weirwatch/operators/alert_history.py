"""Replay scheduled alert checks over stored readings, using the current rules and registry.

Readings are first reduced to one row per sensor and tick. A sensor then has at most as many rows as
there are ticks, regardless of its volume, so windows partitioned by sensor or rule are bounded. Each
reading is represented as the span of ticks during which it was the latest. Only jobs that return
individual ticks explode those spans or join them to rules.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.times import (
    DAY,
    clock_time,
    from_seconds,
    floor_period,
    add_seconds,
    period_to_timestamp,
    ceil_period,
)
from weirwatch.operators.alerts import (
    get_active_subscribers,
    evaluate_rules,
    get_readings_by_label,
)
from weirwatch.operators.joins import skewed_lookup_join, lookup_join, salted_join
from weirwatch.operators.ladders import (
    BLOCK_KEYS,
    INDEX_KEYS,
    RANK_KEYS,
    ThresholdIndex,
    first_newly_met_rank,
    with_covering_blocks,
    with_enclosing_blocks,
)
from weirwatch.operators.ordered import last_per_group
from weirwatch.operators.readings import (
    ARRIVAL_ORDER,
    to_rule_inputs,
    filter_not_null,
    filter_readings_by_type,
)
from weirwatch.operators.rules import get_usable_rules
from weirwatch.session import materialize
from weirwatch.vocabulary import (
    EQUAL,
    INACTIVITY_THRESHOLD_SECONDS,
    TICK_INTERVAL_SECONDS,
    WEATHER_TYPE_IDS,
)

# A (start, end) time range, inclusive at both ends.
Period = tuple[datetime, datetime]


def _final_tick(readings: DataFrame, every: int) -> Column:
    return readings.agg(ceil_period(F.max("created_at"), every)).scalar()


def _build_validity_spans(
    readings: DataFrame, key: str, final_tick: Column, every: int
) -> DataFrame:
    """Return readings with the tick range, ``first`` to ``last``, in which each was the latest for its ``key``."""
    bucketed = filter_not_null(readings, key, "created_at").withColumn(
        "first", ceil_period(F.col("created_at"), every)
    )
    latest_per_tick = to_rule_inputs(
        last_per_group(bucketed, [key, "first"], ARRIVAL_ORDER)
    )
    next_start = F.lead("first").over(Window.partitionBy(key).orderBy("first"))
    return latest_per_tick.withColumn("last", next_start - 1).withColumn(
        "last", F.coalesce("last", final_tick)
    )


def _filter_monitored_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep readings that have an ingest time and belong to a sensor with at least one rule."""
    valid_readings = filter_not_null(readings, "sensor_id", "created_at").drop(
        "gathered_at"
    )
    return lookup_join(
        valid_readings, rules.select("sensor_id").distinct(), "sensor_id", "left_semi"
    )


def _build_sensor_spans(readings: DataFrame, rules: DataFrame, every: int) -> DataFrame:
    return _build_validity_spans(
        _filter_monitored_readings(readings, rules),
        "sensor_id",
        _final_tick(readings, every),
        every,
    )


def _build_fired_spans(readings: DataFrame, rules: DataFrame, every: int) -> DataFrame:
    return evaluate_rules(
        salted_join(
            get_usable_rules(rules),
            _build_sensor_spans(readings, rules, every),
            "sensor_id",
        )
    )


def split_spans_by_day(spans: DataFrame, every: int) -> DataFrame:
    """Return one row per span and ``day`` number, with ``first`` and ``last`` clipped to that day's ticks."""
    days = F.sequence(
        F.floor(F.col("first") * every / DAY), F.floor(F.col("last") * every / DAY)
    )
    day_start, next_day_start = (
        F.ceil((F.col("day") + offset) * DAY / every) for offset in (0, 1)
    )
    clipped_bounds = {
        "first": F.greatest("first", day_start),
        "last": F.least("last", next_day_start - 1),
    }
    return spans.withColumn("day", F.explode(days)).withColumns(clipped_bounds)


def day_number_to_date() -> Column:
    """Convert the ``day`` number from :func:`split_spans_by_day` to a date."""
    return from_seconds(F.col("day") * DAY).cast("date")


def _explode_ticks(spans: DataFrame, every: int, period: Period | None) -> DataFrame:
    if period:
        start, end = map(clock_time, period)
        clipped_bounds = {
            "first": F.greatest("first", ceil_period(start, every)),
            "last": F.least("last", floor_period(end, every)),
        }
        spans = spans.withColumns(clipped_bounds).filter(
            F.col("first") <= F.col("last")
        )
    return split_spans_by_day(spans, every).withColumn(
        "tick", F.explode(F.sequence("first", "last"))
    )


def build_history_by_sensor(
    readings: DataFrame,
    rules: DataFrame,
    every: int = TICK_INTERVAL_SECONDS,
    period: Period | None = None,
) -> DataFrame:
    """Return one row per tick and rule that fired on its sensor's latest reading, optionally within ``period``."""
    firings = _explode_ticks(_build_fired_spans(readings, rules, every), every, period)
    return firings.select(
        period_to_timestamp("tick", every).alias("tick"),
        "rule_id",
        "reading_id",
        "value",
    )


def build_history_by_label(
    readings: DataFrame,
    rules: DataFrame,
    sensors: DataFrame,
    labels: DataFrame,
    every: int = TICK_INTERVAL_SECONDS,
    period: Period | None = None,
) -> DataFrame:
    """Return one row per tick and rule that fired when matched by label, optionally within ``period``."""
    weather_readings = filter_readings_by_type(readings, sensors, WEATHER_TYPE_IDS)
    projected = weather_readings.select(
        "type_id", "created_at", "id", "data", "sensor_name"
    )
    spans = _build_validity_spans(
        projected, "type_id", _final_tick(readings, every), every
    )
    labeled_rules = skewed_lookup_join(
        get_usable_rules(rules), labels, "sensor_id", salt="rule_id"
    )
    readings_by_label = get_readings_by_label(
        _explode_ticks(spans, every, period), ["tick"]
    )
    firings = evaluate_rules(salted_join(labeled_rules, readings_by_label, "label"))
    return firings.select(
        period_to_timestamp("tick", every).alias("tick"),
        "rule_id",
        "type_id",
        "reading_id",
        "value",
    )


def _rank_spans(
    readings: DataFrame, rules: DataFrame, threshold_index: ThresholdIndex, every: int
) -> DataFrame:
    """Return spans that meet a rule, with the previous tick's rank and weight and the next tick's rank (default 0)."""
    spans = threshold_index.place(_build_sensor_spans(readings, rules, every))
    time_window = Window.partitionBy(*INDEX_KEYS).orderBy("first")
    is_previous_adjacent = F.lag("last").over(time_window) + 1 == F.col("first")
    is_next_adjacent = F.lead("first").over(time_window) - 1 == F.col("last")
    neighbor_columns = {
        "rank_before": F.when(is_previous_adjacent, F.lag("rank").over(time_window)),
        "weight_before": F.when(
            is_previous_adjacent, F.lag("weight").over(time_window)
        ),
        "rank_after": F.when(is_next_adjacent, F.lead("rank").over(time_window)),
    }
    return spans.withColumns(neighbor_columns).fillna(0, list(neighbor_columns))


def find_firing_runs(
    readings: DataFrame, rules: DataFrame, every: int = TICK_INTERVAL_SECONDS
) -> DataFrame:
    """Return each rule's runs of consecutive firings, with ``first`` and ``last`` tick numbers and min/max values.

    Adjacent spans of equal rank are merged into numbered steps. A step opens and closes runs only for the
    thresholds it crosses, and each run's min/max values come from a few pre-aggregated blocks of steps.
    """
    threshold_index = ThresholdIndex(rules)
    rank = F.col("rank")
    step = F.col("step")
    agg_funcs = {"first": F.min, "last": F.max, "min_value": F.min, "max_value": F.max}
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    steps = materialize(
        _rank_spans(readings, rules, threshold_index, every)
        .withColumn(
            "step",
            F.count_if(rank != F.col("rank_before")).over(
                Window.partitionBy(*INDEX_KEYS).orderBy("first")
            ),
        )
        .withColumns({"min_value": F.col("value"), "max_value": F.col("value")})
        .groupBy(*RANK_KEYS, "step")
        .agg(
            *aggregates,
            F.array(
                F.min_by("rank_before", "first"), F.max_by("rank_after", "first")
            ).alias("neighbours")
        )
    )
    min_crossed_rank = first_newly_met_rank(F.col("neighbour"))
    runs = (
        steps.select(
            *RANK_KEYS, "step", F.posexplode("neighbours").alias("closes", "neighbour")
        )
        .filter(min_crossed_rank <= rank)
        .withColumn("rank", F.explode(F.sequence(min_crossed_rank, rank)))
        .withColumn(
            "last_step",
            F.lead("step").over(
                Window.partitionBy(*RANK_KEYS).orderBy("step", "closes")
            ),
        )
        .filter(F.col("closes") == 0)
    )
    blocks = (
        with_enclosing_blocks(steps, step)
        .groupBy(*INDEX_KEYS, *BLOCK_KEYS)
        .agg(*aggregates)
    )
    rank_key = F.struct(*RANK_KEYS).alias("rung")
    threshold_runs = with_covering_blocks(runs, step, F.col("last_step")).join(
        blocks, [*INDEX_KEYS, *BLOCK_KEYS]
    )
    threshold_runs = (
        threshold_runs.groupBy(*RANK_KEYS, "step")
        .agg(*aggregates)
        .select(rank_key, *agg_funcs)
    )
    rule_runs = salted_join(
        threshold_index.ranked_rules().select("rule_id", rank_key),
        threshold_runs,
        "rung",
    )
    return rule_runs.select("rule_id", "rung.sensor_id", *agg_funcs)


def find_alert_episodes(
    readings: DataFrame, rules: DataFrame, every: int = TICK_INTERVAL_SECONDS
) -> DataFrame:
    """Return :func:`find_firing_runs` with timestamps, tick counts and whether each is ongoing at the final tick."""
    return find_firing_runs(readings, rules, every).select(
        "rule_id",
        period_to_timestamp("first", every).alias("first_tick"),
        period_to_timestamp("last", every).alias("last_tick"),
        "sensor_id",
        (F.col("last") - F.col("first") + 1).alias("ticks"),
        "min_value",
        "max_value",
        (F.col("last") == _final_tick(readings, every)).alias("ongoing"),
    )


def compute_daily_alert_load(
    readings: DataFrame,
    rules: DataFrame,
    sensor_locations: DataFrame,
    subscribers: DataFrame,
) -> DataFrame:
    """Count firings and notifications per day and environment, using the number of rules each span meets."""
    weight = F.col("weight")
    is_equality = F.col("condition") == EQUAL
    is_new_equality_match = is_equality & (F.col("rank") != F.col("rank_before"))
    newly_met_count = F.when(is_new_equality_match, weight).otherwise(
        F.greatest(weight - F.col("weight_before"), F.lit(0))
    )
    first_stale_tick = ceil_period(
        add_seconds(F.col("created_at"), INACTIVITY_THRESHOLD_SECONDS + 1),
        TICK_INTERVAL_SECONDS,
    )
    counts = {
        "firings": F.sum(weight * (F.col("last") + 1 - F.col("first"))),
        "fired_rules": F.max(weight),
        "first_firings": F.sum(
            F.when(F.col("first") == F.col("opened"), newly_met_count).otherwise(0)
        ),
        "stale_firings": F.sum(
            weight
            * F.greatest(
                F.col("last") + 1 - F.greatest("first", first_stale_tick), F.lit(0)
            )
        ),
    }
    spans = _rank_spans(
        readings, rules, ThresholdIndex(rules), TICK_INTERVAL_SECONDS
    ).withColumn("opened", F.col("first"))
    totals = (
        split_spans_by_day(spans, TICK_INTERVAL_SECONDS)
        .groupBy(*INDEX_KEYS, F.when(is_equality, F.col("rank")), "day")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(sensor_locations, "sensor_id", "left")
        .groupBy(day_number_to_date().alias("day"), "environment_id")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    subscriber_count = get_active_subscribers(subscribers).agg(F.count("*")).scalar()
    return totals.withColumn("notifications", F.col("firings") * subscriber_count)


def find_missed_breaches(
    readings: DataFrame, rules: DataFrame, every: int = TICK_INTERVAL_SECONDS
) -> DataFrame:
    """Find rules breached by a reading between two checks, but not by the reading that was checked.

    A tick's min and max determine which below/above thresholds were breached. Equality matches can fall
    between them, so values equal to a threshold are evaluated too. Each tick therefore yields a range of
    breached ranks and a range of missed ranks, and each rule aggregates the ranges that contain its rank.
    """
    threshold_index = ThresholdIndex(rules)
    rank = F.col("rank")
    value = F.col("value")
    bucketed = to_rule_inputs(_filter_monitored_readings(readings, rules)).withColumn(
        "tick", ceil_period(F.col("created_at"), every)
    )
    equality_key = F.struct("sensor_id", "value").alias("spot")
    equality_thresholds = threshold_index.tests.filter(
        F.col("condition") == EQUAL
    ).withColumn("value", F.col("threshold"))
    reading = F.struct("created_at", "reading_id", "value")
    candidates = (
        lookup_join(
            bucketed.select("*", equality_key),
            equality_thresholds.select(equality_key, "threshold"),
            "spot",
            "left",
            salt="reading_id",
        )
        .groupBy("sensor_id", "tick", "threshold")
        .agg(
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.max(reading).alias("newest"),
        )
        .withColumn(
            "checked",
            F.max("newest").over(Window.partitionBy("sensor_id", "tick"))["value"],
        )
        .withColumn(
            "value",
            F.explode(F.array_distinct(F.array("least", "greatest", "checked"))),
        )
    )
    tick_ranks = (
        threshold_index.place(
            candidates.select("sensor_id", "tick", "value", "checked")
        )
        .groupBy(*INDEX_KEYS, "tick", F.when(F.col("condition") == EQUAL, rank))
        .agg(
            F.max(rank).alias("rank"),
            F.max(F.when(value == F.col("checked"), rank).otherwise(0)).alias(
                "checked"
            ),
        )
        .withColumn("is_missed", F.explode(F.lit([False, True])))
    )
    first_missed_rank = first_newly_met_rank(F.col("checked"))
    is_missed = F.col("is_missed")
    start_rank = F.when(is_missed, first_missed_rank).otherwise(
        first_newly_met_rank(F.lit(0))
    )
    missed_at = F.when(is_missed, period_to_timestamp("tick", every))
    metrics = {
        "breached_ticks": (F.sum, F.lit(1)),
        "missed_ticks": (F.sum, is_missed.cast("int")),
        "first_missed": (F.min, missed_at),
        "last_missed": (F.max, missed_at),
    }
    blocks = (
        with_covering_blocks(
            tick_ranks,
            start_rank,
            F.when(is_missed, rank).otherwise(first_missed_rank - 1),
        )
        .groupBy(*INDEX_KEYS, *BLOCK_KEYS)
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in metrics.items()
            )
        )
    )
    block_key = F.struct(*INDEX_KEYS, *BLOCK_KEYS).alias("key")
    rule_blocks = materialize(
        with_enclosing_blocks(threshold_index.ranked_rules(), rank).select(
            "rule_id", "sensor_id", block_key
        )
    )
    return (
        skewed_lookup_join(
            rule_blocks, blocks.select(block_key, *metrics), "key", salt="rule_id"
        )
        .groupBy("rule_id", "sensor_id")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in metrics.items()))
        .filter(F.col("missed_ticks") > 0)
    )
