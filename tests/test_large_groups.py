"""Test that skew-handling operators match their standard equivalents and split large groups."""

import random
import re
import statistics
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    frame,
    override_group_limit,
    make_readings_df,
    collect_sorted_rows,
    session_settings,
)
from weirwatch.operators import alert_history, skew
from weirwatch.operators.components import find_connected_components
from weirwatch.operators.joins import (
    SALT_BUCKET_COLUMN,
    fan_out,
    lookup_join,
    salted_join,
)
from weirwatch.operators.medians import compute_medians, summarize_histogram
from weirwatch.operators.ordered import (
    FOLLOWING_ROWS,
    PRECEDING_ROWS,
    SLICE_COLUMN,
    WHOLE_GROUP,
    Slices,
    max_of,
    min_of,
    sum_of,
)
from weirwatch.session import save_frame
from weirwatch.tables import ALERT_RULES, SUBSCRIBERS

_RNG = random.Random(2)
ROWS = [
    (
        _RNG.choice(["hot", "hot", None, f"k{n % 40}"]),
        n,
        _RNG.choice([None, 1, 1, 1, 2, 9]),
    )
    for n in range(400)
]


@pytest.fixture
def rows(spark):
    return frame(spark, "key STRING, at BIGINT, value BIGINT", ROWS)


@pytest.fixture(params=[1, 7, 60, 10_000], ids=lambda limit: f"limit {limit}")
def slices(request, spark, rows):
    with override_group_limit(spark, request.param):
        return Slices.plan(rows, ["key"], ["at"])


def test_sliced_aggregates_match_standard_window(rows, slices):
    filtered_df = rows.filter("at % 50 < 30")
    spans = {"before": PRECEDING_ROWS, "after": FOLLOWING_ROWS, "whole": WHOLE_GROUP}
    totals = {
        f"{agg_fn.__name__}_{name}": agg_fn(F.col("value"), span)
        for agg_fn in (sum_of, min_of, max_of)
        for name, span in spans.items()
    }
    window = Window.partitionBy("key").orderBy("at")
    window_columns = {
        name: total.aggregate("value").over(window.rowsBetween(*total.span))
        for name, total in totals.items()
    }
    assert collect_sorted_rows(
        slices.with_totals(filtered_df, **totals)
    ) == collect_sorted_rows(filtered_df.withColumns(window_columns))


def test_lookback_spans_short_and_empty_slices(rows, slices):
    def build_lag_columns(window):
        return {"one": F.lag("at").over(window), "nine": F.lag("at", 9).over(window)}

    filtered_df = rows.filter("at % 50 < 30")
    expected_df = filtered_df.withColumns(
        build_lag_columns(Window.partitionBy("key").orderBy("at"))
    )
    assert collect_sorted_rows(
        slices.with_lookback(filtered_df, 9, build_lag_columns)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("backwards", [False, True])
def test_runs_continue_across_slices(rows, slices, backwards):
    expected = []
    for key in {row[0] for row in ROWS}:
        series = [row for row in ROWS if row[0] == key][:: -1 if backwards else 1]
        for run_id, (_, run_rows) in enumerate(
            groupby(series, key=lambda row: row[2]), start=1
        ):
            expected += [(*row, run_id) for row in run_rows]
    assert_same_rows(
        slices.with_runs(rows, "value", backwards=backwards).drop("follows").collect(),
        expected,
    )


def test_hot_key_with_single_timestamp_is_split_evenly(spark):
    skewed_df = spark.range(300_000).select(
        "id",
        F.when(F.col("id") % 3 > 0, F.col("id") % 999).alias("key"),
        F.lit(5).alias("at"),
    )
    with override_group_limit(spark, 5000):
        slices = Slices.plan(skewed_df, ["key"], ["at", "id"])
    assert (
        slices.assign(skewed_df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )


def test_group_with_a_third_of_rows_is_split_even_below_limit(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 10)
    )
    sizes = (
        Slices.plan(skewed_df, ["key"], ["id"])
        .assign(skewed_df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(size for *_, size in sizes) == 4000
    assert {key for key, slice_id, _ in sizes if slice_id} == {None}


def test_slice_size_grows_when_split_point_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(skew, "cut_limit", lambda _: 10)
    numbers_df = spark.range(100_000)
    with override_group_limit(spark, 100):
        slices = Slices.plan(numbers_df, [], ["id"])
    sizes = [
        size
        for _, size in slices.assign(numbers_df).groupBy(SLICE_COLUMN).count().collect()
    ]
    assert len(sizes) <= 11 and max(sizes) < 20_000
    assert (
        slices.with_row_number(numbers_df, "place").filter("place != id + 1").isEmpty()
    )


def test_split_point_limit_scales_with_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50000"}):
        assert skew.cut_limit(spark) == 200_000


def test_query_plans_and_runs_near_split_point_limit(spark, tmp_path):
    spark.range(90_001).selectExpr(
        "id", "'hot' AS key", "DOUBLE(id) AS value"
    ).write.parquet(str(tmp_path / "flood"))
    skewed_df = spark.read.parquet(str(tmp_path / "flood"))
    with override_group_limit(spark, 4):
        assert len(skew.find_split_points(skewed_df, ["key"])) > 0.95 * skew.cut_limit(
            spark
        )
        assert collect_sorted_rows(compute_medians(skewed_df, ["key"])) == [
            ("hot", 45_000.0)
        ]


@pytest.mark.parametrize("limit", [2, 10_000])
def test_medians_are_exact(spark, limit):
    rng = random.Random(4)
    values_by_key = defaultdict(list)
    for _ in range(600):
        values_by_key[rng.choice([None, 0, 0, rng.randrange(60)])].append(
            float(rng.randrange(-9, 30))
        )
    pairs = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ] + [(99, None)]
    df = frame(
        spark,
        "id INT, key INT, value DOUBLE",
        [(row_id, *pair) for row_id, pair in enumerate(pairs)],
    )
    histogram_df = (
        df.dropna(subset="value")
        .groupBy("key", "value")
        .agg(F.count("*").alias("weight"))
    )
    expected = {key: statistics.median(values) for key, values in values_by_key.items()}
    with override_group_limit(spark, limit):
        assert dict(compute_medians(df, ["key"]).collect()) == expected
        assert dict(summarize_histogram(histogram_df, ["key"]).collect()) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_when_too_large_to_broadcast(
    spark, rows, tiny_groups, how
):
    facts_df = rows.withColumnRenamed("at", "id")
    lookup_df = frame(
        spark,
        "key STRING, name STRING",
        [(key, f"name of {key}") for key in ["hot", None, "gone", "k1", "k2", "k3"]],
    )
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, "key", how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_salts_only_hot_keys(spark, rows):
    right_df = frame(
        spark,
        "key STRING, tick INT",
        [(key, tick) for key in ("hot", "k1", "gone", None) for tick in (1, 2)],
    )
    joined_df = salted_join(rows, right_df, "key")
    assert collect_sorted_rows(joined_df, "key", "at", "tick") == collect_sorted_rows(
        rows.join(right_df, "key"), "key", "at", "tick"
    )
    bucket_counts = dict(
        joined_df.groupBy("key").agg(F.count_distinct(SALT_BUCKET_COLUMN)).collect()
    )
    assert bucket_counts["k1"] == 1 and bucket_counts["hot"] > 2


@pytest.mark.parametrize("targets", [0, 3, 40])
def test_fan_out_pairs_each_row_with_each_target_once(spark, tiny_groups, targets):
    result_df = fan_out(spark.range(4), spark.range(targets).toDF("target"))
    assert collect_sorted_rows(result_df) == [
        (row, target) for row in range(4) for target in range(targets)
    ]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = [(member, member + step) for member in range(30_000) for step in (0, 1)]
    star = [(member, -1) for member in range(40_000, 45_000)]
    edges_df = frame(
        spark, "member INT, shared INT", [*chain, *star, (50_000, -2), (50_000, -3)]
    )
    components = defaultdict(list)
    with override_group_limit(spark, 3000):
        assignments = collect_sorted_rows(
            find_connected_components(edges_df, "member", ["shared"]),
            "member",
            "component",
        )
    for member, component in assignments:
        components[component].append(member)
    assert sorted(components.values()) == [
        list(range(30_000)),
        list(range(40_000, 45_000)),
        [50_000],
    ]


def test_iterative_joins_stay_cheap_to_plan(spark):
    state_df = spark.range(3)
    for _ in range(20):
        state_df = save_frame(state_df.join(state_df, "id").join(state_df, "id"))
    assert collect_sorted_rows(state_df) == [(0,), (1,), (2,)]


def test_many_thresholds_on_one_sensor_avoid_join_explosion(spark):
    size = 3000
    status_store = spark._jsparkSession.sharedState().statusStore()
    # The value increases by one threshold per tick and spikes one higher just before each check.
    readings_df = make_readings_df(
        spark,
        [("s", 600 * n - offset, n + offset) for n in range(size) for offset in (1, 0)],
    )
    rules_df = frame(
        spark, ALERT_RULES, [(n, "s", None, "MAIOR_QUE", str(n)) for n in range(size)]
    )
    locations_df = frame(spark, "sensor_id STRING, environment_id BIGINT", [])
    subscribers_df = frame(spark, SUBSCRIBERS, [])
    spark.range(1).collect()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    first_execution_id = status_store.executionsList().last().executionId() + 1

    episodes = collect_sorted_rows(
        alert_history.find_alert_episodes(readings_df, rules_df),
        "rule_id",
        "ticks",
        "min_value",
        "max_value",
    )
    assert episodes == [(n, size - 1 - n, n + 1, size - 1) for n in range(size - 1)]
    missed = collect_sorted_rows(
        alert_history.find_missed_breaches(readings_df, rules_df),
        "rule_id",
        "breached_ticks",
        "missed_ticks",
    )
    assert missed == [(n, size - n, 1) for n in range(size)]
    load_df = alert_history.compute_daily_alert_load(
        readings_df, rules_df, locations_df, subscribers_df
    ).agg(F.sum("firings"), F.sum("first_firings"))
    assert collect_sorted_rows(load_df) == [(size * (size - 1) // 2, size - 1)]

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    for execution_id in range(
        first_execution_id, status_store.executionsList().last().executionId() + 1
    ):
        metrics = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        row_counts = [
            int(count.replace(",", ""))
            for count in re.findall(r"number of output rows: ([\d,]+)", metrics)
        ]
        assert max(row_counts, default=0) < 50 * size
