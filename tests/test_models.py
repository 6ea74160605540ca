"""Test models and sketches using brute-force references, injected effects and held-out accuracy."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    frame,
    override_group_limit,
    make_readings_df,
    collect_sorted_rows,
)
from weirwatch.functions.times import HOUR
from weirwatch.models.calibration import estimate_sensor_offsets
from weirwatch.models.forecast import forecast_breaches, forecast_day
from weirwatch.models.level_profiles import cluster_profiles, build_daily_profiles
from weirwatch.models.sensor_typing import infer_types
from weirwatch.models.shifts import detect_level_segments
from weirwatch.models.thresholds import suggest_thresholds
from weirwatch.models.water_quality import score_hours, score_probes
from weirwatch.operators import sketches
from weirwatch.tables import ALERT_RULES, GATEWAY_LOGS, GATEWAYS, SENSOR_DATA, SENSORS

SENSOR_LOCATIONS_SCHEMA = (
    "sensor_id STRING, type_id BIGINT, environment_id BIGINT, gateway_id STRING"
)
INVALID_READINGS = [(None, 0, 5), ("a", 0, None), ("a", 0, "nan"), ("a", 0, "2,5")]


def add_value_offset(readings_df, condition, offset: float):
    value = F.round(F.col("data").try_cast("double") + offset, 1).cast("string")
    return readings_df.withColumn(
        "data", F.when(condition, value).otherwise(F.col("data"))
    )


def daily(hour: float) -> float:
    return math.sin(2 * math.pi * hour / 24)


def expected_clipped_stats(sensor_id: str, values: np.ndarray) -> tuple:
    count, passes = len(values), 0
    while (
        is_outlier := np.abs(values - values.mean()) > 3 * values.std() + 1e-6
    ).any():
        values, passes = values[~is_outlier], passes + 1
    return (
        sensor_id,
        count,
        len(values),
        passes,
        values.min(),
        values.mean(),
        values.max(),
    )


def test_extreme_outlier_in_large_sample_is_clipped(spark):
    baseline = np.random.default_rng(0).normal(20, 3, 110_000)
    samples = {
        str(outlier): np.append(baseline, outlier) for outlier in (1e15, 3.4e38, -1e150)
    }
    readings_df = make_readings_df(
        spark,
        [(sensor, 0, value) for sensor, values in samples.items() for value in values],
    )
    assert_same_rows(
        suggest_thresholds(readings_df).collect(),
        [expected_clipped_stats(*entry) for entry in samples.items()],
    )


@pytest.mark.parametrize(
    "limit", [20, 10_000], ids=["in several passes", "in one pass"]
)
def test_thresholds_match_iterative_sigma_clipping(spark, limit):
    rng = np.random.default_rng(1)
    samples = {
        "a": np.round(rng.standard_cauchy(300), 1),
        "doubling": np.array([0.0] * 40 + [2.0**power for power in range(8)]),
        "large": 1e9 + np.round(rng.standard_t(2, 200), 1),
        "flat": np.full(30, 0.1),
        "few": np.arange(29.0),
    }

    readings_df = make_readings_df(
        spark,
        [(sensor, 0, value) for sensor, values in samples.items() for value in values]
        + INVALID_READINGS,
    )
    with override_group_limit(spark, limit):
        result = suggest_thresholds(readings_df, end_values=limit).collect()
    assert_same_rows(
        result,
        [
            expected_clipped_stats(*entry)
            for entry in samples.items()
            if entry[0] != "few"
        ],
    )


def test_offsets_match_least_squares_with_chained_overlaps(spark):
    rng = np.random.default_rng(2)
    coverage = {f"chain{n}": (1, range(3 * n, 3 * n + 4 + n % 3)) for n in range(7)}
    coverage |= {
        "a": (1, range(50, 70)),
        "b": (1, range(68, 71)),
        "lone": (1, [90]),
        "elsewhere": (2, range(9)),
    }
    observations = [
        (s, (site, h), round(rng.normal(20, 5), 1))
        for s, (site, hours) in coverage.items()
        for h in hours
    ]

    sensors = list(coverage)
    slots = sorted({slot for _, slot, _ in observations})
    sensor_design = np.array(
        [[sensor == other for other in sensors] for sensor, _, _ in observations], float
    )
    slot_design = np.array(
        [[slot == other for other in slots] for _, slot, _ in observations], float
    )
    residual_projection = np.eye(len(observations)) - slot_design @ np.linalg.pinv(
        slot_design
    )
    expected = (
        np.linalg.pinv(residual_projection @ sensor_design, 1e-9)
        @ residual_projection
        @ [value for *_, value in observations]
    )

    rows = [
        (sensor, hour * HOUR + delay, value + delta)
        for sensor, (_, hour), value in observations
        for delay, delta in ((0, -1), (9, 1))
    ]
    locations_df = frame(
        spark,
        SENSOR_LOCATIONS_SCHEMA,
        [
            *((sensor, 1, site) for sensor, (site, _) in coverage.items()),
            ("nowhere", 1, None),
        ],
    )
    result_df = estimate_sensor_offsets(
        make_readings_df(
            spark, [*rows, *INVALID_READINGS, ("a", 0, 60.1), ("nowhere", 0, 9)]
        ),
        locations_df,
    )
    assert dict(
        collect_sorted_rows(result_df, "sensor_id", "offset_degrees")
    ) == pytest.approx(dict(zip(sensors, expected)), abs=1e-3)
    assert dict(collect_sorted_rows(result_df, "sensor_id", "hours")) == {
        sensor: len(hours) for sensor, (_, hours) in coverage.items()
    }


def test_only_abrupt_sustained_level_shifts_start_new_segments(spark):
    rng = np.random.default_rng(3)
    effects = {f"steady{n}": lambda hour: 0 for n in range(8)} | {
        "moved": lambda hour: 6 * (hour >= 100),
        "twice": lambda hour: -5 * (hour >= 90) + 9 * (hour >= 200),
        "spiky": lambda hour: 400 * (hour == 120),
        "hot day": lambda hour: 6 * (120 <= hour < 140),
        "drifting": lambda hour: hour / 15,
    }
    rows = [
        (
            sensor,
            hour * HOUR,
            round(20 + 8 * daily(hour) + effect(hour) + rng.normal(0, 0.4), 1),
        )
        for sensor, effect in effects.items()
        for hour in range(288)
    ]
    sensors_df = frame(spark, SENSORS, [(sensor, "g", 1) for sensor in effects])
    segments = detect_level_segments(
        make_readings_df(spark, [*rows, *INVALID_READINGS, ("once", 0, 3)]), sensors_df
    ).collect()
    shifts = sorted(
        (row.sensor_id, row.first_hour, round(row.shift))
        for row in segments
        if row.segment > 1
    )
    assert shifts == [
        ("moved", at(100 * HOUR), 6),
        ("twice", at(90 * HOUR), -5),
        ("twice", at(200 * HOUR), 9),
    ]
    assert sum(row.hours for row in segments) == len(rows) + 1


def test_pure_daily_cycle_is_forecast_exactly(spark):
    rows = [("a", hour * HOUR, hour % 24) for hour in range(97) if hour != 80]
    rows += [("too new", hour * HOUR, 1) for hour in range(1, 97)]
    sensors_df = frame(spark, SENSORS, [("a", "g", 1), ("too new", "g", 1)])
    result_df = forecast_day(
        make_readings_df(spark, rows + INVALID_READINGS), sensors_df
    )
    expected = [
        ("a", at(hour * HOUR), None if hour == 80 else hour % 24, 11.5, hour % 24)
        for hour in range(72, 96)
    ]
    assert collect_sorted_rows(result_df) == expected


def test_forecasts_threshold_breaches_from_daily_cycle(spark):
    readings_df = make_readings_df(
        spark, [("a", hour * HOUR, hour % 24) for hour in range(97)] + INVALID_READINGS
    )
    rule_specs = [
        ("a", "MAIOR_QUE", "20"),
        ("a", "MAIOR_QUE", "23"),
        ("a", "MENOR_QUE", "x"),
        (None, "MENOR_QUE", "99"),
    ]
    rule_specs.append(("a", "MENOR_QUE", "1"))
    rules_df = frame(
        spark,
        ALERT_RULES,
        [
            (n, sensor, None, *condition)
            for n, (sensor, *condition) in enumerate(rule_specs)
        ],
    )
    breaches_df = forecast_breaches(
        readings_df, frame(spark, SENSORS, [("a", "g", 1)]), rules_df
    )
    assert collect_sorted_rows(breaches_df) == [
        (0, "a", at(117 * HOUR), 21.0, 3, False),
        (4, "a", at(120 * HOUR), 0.0, 1, True),
    ]


def test_type_inference_excludes_the_sensors_own_label(spark):
    levels = {"a": 7, "b": 2000, "unknown": 2010}
    readings_df = make_readings_df(
        spark,
        [(s, 0, level) for s, level in levels.items() for _ in range(20)]
        + INVALID_READINGS,
    )

    def predict_types(*type_ids):
        sensors_df = frame(
            spark,
            SENSORS,
            [(sensor, None, type_id) for sensor, type_id in zip(levels, type_ids)],
        )
        return dict(
            collect_sorted_rows(
                infer_types(readings_df, sensors_df), "sensor_id", "predicted_type"
            )
        )

    assert predict_types(4, 5, 9) == {"a": 5, "b": 4, "unknown": 5}
    assert predict_types(4, None, None) == {"a": None, "b": 4, "unknown": 4}


def test_tanks_are_clustered_by_profile_shape_regardless_of_scale(spark):
    rng = np.random.default_rng(4)
    shapes = [
        daily,
        lambda hour: -daily(hour),
        lambda hour: daily(2 * hour),
        lambda hour: daily(hour + 6),
    ]
    levels_by_tank = {
        f"tank{n:02d}": np.array(
            [
                (n + 1) * (500 + 100 * shapes[n % 4](hour) + rng.normal(0, 9))
                for hour in range(24)
            ]
        )
        for n in range(24)
    }
    rows = [
        (tank, hour * HOUR, level)
        for tank, levels in levels_by_tank.items()
        for hour, level in enumerate(levels)
    ]
    rows += [("flat", hour * HOUR, 5) for hour in range(24)] + [
        ("a", hour * HOUR, hour) for hour in range(1, 24)
    ]
    sensors_df = frame(
        spark, SENSORS, [(tank, "g", 5) for tank in [*levels_by_tank, "flat", "a"]]
    )
    result = cluster_profiles(
        build_daily_profiles(
            make_readings_df(spark, rows + INVALID_READINGS), sensors_df
        )
    ).collect()

    profiles = np.array(
        [(levels - levels.mean()) / levels.std() for levels in levels_by_tank.values()]
    )
    distances = [
        np.linalg.norm(profile - profiles[n % 4 :: 4].mean(axis=0))
        for n, profile in enumerate(profiles)
    ]
    assert_same_rows(
        result,
        [(tank, n % 4, 6, distances[n]) for n, tank in enumerate(levels_by_tank)],
    )


def test_daily_profiles_are_scale_invariant(spark):
    scales = {"tiny": 1e-300, "plain": 1.0, "huge": 1e300}
    readings_df = make_readings_df(
        spark,
        [
            (tank, h * HOUR, scale * (h % 2))
            for tank, scale in scales.items()
            for h in range(24)
        ],
    )
    profiles_df = build_daily_profiles(
        readings_df, frame(spark, SENSORS, [(tank, "g", 5) for tank in scales])
    )
    assert [row.profile for row in profiles_df.collect()] == [[-1.0, 1.0] * 12] * 3


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    profiles = [
        ("b", [1.0, -1.0] * 12),
        ("c", [-1.0, 1.0] * 12),
        ("a", [-1.0, 1.0] * 12),
    ]
    result_df = cluster_profiles(
        frame(spark, "sensor_id STRING, profile ARRAY<DOUBLE>", profiles)
    )
    assert collect_sorted_rows(result_df) == [
        ("a", 0, 2, 0.0),
        ("b", 1, 1, 0.0),
        ("c", 0, 2, 0.0),
    ]


def test_flags_multivariate_anomaly_when_individual_values_are_normal(spark):
    rng = np.random.default_rng(5)
    rows = []
    for hour in range(240):
        cycle = daily(hour)
        ph_sign = -1 if hour == 102 else 1
        values = {
            "a": 20 + 5 * cycle,
            "ph": 7 + ph_sign * cycle / 2,
            "salt": 350 + 9 * daily(hour / 3) + 900 * (hour == 50),
        }
        rows += [
            (sensor, hour * HOUR, value + rng.uniform(-0.1, 0.1))
            for sensor, value in values.items()
        ]
    locations_df = frame(
        spark,
        SENSOR_LOCATIONS_SCHEMA,
        [
            ("a", 1, 1, "g"),
            ("ph", 4, 1, "other"),
            ("salt", 3, 1, "g"),
            ("new", 4, 2, "h"),
        ],
    )
    scored_df = score_hours(
        score_probes(
            make_readings_df(spark, [*rows[:-1], *INVALID_READINGS, ("new", 0, 7)]),
            locations_df,
        )
    )
    assert scored_df.count() == 241 and collect_sorted_rows(
        scored_df.filter("score IS NULL"), "environment_id", "unusual"
    ) == [(2, False)]
    assert collect_sorted_rows(
        scored_df.filter("unusual"), "hour_start", "hidden", "suspect"
    ) == [
        (at(50 * HOUR), False, "conductivity"),
        (at(102 * HOUR), True, "ph"),
    ]


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark):
    rng = np.random.default_rng(6)
    rows = [
        ("a", day * 86_400, value)
        for day, size in enumerate((1, 2, 30_000))
        for value in rng.lognormal(size=size)
    ]
    readings_df = make_readings_df(spark, rows + INVALID_READINGS).repartition(7)
    result = sketches.estimate_value_quantiles(
        readings_df, frame(spark, SENSORS, [("a", "g", 1)])
    ).collect()
    assert len(result) == 4 * len(sketches.PERCENTS)
    for row in result:
        values = sorted(
            value for _, seconds, value in rows if row.day in (None, at(seconds).date())
        )
        assert row.readings == len(values) and bisect_left(
            values, row.estimate
        ) < bisect_right(values, row.estimate)
        assert (
            abs(bisect_right(values, row.estimate) - len(values) * row.percent / 100)
            <= 0.005 * len(values) + 1
        )


def test_hourly_sketches_roll_up_to_longer_periods(spark):
    rows = [
        (f"s{n}", hour * HOUR, 1)
        for hour, first_id in ((0, 0), (1, 10_000), (24, 25_000))
        for n in range(first_id, first_id + 20_000)
    ]
    readings_df = make_readings_df(
        spark, [*rows, *rows[:500], ("", 48 * HOUR, None), (None, 0, 1)]
    )
    result = collect_sorted_rows(
        sketches.active_sensors(sketches.hourly_activity(readings_df))
    )
    assert [row[0] for row in result] == ["all"] + ["day"] * 3 + ["hour"] * 4
    assert [row[2] for row in result] == [
        60_501,
        40_500,
        20_000,
        1,
        20_500,
        20_000,
        20_000,
        1,
    ]
    assert [row[3] for row in result] == pytest.approx(
        [45_001, 30_000, 20_000, 1, 20_000, 20_000, 20_000, 1], rel=0.03
    )

    duplicated_activity_df = sketches.hourly_activity(
        readings_df.union(readings_df).repartition(3).sortWithinPartitions("sensor_id")
    )
    assert [
        row[3]
        for row in collect_sorted_rows(sketches.active_sensors(duplicated_activity_df))
    ] == [row[3] for row in result]
