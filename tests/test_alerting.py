"""Tests for alert evaluation, message formatting and the alert outbox."""

import pytest

from tests.support import at, frame, make_readings_df, collect_sorted_rows
from weirwatch.operators.alert_history import build_history_by_sensor
from weirwatch.tables import (
    ALERT_RULES,
    SENSOR_DATA,
    SENSOR_LABELS,
    SENSOR_TYPES,
    SENSORS,
    SUBSCRIBERS,
)


def test_replay_uses_last_reading_before_period_start(spark):
    readings_df = make_readings_df(
        spark, [("t", 1, 30), ("t", 200, 10), ("t", 300, 40), ("other", 900, 0)]
    )
    rules_df = frame(spark, ALERT_RULES, [(1, "t", None, "MAIOR_QUE", "20")])
    alerts_df = build_history_by_sensor(
        readings_df, rules_df, every=60, period=(at(61), at(360))
    )
    assert collect_sorted_rows(alerts_df, "tick", "value") == [
        (at(120), 30),
        (at(180), 30),
        (at(300), 40),
        (at(360), 40),
    ]
