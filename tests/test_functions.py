"""Tests for the numeric, timestamp and chat message column functions."""

import math
import random
from datetime import datetime

from pyspark.sql import functions as F

from tests.support import frame
from weirwatch.functions.numbers import printed, round_to_tenth, to_number
from weirwatch.functions.times import (
    HOUR,
    device_time,
    from_seconds,
    floor_period,
    ceil_period,
    to_epoch_seconds,
)
from weirwatch.functions.wording import format_conditions


def apply_column_function(spark, function, data_type: str, inputs) -> list:
    return [
        row[0]
        for row in frame(spark, f"x {data_type}", [(x,) for x in inputs])
        .select(function(F.col("x")))
        .collect()
    ]


def test_to_number_parses_only_finite_decimal_strings(spark):
    valid_cases = {
        "23": 23.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E-2": 0.01,
        "007": 7.0,
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "e5",
        "nan",
        "Infinity",
        "1e999",
        "23,5",
        "1.5d",
        "1f",
        "0x1p3",
        "1_0",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    assert apply_column_function(
        spark, to_number, "STRING", [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_rounding_uses_exact_binary_value(spark):
    rng = random.Random(5)
    hundredths = [number / 100 for number in range(-20_000, 20_000)]
    near_ties = [
        math.nextafter(value, direction)
        for value in hundredths[5::10]
        for direction in (-math.inf, math.inf)
    ]
    mixed_magnitudes = [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-3, 19) for _ in range(20_000)
    ]
    values = [*hundredths, *near_ties, *mixed_magnitudes, 1.7e308, -1.7e308, 5e-324]
    assert apply_column_function(spark, round_to_tenth, "DOUBLE", values) == [
        round(value, 1) for value in values
    ]


def test_formats_numbers_without_scientific_notation(spark):
    cases = {
        23.0: "23.0",
        -0.5: "-0.5",
        12345678.9: "12345678.9",
        1e7: "10000000.0",
        1.5e-5: "0.000015",
        None: None,
    }
    assert apply_column_function(spark, printed, "DOUBLE", cases) == list(
        cases.values()
    )


def test_device_time_drops_fractional_seconds_and_time_zone(spark):
    valid_inputs = [
        "2024-1-5T8:3:0",
        "2024-01-05T08:03:00Z",
        "2024-1-5T8:3:0.9-03:00",
        "2024-1-5T8:3:0+09",
        "2024-1-5T8:3:0.\n",
    ]
    invalid_inputs = [
        *(
            "2024-1-5 8:3:0",
            "2024-1-5T8:3",
            "24-1-5T8:3:0",
            "2024-1-5T8:3:000",
            "2024-1-5T8:3:0\n",
            " 2024-1-5T8:3:0",
        ),
        *(
            "2024-13-5T8:3:0",
            "2023-2-29T8:3:0",
            "2024-1-5T24:0:0",
            "2024-1-5T8:3:60",
            "0000-1-5T8:3:0",
            "",
            None,
        ),
    ]
    expected = [datetime(2024, 1, 5, 8, 3)] * len(valid_inputs) + [None] * len(
        invalid_inputs
    )
    assert (
        apply_column_function(
            spark, device_time, "STRING", valid_inputs + invalid_inputs
        )
        == expected
    )


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 1)
    pre_epoch_time = datetime(1969, 12, 31, 23, 50)

    def with_period_bounds(timestamp):
        return F.array(
            *map(
                from_seconds,
                (
                    floor_period(timestamp, HOUR) * HOUR,
                    to_epoch_seconds(timestamp),
                    ceil_period(timestamp, 600) * 600,
                ),
            )
        )

    assert apply_column_function(
        spark, with_period_bounds, "TIMESTAMP_NTZ", [dst_gap_time, pre_epoch_time]
    ) == [
        [datetime(2024, 3, 10, 2), dst_gap_time, datetime(2024, 3, 10, 2, 40)],
        [datetime(1969, 12, 31, 23), pre_epoch_time, pre_epoch_time],
    ]


def test_format_conditions_renders_missing_values_as_null(spark):
    def format_message(timestamp):
        return format_conditions(
            timestamp, F.lit(23.0), F.lit(None).cast("double"), F.lit(7.5)
        )

    assert apply_column_function(
        spark, format_message, "TIMESTAMP_NTZ", [datetime(2024, 3, 10, 2, 5, 59), None]
    ) == [
        "10-03-2024 às 02:05\n\nTemperatura: 23.0°C\nUmidade: NULL%\nVento: 7.5 km/h",
        "NULL às NULL\n\nTemperatura: 23.0°C\nUmidade: NULL%\nVento: 7.5 km/h",
    ]
