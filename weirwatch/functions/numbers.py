"""Parse, round and format measurements, which are transmitted and stored as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "nan", "inf", "1.5d", hexadecimal and tabs; this pattern catches all of them.
_NON_NUMERIC_CHAR_PATTERN = "[^0-9.eE +-]"

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def to_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return F.when(
        (number > -math.inf)
        & (number < math.inf)
        & ~text.rlike(_NON_NUMERIC_CHAR_PATTERN),
        number,
    )


def round_to_tenth(value: Column) -> Column:
    """Round the exact binary value to one decimal place, ties to even: 0.15 gives 0.1, 0.45 gives 0.5.

    Spark's ``round`` and ``bround`` use the decimal string representation, which produces false ties.
    Multiplying by ten can also produce a false tie, but since 10x = 8x + 2x with both terms exact,
    the product's rounding error can be recovered, and its sign determines the rounding direction.
    """
    scaled = value * 10
    error = value * 2 - (scaled - value * 8)
    is_false_tie = (F.abs(scaled - F.rint(scaled)) == 0.5) & (error != 0)
    return (
        F.when(F.abs(scaled) >= 2.0**53, value)
        .when(is_false_tie, (scaled + F.signum(error) / 2) / 10)
        .otherwise(F.rint(scaled) / 10)
    )


def printed(value: Column) -> Column:
    """Return the shortest fixed-point string with at least one decimal place: ``23.0``, never ``2.3E1``."""
    text = value.cast("string")
    fixed_point = F.call_function("format_number", value, F.lit(_PLAIN_DECIMAL_FORMAT))
    return F.when(text.contains("E"), fixed_point).otherwise(text)
