"""Range partitioning with precomputed bounds.

Spark's built-in range partitioning resamples in every job. With fixed bounds, a cheap pass over a few
columns can compute per-range totals, and the wide rows are then shuffled once into the same ranges.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.session import shuffle_partitions

_SAMPLES_PER_RANGE = 64
# Caps the range count, and so the sample size, unless the session is configured with more shuffle partitions.
_MAX_EXTRA_RANGES = 1 << 15


def compute_range_bounds(
    df: DataFrame, key_col: str, weight: str | None = None, capacity: float = math.inf
) -> list[int]:
    """Return ascending upper bounds that split an integer column into ranges of similar row count or total ``weight``.

    The last bound is the maximum key. There is up to one range per shuffle partition, or more if the
    ranges would otherwise exceed ``capacity``. Weights must be positive.
    """
    weighted_df = df.select(key_col, weight or F.lit(1)).toDF("key", "weight").dropna()
    row_count, total_weight, max_key = weighted_df.agg(
        F.count("*"), F.sum("weight"), F.max("key")
    ).first()
    if not row_count:
        return []
    default_num_ranges = min(
        shuffle_partitions(df.sparkSession), 1 + row_count // _SAMPLES_PER_RANGE
    )
    num_ranges = max(
        default_num_ranges, min(math.ceil(total_weight / capacity), _MAX_EXTRA_RANGES)
    )
    # Sampling is proportional to weight, so each sampled row represents unit_weight, or its own weight if larger.
    unit_weight = total_weight / (num_ranges * _SAMPLES_PER_RANGE)
    sample = sorted(
        weighted_df.filter(F.rand(seed=1) * unit_weight < F.col("weight")).collect()
    ) or [(max_key, unit_weight)]
    cum_weights = list(
        accumulate(max(row_weight, unit_weight) for _, row_weight in sample)
    )
    bound_indices = (
        bisect_left(cum_weights, i * cum_weights[-1] / num_ranges)
        for i in range(1, num_ranges)
    )
    return sorted({sample[index][0] for index in bound_indices} | {max_key})


def find_range_index(key: Column, upper_bounds: Sequence[int]) -> Column:
    """Binary search the ascending ``upper_bounds`` and return how many are less than ``key``, or 0 for a null key."""
    bounds = F.from_json(F.lit(json.dumps(list(upper_bounds))), "array<bigint>")
    steps = F.lit(
        [2**power for power in reversed(range(len(upper_bounds).bit_length() + 1))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: index
        + F.when(F.get(bounds, index + step - 1) < key, step).otherwise(0),
    )
