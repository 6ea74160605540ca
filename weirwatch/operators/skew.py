"""Skew detection: use a bounded sample to find groups that are too large for one task.

Split points only balance the load of windows and joins. They never affect query results.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirwatch.session import group_row_limit, shuffle_partitions

_MIN_SPLIT_LIMIT = 8192
_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# Minimum slices per skewed group, so that a task is not overloaded if it receives two of them.
_MIN_SLICES = 4


class SplitPoint(NamedTuple):
    """A slice boundary: the group's key hash, the rank within its sample, and :func:`group_sort_key` as JSON."""

    group: int
    rank: int
    position: str


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def group_sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a sort key that orders rows by group hash, then by ``order_by``."""
    return F.struct(_group_hash(keys).alias("_group"), *order_by)


def cut_limit(spark: SparkSession) -> int:
    """Return the maximum number of split points, at which a slice is already a fraction of a shuffle partition."""
    return max(_MIN_SPLIT_LIMIT, _SPLITS_PER_PARTITION * shuffle_partitions(spark))


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    total: int | None = None,
) -> list[SplitPoint]:
    """Return evenly spaced split points for skewed groups only, in ascending order.

    A group is skewed if it exceeds the session's group row limit, or holds an eighth of all rows and
    at least a tenth of that limit. The result is capped at :func:`cut_limit`, so the sample scales
    with the cluster rather than the input. ``total`` is the row count of ``df``, if already known.
    """
    row_limit = group_row_limit(df.sparkSession)
    total = df.count() if total is None else total
    skew_threshold = min(row_limit, max(total / 8, row_limit / 10))
    if total <= skew_threshold:
        return []
    rows_per_slice = max(
        skew_threshold / _MIN_SLICES, total / cut_limit(df.sparkSession), 1
    )
    stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
    window = Window.partitionBy("at._group")
    split_points = (
        df.sample(stride / rows_per_slice, seed=1)
        .select(group_sort_key(keys, order_by).alias("at"))
        .withColumns(
            {
                "rank": F.row_number().over(window.orderBy("at")),
                "sampled": F.count("*").over(window),
            }
        )
        .filter(
            (F.col("rank") % stride == 0)
            & (F.col("sampled") * rows_per_slice >= skew_threshold * stride)
        )
        .select("at._group", "rank", F.to_json("at"))
        .limit(cut_limit(df.sparkSession))
    )
    return sorted(SplitPoint(*row) for row in split_points.collect())


def in_split_group(keys: Sequence[str], cuts: Sequence[SplitPoint]) -> Column:
    """Return whether a row's group has a split point in ``cuts``."""
    return _group_hash(keys).isin({split_point.group for split_point in cuts})
