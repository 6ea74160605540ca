"""Compute exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in the memory of one task. Here the values
are ranked in slices, and only the middle ones are averaged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.operators.ordered import WHOLE_GROUP, Slices, sum_of
from weirwatch.session import materialize


def compute_medians(
    df: DataFrame, keys: Sequence[str], tie_break: str = "id"
) -> DataFrame:
    """Compute the ``median`` of each group that has a non-null ``value``.

    Intended for mostly small groups, where pre-aggregating equal values would add a shuffle for no
    benefit. The occasional large group is split by value and ``tie_break``.
    """
    slices = Slices.plan(df, keys, ["value", tie_break])
    return _aggregate_with_median(
        df.filter(F.col("value").isNotNull()).withColumn("weight", F.lit(1)), slices
    )


def summarize_histogram(
    histogram: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and the ``median`` per group, for large groups with many repeated values.

    ``histogram`` has one row per group and non-null ``value``, with its frequency in ``weight``.
    """
    histogram = materialize(histogram)
    return _aggregate_with_median(
        histogram, Slices.plan(histogram, keys, ["value"]), *aggregates
    )


def _aggregate_with_median(
    weighted: DataFrame, slices: Slices, *aggregates: Column
) -> DataFrame:
    weight = F.col("weight")
    ranked = slices.with_totals(
        weighted, _below=sum_of(weight), _all=sum_of(weight, WHOLE_GROUP)
    )
    preceding_weight = F.coalesce("_below", F.lit(0))
    is_middle_value = F.col("_all").between(
        2 * preceding_weight, 2 * (preceding_weight + weight)
    )
    return ranked.groupBy(*slices.keys).agg(
        *aggregates, F.avg(F.when(is_middle_value, F.col("value"))).alias("median")
    )
