"""Joins that keep partitions balanced when the join key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.operators.skew import find_split_points, in_split_group
from weirwatch.session import fits_broadcast, shuffle_partitions

SALT_BUCKET_COLUMN = "_lane"
_ROWS_PER_SALT_BUCKET = 64


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner", salt: str = "id"
) -> DataFrame:
    """Join a large ``facts`` table to a lookup table with at most one row per ``key``.

    A small lookup is broadcast to avoid shuffling the facts. Registry tables grow with the fleet, so
    above the broadcast limit this falls back to :func:`skewed_lookup_join`.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return skewed_lookup_join(facts, lookup, key, how, salt)


def skewed_lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner", salt: str = "id"
) -> DataFrame:
    """Run a shuffle-based :func:`lookup_join`, spreading each hot key's facts over all partitions by ``salt``.

    Only the lookup rows of hot keys are replicated to every salt bucket.
    """
    if not (split_points := find_split_points(facts, [key])):
        return facts.join(lookup, key, how)
    num_buckets = F.when(
        in_split_group([key], split_points), shuffle_partitions(facts.sparkSession)
    ).otherwise(1)
    salted_facts = facts.withColumn(
        SALT_BUCKET_COLUMN, F.pmod(F.hash(salt), num_buckets)
    )
    return salted_facts.join(
        _replicate_to_salt_buckets(lookup, num_buckets), [key, SALT_BUCKET_COLUMN], how
    ).drop(SALT_BUCKET_COLUMN)


def salted_join(skewed: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, where one key may account for a large share of the ``skewed`` side.

    Adaptive query execution splits a join by input size, so it misses a key with few rows on both sides
    but many output rows. Here each key's ``skewed`` rows are salted into a number of buckets based on their
    count, and the ``other`` rows are replicated only to their own key's buckets. The result is partitioned
    by ``key`` and the added ``SALT_BUCKET_COLUMN``, so grouping by both needs no further shuffle.
    """
    num_partitions = shuffle_partitions(skewed.sparkSession)
    num_buckets = F.least(
        F.ceil(F.count("*") / _ROWS_PER_SALT_BUCKET), F.lit(num_partitions)
    )
    buckets_per_key = skewed.groupBy(key).agg(num_buckets.alias("_lanes"))
    hashed = skewed.withColumn("_salt", F.xxhash64(*skewed.columns))
    salted = (
        skewed_lookup_join(hashed, buckets_per_key, key, salt="_salt")
        .withColumn(SALT_BUCKET_COLUMN, F.pmod("_salt", "_lanes"))
        .drop("_salt")
    )
    replicated = _replicate_to_salt_buckets(
        other.join(buckets_per_key, key), F.col("_lanes")
    )
    left, right = (
        side.drop("_lanes").repartition(num_partitions, key, SALT_BUCKET_COLUMN)
        for side in (replicated, salted)
    )
    return left.join(right, [key, SALT_BUCKET_COLUMN])


def fan_out(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``targets``, for cases where the full Cartesian product is intended.

    A small ``targets`` table is broadcast. A large one is split into salt buckets, and ``df`` is
    replicated to each bucket.
    """
    can_broadcast = fits_broadcast(targets)
    num_buckets = F.lit(
        1
        if can_broadcast
        else min(shuffle_partitions(df.sparkSession), targets.count() + 1)
    )
    salted_targets = targets.withColumn(
        SALT_BUCKET_COLUMN, F.pmod(F.hash(*targets.columns), num_buckets)
    )
    return (
        _replicate_to_salt_buckets(df, num_buckets)
        .join(
            F.broadcast(salted_targets) if can_broadcast else salted_targets,
            SALT_BUCKET_COLUMN,
        )
        .drop(SALT_BUCKET_COLUMN)
    )


def _replicate_to_salt_buckets(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn(
        SALT_BUCKET_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
