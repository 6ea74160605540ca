"""Cluster water level sensors by the shape of their daily fill and drain cycle."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import lookup
from weirwatch.models.hourly import HOURS_PER_DAY
from weirwatch.operators.medians import compute_medians
from weirwatch.operators.readings import filter_readings_by_type, valued
from weirwatch.session import materialize
from weirwatch.vocabulary import WATER_LEVEL

_MAX_ITERATIONS = 1000
_LEAST_PARTITIONS = 8
_PROFILES_PER_PARTITION = 20_000


def build_daily_profiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each sensor's 24 medians by hour of day, standardized to remove the effect of tank size.

    Sensors with a missing hour of day or a constant profile are excluded.
    """
    levels = valued(
        filter_readings_by_type(readings, sensors, [WATER_LEVEL.id]), "gathered_at"
    )
    level_range = F.array_max("levels") - F.array_min("levels")
    raw_profiles = (
        compute_medians(
            levels.withColumn("hour", F.hour("gathered_at")), ["sensor_id", "hour"]
        )
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "median")))["median"].alias(
                "levels"
            )
        )
        .filter((F.size("levels") == HOURS_PER_DAY) & (level_range > 0))
    )
    mean = _array_sum(F.col("levels")) / HOURS_PER_DAY
    sum_of_squares = _array_sum(
        F.transform("levels", lambda level: (level - F.col("mean")) ** 2)
    )
    profile = F.transform(
        "levels", lambda level: (level - F.col("mean")) / F.col("deviation")
    )
    return (
        # Rescale first so that squaring cannot overflow or underflow.
        raw_profiles.withColumn(
            "levels", F.transform("levels", lambda level: level / level_range)
        )
        .withColumn("mean", mean)
        .withColumn("deviation", F.sqrt(sum_of_squares / HOURS_PER_DAY))
        .select("sensor_id", profile.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each sensor's k-means cluster, numbered by minimum sensor id, and its distance to the centroid."""
    profiles = materialize(profiles)
    num_profiles = profiles.count()
    centroids = (
        _fit_centroids(profiles, num_profiles, num_clusters)
        if num_profiles
        else [[0.0] * HOURS_PER_DAY]
    )

    def build_candidate(index: int, centroid: list[float]) -> Column:
        squared_diffs = F.zip_with(
            "profile", F.lit(centroid), lambda value, mean: (value - mean) ** 2
        )
        return F.struct(
            F.sqrt(_array_sum(squared_diffs)).alias("distance"),
            F.lit(index).alias("centre"),
        )

    nearest = F.array_min(
        F.array(*(build_candidate(*entry) for entry in enumerate(centroids)))
    )
    assignments = profiles.withColumn("nearest", nearest).select(
        "sensor_id", "nearest.*"
    )
    stats = (
        assignments.groupBy("centre")
        .agg(F.min("sensor_id").alias("least"), F.count("*").alias("size"))
        .collect()
    )
    cluster_ids = {
        row.centre: i for i, row in enumerate(sorted(stats, key=lambda row: row.least))
    }
    return assignments.select(
        "sensor_id",
        lookup(F.col("centre"), cluster_ids).cast("int").alias("cluster"),
        lookup(F.col("centre"), {row.centre: row.size for row in stats})
        .cast("long")
        .alias("cluster_size"),
        "distance",
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _fit_centroids(
    profiles: DataFrame, num_profiles: int, num_clusters: int
) -> list[list[float]]:
    """Fit k-means centroids. Initialization samples per partition, so partition and sort rows deterministically."""
    num_partitions = max(
        _LEAST_PARTITIONS, math.ceil(num_profiles / _PROFILES_PER_PARTITION)
    )
    partitioned_df = profiles.repartition(
        num_partitions, "sensor_id"
    ).sortWithinPartitions("sensor_id")
    vectors = partitioned_df.select(array_to_vector(F.col("profile")).alias("features"))
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=1, tol=1e-6, maxIter=_MAX_ITERATIONS, solver="row"
    ).fit(vectors)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"k-means has not converged after {_MAX_ITERATIONS} passes")
    return [centroid.tolist() for centroid in model.clusterCenters()]
