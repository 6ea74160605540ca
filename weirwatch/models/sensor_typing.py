"""Infer a sensor's type from the values it reports.

Each type has its own range: pH near 7, humidity in the tens, levels in the thousands. The model is a
naive Bayes classifier over logarithmic bins of the value. It consists only of sums, so a sensor's
own contribution can be subtracted, which makes every prediction leave-one-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.operators.readings import filter_not_null, valued
from weirwatch.session import materialize
from weirwatch.vocabulary import KNOWN_TYPE_IDS

# Bins are about 10% wide, so all doubles fall into fewer than 15,000 of them.
_BINS_PER_LOG_UNIT = 10
# Shares and scores are fixed-point integers (millionths), so their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
# Smoothing probability for a bin in which a type was never observed.
_UNSEEN_PROBABILITY = 1e-4


def infer_types(
    readings: DataFrame, sensors: DataFrame, min_readings: int = 20
) -> DataFrame:
    """Return the known type, predicted type and confidence for each registered sensor with enough readings."""
    known_type = F.when(F.col("type_id").isin(KNOWN_TYPE_IDS), F.col("type_id")).alias(
        "known_type"
    )
    histograms = materialize(
        valued(readings, "sensor_id")
        .groupBy(
            "sensor_id", F.floor(F.asinh("value") * _BINS_PER_LOG_UNIT).alias("bin")
        )
        .count()
        .groupBy("sensor_id")
        .agg(
            F.sum("count").alias("readings"),
            F.collect_list(F.struct("bin", "count")).alias("bins"),
        )
        .filter(F.col("readings") >= min_readings)
        .join(sensors.select(F.col("id").alias("sensor_id"), known_type), "sensor_id")
    )
    bin_shares = histograms.select(
        "sensor_id", "readings", "known_type", F.inline("bins")
    ).withColumn(
        "share", F.ceil(F.col("count") / F.col("readings") * _FIXED_POINT_SCALE)
    )
    type_counts = dict(
        filter_not_null(histograms, "known_type")
        .groupBy("known_type")
        .count()
        .collect()
    )

    def mask_by_type(type_id: int, value: Column) -> Column:
        return F.when(F.col("known_type") == type_id, value).otherwise(0)

    def compute_likelihood(type_id: int) -> Column:
        """Return the geometric mean probability of the sensor's values, or null if no other sensor has the type."""
        num_peers = type_counts.get(type_id, 0) - mask_by_type(type_id, F.lit(1))
        probability = F.try_divide(
            F.col(f"mass_{type_id}") - mask_by_type(type_id, F.col("share")),
            num_peers.cast("double") * _FIXED_POINT_SCALE,
        )
        return F.exp(
            F.sum(F.floor(F.col("share") * F.log(probability + _UNSEEN_PROBABILITY)))
            / F.sum("share")
        )

    masses = (
        F.sum(mask_by_type(type_id, F.col("share"))).alias(f"mass_{type_id}")
        for type_id in KNOWN_TYPE_IDS
    )
    candidates = (
        F.struct(
            compute_likelihood(type_id).alias("likelihood"),
            F.lit(type_id).alias("type_id"),
        )
        for type_id in KNOWN_TYPE_IDS
    )
    scored_df = (
        bin_shares.join(F.broadcast(bin_shares.groupBy("bin").agg(*masses)), "bin")
        .groupBy("sensor_id", "readings", "known_type")
        .agg(F.array(*candidates).alias("candidates"))
    )
    valid_candidates = F.filter(
        "candidates", lambda candidate: candidate["likelihood"].isNotNull()
    )
    best_candidate = F.array_max(valid_candidates)
    total_likelihood = F.aggregate(
        valid_candidates,
        F.lit(0.0),
        lambda acc, candidate: acc + candidate["likelihood"],
    )
    return scored_df.select(
        "sensor_id",
        "readings",
        "known_type",
        best_candidate["type_id"].cast("long").alias("predicted_type"),
        F.try_divide(best_candidate["likelihood"], total_likelihood).alias(
            "confidence"
        ),
    )
