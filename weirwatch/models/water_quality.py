"""Multivariate anomaly detection on each site's hourly pH, conductivity, temperature and water level.

Each measure may be normal on its own while the combination is anomalous, such as a high pH on a cold
night where pH correlates with temperature. Each probe is modeled separately, so one faulty probe is detected
regardless of how many healthy probes share its site. Results are then aggregated by environment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.columns import lookup
from weirwatch.functions.times import HOUR, period_to_timestamp
from weirwatch.models.hourly import (
    repartition_by_sensor,
    compute_hourly_medians,
    with_corrected_timestamps,
)
from weirwatch.operators.joins import lookup_join
from weirwatch.operators.readings import filter_not_null
from weirwatch.session import materialize
from weirwatch.vocabulary import CONDUCTIVITY, PH, TEMPERATURE, WATER_LEVEL

# Listed in causal order: each measure is regressed on the ones before it.
MEASURES = {
    "temperature": TEMPERATURE,
    "level": WATER_LEVEL,
    "conductivity": CONDUCTIVITY,
    "ph": PH,
}

# Tolerated fraction of a site's hours in which Gaussian noise flags at least one probe.
_FALSE_ALARM_RATE = 0.001
# Values beyond this z-score are excluded from fitting and left to simple threshold alerts.
_OUTLIER_Z_SCORE = 3.0
# Lower bound on the residual standard deviation, in z-score units, to avoid over-trusting a tight fit.
_MIN_SPREAD = 0.25
# Converts a median absolute deviation to a standard deviation for normally distributed data.
_MAD_TO_STDDEV = 1.4826
# Lower bound on a probe's standard deviation, because readings are rounded to 0.1.
_MIN_STDDEV = 0.1
_PREDICTORS = list(MEASURES)[:-1]


def score_probes(
    readings: DataFrame, sensor_locations: DataFrame, min_hours: int = 48
) -> DataFrame:
    """Score each probe for every hour with a value. ``score`` is null with fewer than ``min_hours`` of data.

    ``z`` is the robust z-score against the probe's own history. ``score`` is the absolute standardized residual
    given the preceding measures at its gateway, falling back to its environment. ``unusual`` flags a score that
    is significant given the environment's probe count, and ``hidden`` flags anomalies that ``z`` alone misses.
    """
    hourly = _with_standardized_residual(
        _with_predictors(
            materialize(_compute_hourly_z_scores(readings, sensor_locations, min_hours))
        )
    )
    score = F.abs("surprise")
    is_anomaly = F.coalesce(
        score > F.sqrt(2 * F.log(F.col("probes") / _FALSE_ALARM_RATE)), F.lit(False)
    )
    return hourly.select(
        "environment_id",
        period_to_timestamp("hour", HOUR).alias("hour_start"),
        "sensor_id",
        "measure",
        "value",
        "z",
        score.alias("score"),
        is_anomaly.alias("unusual"),
        (is_anomaly & (F.abs("z") <= _OUTLIER_Z_SCORE)).alias("hidden"),
    )


def score_hours(probe_scores: DataFrame) -> DataFrame:
    """Aggregate :func:`score_probes` by environment and hour, with the top anomalous probe's measure and id."""
    top_anomaly = F.max(
        F.when(F.col("unusual"), F.struct("score", "sensor_id", "measure"))
    )
    return probe_scores.groupBy("environment_id", "hour_start").agg(
        F.count("*").alias("probes"),
        F.count_if("unusual").alias("unusual_probes"),
        F.max("score").alias("score"),
        F.bool_or("unusual").alias("unusual"),
        F.bool_or("hidden").alias("hidden"),
        top_anomaly["measure"].alias("suspect"),
        top_anomaly["sensor_id"].alias("suspect_id"),
    )


def _compute_hourly_z_scores(
    readings: DataFrame, sensor_locations: DataFrame, min_hours: int
) -> DataFrame:
    measure = lookup(
        F.col("type_id"),
        {sensor_type.id: name for name, sensor_type in MEASURES.items()},
    ).alias("measure")
    probes = filter_not_null(
        sensor_locations.select("sensor_id", "gateway_id", "environment_id", measure),
        "environment_id",
        "measure",
    )
    hourly = compute_hourly_medians(
        lookup_join(
            with_corrected_timestamps(readings), probes, "sensor_id", "left_semi"
        ),
        "sensor_id",
    )
    sensor_window = Window.partitionBy("sensor_id")
    robust_stddev = F.greatest(
        F.median(F.abs("offset")).over(sensor_window) * _MAD_TO_STDDEV,
        F.lit(_MIN_STDDEV),
    )
    return (
        repartition_by_sensor(hourly)
        .withColumn("offset", F.col("value") - F.median("value").over(sensor_window))
        .withColumn(
            "z",
            F.when(
                F.count("*").over(sensor_window) >= min_hours,
                F.col("offset") / robust_stddev,
            ),
        )
        .join(probes, "sensor_id")
    )


def _with_predictors(hourly: DataFrame) -> DataFrame:
    """Add the site's ``probes`` count and, for each preceding measure, the mean inlier z-score of nearby probes."""

    def inlier_mean(name: str) -> Column:
        return F.avg(
            F.when(
                (F.col("measure") == name) & (F.abs("z") <= _OUTLIER_Z_SCORE),
                F.col("z"),
            )
        )

    def gateway_or_site_mean(name: str) -> Column:
        return F.coalesce(
            inlier_mean(name).over(Window.partitionBy("gateway_id", "hour")), name
        )

    means = (inlier_mean(name).alias(name) for name in _PREDICTORS)
    site_stats = hourly.groupBy("environment_id", "hour").agg(
        F.count("*").alias("probes"), *means
    )
    targets_by_predictor = {
        name: list(MEASURES)[i + 1 :] for i, name in enumerate(_PREDICTORS)
    }
    predictors = {
        name: F.when(F.col("measure").isin(targets), gateway_or_site_mean(name))
        for name, targets in targets_by_predictor.items()
    }
    return hourly.join(site_stats, ["environment_id", "hour"]).withColumns(predictors)


def _with_standardized_residual(hourly: DataFrame) -> DataFrame:
    """Add ``surprise``, the standardized residual of ``z`` after regressing out the predictors.

    Uses Gram-Schmidt orthogonalization over each probe's inlier hours. This needs no matrix operations
    and tolerates missing data, because a null predictor contributes zero.
    """
    sensor_window = Window.partitionBy("sensor_id")
    columns = [*_PREDICTORS, "surprise"]

    def mask_outliers(name: str) -> Column:
        return F.when(F.abs("z") <= _OUTLIER_Z_SCORE, F.col(name))

    hourly = repartition_by_sensor(hourly).withColumn("surprise", F.col("z"))
    for i, name in enumerate(columns):
        stddev = F.greatest(
            F.stddev_pop(mask_outliers(name)).over(sensor_window), F.lit(_MIN_SPREAD)
        )
        centered = F.col(name) - F.avg(mask_outliers(name)).over(sensor_window)
        updates = {name: centered / stddev}
        for target in columns[i + 1 :]:
            projection = (
                F.covar_pop(mask_outliers(target), name).over(sensor_window)
                / stddev**2
                * centered
            )
            updates[target] = F.col(target) - F.coalesce(projection, F.lit(0.0))
        hourly = hourly.withColumns(updates)
    return hourly
