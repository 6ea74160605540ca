"""Estimate each temperature sensor's offset relative to the others in its environment.

Comparing raw means would bias the estimate for a sensor that was only online at night. Instead, each
hourly average is modelled as a level for its slot (environment and hour) plus a sensor offset, fitted
by least squares. Eliminating the levels leaves a sparse linear system in the offsets. It is solved by
conjugate gradients, whose only expensive step is a join and an aggregation, so no environment has to
fit into one task. Each environment has its own step sizes and stops iterating once it has converged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.functions.times import HOUR, floor_period
from weirwatch.operators.components import find_connected_components
from weirwatch.operators.joins import skewed_lookup_join, lookup_join
from weirwatch.operators.readings import filter_not_null, valued
from weirwatch.session import fits_broadcast, materialize, run_concurrently, save_frame
from weirwatch.vocabulary import PLAUSIBLE_VALUE_RANGES, TEMPERATURE

_SLOT_KEYS = ["environment_id", "hour"]


def estimate_sensor_offsets(
    readings: DataFrame, sensor_locations: DataFrame, tolerance: float = 1e-5
) -> DataFrame:
    """Return each temperature sensor's offset in degrees. Offsets of sensors connected by shared hours sum to 0.

    Iterates until no sensor's mean residual can exceed ``tolerance`` degrees.
    """
    thermometers = filter_not_null(sensor_locations, "environment_id").filter(
        F.col("type_id") == TEMPERATURE.id
    )
    hourly_df = materialize(
        valued(lookup_join(readings, thermometers, "sensor_id"), "gathered_at")
        .filter(F.col("value").between(*PLAUSIBLE_VALUE_RANGES[TEMPERATURE]))
        .groupBy(
            "sensor_id",
            "environment_id",
            floor_period("gathered_at", HOUR).alias("hour"),
        )
        .agg(F.avg("value").alias("value"))
    )
    offsets, components = run_concurrently(
        readings.sparkSession,
        lambda job: job(),
        [
            lambda: _solve_offsets(hourly_df, tolerance),
            lambda: materialize(
                find_connected_components(hourly_df, "sensor_id", _SLOT_KEYS)
            ),
        ],
    )
    component_offsets = materialize(offsets.join(components, "sensor_id"))
    component_means = component_offsets.groupBy("component").agg(
        F.avg("offset").alias("centre")
    )
    return skewed_lookup_join(
        component_offsets, component_means, "component", salt="sensor_id"
    ).select(
        "sensor_id",
        "environment_id",
        "hours",
        (F.col("offset") - F.col("centre")).alias("offset_degrees"),
    )


def _solve_offsets(hourly_df: DataFrame, tolerance: float) -> DataFrame:
    """Solve for offsets that reproduce the readings' deviations from slot means, preconditioned by hour counts."""
    residual, direction, excess, hours = map(
        F.col, ("residual", "direction", "excess", "hours")
    )
    # Every iteration joins tables of the same two sizes, so check only once whether they can be broadcast.
    can_broadcast = all(
        fits_broadcast(hourly_df.groupBy(*keys).count())
        for keys in (["sensor_id"], _SLOT_KEYS)
    )
    join_hint = F.broadcast if can_broadcast else lambda df: df
    state = save_frame(_sum_residuals(hourly_df, join_hint)).withColumns(
        {"offset": F.lit(0.0), "residual": excess, "direction": excess / hours}
    )
    converged_dfs = []
    prev_error = F.col("before")
    step = F.col("step")
    while True:
        solver_vectors = state.select("sensor_id", "offset", "residual", "direction")
        directions_df = hourly_df.join(
            join_hint(solver_vectors), "sensor_id"
        ).withColumn("value", direction)
        state = save_frame(
            _sum_residuals(directions_df, join_hint, "offset", "residual", "direction")
        )
        # One aggregation gives each environment's step size and, by expanding the square, the error after that step.
        products = {
            "before": residual**2 / hours,
            "curvature": direction * excess,
            "mixed": residual * excess / hours,
            "squared": excess**2 / hours,
        }
        sums = state.groupBy("environment_id").agg(
            *(F.sum(term).alias(name) for name, term in products.items())
        )
        sums = materialize(sums)
        state = state.join(join_hint(sums), "environment_id")
        converged_dfs.append(
            state.filter(prev_error <= tolerance**2).select(
                "sensor_id", "environment_id", "hours", "offset"
            )
        )
        if sums.filter(prev_error > tolerance**2).isEmpty():
            return union_by_name(converged_dfs)
        error = F.abs(
            prev_error - 2 * step * F.col("mixed") + step**2 * F.col("squared")
        )
        state = (
            state.filter(prev_error > tolerance**2)
            .withColumn("step", prev_error / F.col("curvature"))
            .withColumns(
                {
                    "offset": F.col("offset") + step * direction,
                    "residual": residual - step * excess,
                }
            )
            .withColumn("direction", residual / hours + error / prev_error * direction)
        )


def _sum_residuals(
    hourly_df: DataFrame, join_hint: Callable[[DataFrame], DataFrame], *keep_cols: str
) -> DataFrame:
    """Sum each sensor's deviations from its slot means, passing ``keep_cols`` through."""
    slot_means = hourly_df.groupBy(*_SLOT_KEYS).agg(F.avg("value").alias("level"))
    return (
        hourly_df.join(join_hint(slot_means), _SLOT_KEYS)
        .groupBy("sensor_id", "environment_id", *keep_cols)
        .agg(
            F.count("*").alias("hours"),
            F.sum(F.col("value") - F.col("level")).alias("excess"),
        )
    )
