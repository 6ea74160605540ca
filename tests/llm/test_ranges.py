"""Range partitioning is approximately balanced by row count or by weight."""

from itertools import pairwise

from pyspark.sql import functions as F

from weirwatch.llm.ranges import compute_range_bounds, find_range_index


def test_ranges_are_balanced_with_skewed_weights(spark):
    df = spark.range(4000).withColumn(
        "size", F.when(F.col("id") < 200, 1000).otherwise(1)
    )
    for weight_col, agg_expr in (("size", F.sum("size")), (None, F.count("*"))):
        bounds = compute_range_bounds(df, "id", weight_col)
        range_totals = [
            row[1]
            for row in df.groupBy(find_range_index(F.col("id"), bounds).alias("range"))
            .agg(agg_expr)
            .collect()
        ]
        assert bounds[-1] == 3999 and len(range_totals) == len(bounds) == 8
        assert max(range_totals) < 1.5 * sum(range_totals) / 8


def test_range_count_scales_with_input_and_range_size_stays_bounded(spark):
    for row_count in (20_000, 100_000):
        bounds = compute_range_bounds(spark.range(row_count), "id", capacity=1000)
        assert (
            len(bounds) == row_count // 1000
            and max(high - low for low, high in pairwise([-1, *bounds])) < 1600
        )


def test_null_keys_produce_no_ranges(spark):
    assert (
        compute_range_bounds(
            spark.range(3).select(F.lit(None).cast("long").alias("id")), "id"
        )
        == []
    )
