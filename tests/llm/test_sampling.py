"""Training samples and key ranges are bounded and deterministic."""

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from weirwatch.llm.ranges import compute_range_bounds, find_range_index
from weirwatch.llm.sampling import balanced_sample


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = F.when(F.col("id") < 5, "rare").when(F.col("id") < 9000, "common")
    df = spark.range(10_000).select(
        label.alias("label"), F.least("id", F.lit(6000)).alias("item")
    )
    sample = collect_sorted_rows(
        balanced_sample(df, "label", "item", F.lit(2), budget=400)
    )
    assert [label for label, _ in sample] == ["common"] * 100 + ["rare"] * 5 and len(
        set(sample)
    ) == 105
    assert (
        collect_sorted_rows(
            balanced_sample(df.repartition(3), "label", "item", F.lit(2), budget=400)
        )
        == sample
    )


@pytest.mark.parametrize("copies", [150, 20_000])
def test_duplicate_texts_do_not_affect_sample(spark, copies):
    text = F.when(F.col("id") < 300, F.format_string("text %05d", "id")).otherwise(
        "copied " * 100
    )
    df = spark.range(300 + copies).select(
        F.lit("only").alias("label"), text.alias("text")
    )
    full_sample_df = balanced_sample(df, "label", "text", F.length("text"), budget=4000)
    assert collect_sorted_rows(full_sample_df) == collect_sorted_rows(df.distinct())
    capped_sample_df, expected_df = (
        balanced_sample(input_df, "label", "text", F.length("text"), 2000)
        for input_df in (df, df.distinct())
    )
    assert collect_sorted_rows(capped_sample_df) == collect_sorted_rows(expected_df)


def test_ranges_are_balanced_and_lookup_matches_binary_search(spark):
    keys_df = spark.range(-2500, 2500).select((F.col("id") * 2**50).alias("key"))
    bounds = compute_range_bounds(keys_df, "key")
    actual = collect_sorted_rows(keys_df, "key", find_range_index(F.col("key"), bounds))
    assert all(range_index == bisect_left(bounds, key) for key, range_index in actual)
    assert len(bounds) == 8 and all(
        400 < sum(range_index == i for _, range_index in actual) < 850 for i in range(8)
    )
