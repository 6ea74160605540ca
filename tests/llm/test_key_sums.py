"""Test that packed key lookups match dictionary lookups across bucket, lane and pass configurations."""

import random

import numpy as np
import pytest

from tests.support import assert_same_rows, frame
from weirwatch.llm.key_filter import KeyFilter
from weirwatch.llm.key_sums import sum_lookup_values


def hashes(count):
    rng = random.Random(1)
    return [rng.getrandbits(64) - 2**63 for _ in range(count)]


def summed(spark, key_lists, weights, *shape):
    packed_rows = [
        (row_id, np.array(keys, np.int64).tobytes())
        for row_id, keys in enumerate(key_lists)
    ]
    keys_df = frame(spark, "row long, keys binary", packed_rows).repartition(5)
    lookup_df = frame(
        spark,
        "key long, hits int, weight double",
        [(key, 1, weight) for key, weight in weights.items()],
    )
    return (
        sum_lookup_values(keys_df, lookup_df.repartition(3), *shape)
        .filter("hits > 0")
        .collect()
    )


@pytest.mark.parametrize("shape", [(), (3, 7, 50)])
def test_sums_are_exact_with_skewed_key(spark, shape):
    rng, keys = random.Random(2), hashes(300)
    weights = {key: rng.random() for key in keys[:200]}
    key_lists = [
        [],
        keys[200:],
        *(rng.choices(keys, k=count) + keys[:1] * 30 for count in range(60)),
    ]
    matched_weights = (
        [weights[key] for key in row_keys if key in weights] for row_keys in key_lists
    )
    expected = [
        (row_id, float(len(values)), sum(values))
        for row_id, values in enumerate(matched_weights)
        if values
    ]
    assert_same_rows(summed(spark, key_lists, weights, *shape), expected)


def test_empty_keys_or_lookup_table_return_no_matches(spark):
    assert summed(spark, [[]], {1: 0.5}) == []
    assert summed(spark, [[1, 2]], {}) == []


def test_filter_merged_across_partitions_has_no_false_negatives_and_few_false_positives(
    spark,
):
    keys = hashes(140_000)
    key_filter = KeyFilter.of(
        frame(spark, "key long", [(key,) for key in keys[:70_000]]).repartition(3),
        "key",
    )
    inserted_keys, absent_keys = np.array(keys, np.int64).view(np.uint64).reshape(2, -1)
    assert len(key_filter.passing(inserted_keys)) == len(inserted_keys)
    assert len(key_filter.passing(absent_keys)) < len(absent_keys) / 100
