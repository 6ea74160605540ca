"""Test that packed pair counts match a ``Counter`` reference across bucket sizes."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, frame
from weirwatch.llm.pair_counts import PairCounts, find_frequent_pairs


def collect_frequent_pairs(spark, pairs, min_count, bucket_pairs):
    def count_pairs(batches):
        for batch in batches:
            for start in range(0, len(batch) + 50, 50):
                block = batch[start : start + 50]
                yield PairCounts(
                    block[0].to_numpy(),
                    block[1].to_numpy(),
                    np.ones(len(block), np.int64),
                ).summed()

    pairs_df = frame(spark, "context long, token long", pairs).repartition(3)
    return find_frequent_pairs(
        pairs_df, count_pairs, min_count, len(pairs), bucket_pairs
    ).collect()


@pytest.mark.parametrize("bucket_pairs", [4, 500, 10**6])
def test_counts_are_exact_with_skewed_pair(spark, bucket_pairs):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    pairs = [(rng.choice(hashes), rng.choice(hashes)) for _ in range(2000)] + [
        (hashes[0], hashes[1])
    ] * 1000
    rng.shuffle(pairs)
    expected = [(*pair, count) for pair, count in Counter(pairs).items() if count >= 3]
    assert_same_rows(collect_frequent_pairs(spark, pairs, 3, bucket_pairs), expected)


def test_empty_input_or_pairs_below_min_count_return_no_rows(spark):
    assert collect_frequent_pairs(spark, [], 1, 4) == []
    assert collect_frequent_pairs(spark, [(1, 2), (2, 1)], 2, 4) == []
