"""Aggregate counts of (context, token) pairs, most of which occur only once.

Partial aggregation does little to reduce such data, and shuffles have a per-row cost. Pairs are therefore
hashed into buckets, and each text block is shuffled as one row of packed arrays per bucket. The number of
buckets scales with the corpus to keep each bucket small.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from weirwatch.llm.batches import binary_array, byte_view
from weirwatch.session import ship_package

PAIR_SCHEMA = "context long, token long, n long"
PAIRS_PER_BUCKET = 1 << 20

_PACKED_SCHEMA = "bucket int, context binary, token binary, n binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairCounts(NamedTuple):
    """Parallel 64-bit integer arrays of context hashes, token hashes and pair counts."""

    context: np.ndarray
    token: np.ndarray
    n: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned hash of each pair, used as its key."""
        return self.context.view(np.uint64) * _HASH_MULTIPLIER + self.token.view(
            np.uint64
        )

    def take(self, indices: np.ndarray) -> "PairCounts":
        """Select entries by index array or boolean mask."""
        return PairCounts(*(values[indices] for values in self))

    def summed(self) -> "PairCounts":
        """Sum the counts for each distinct pair."""
        codes, uniques = pd.factorize(self.hashes())
        pair_indices = np.empty(len(uniques), np.int64)
        pair_indices[codes] = np.arange(len(codes))
        return PairCounts(
            self.context[pair_indices],
            self.token[pair_indices],
            np.bincount(codes, self.n).astype(np.int64),
        )

    def to_batch(self) -> pa.RecordBatch:
        """Convert to a record batch matching ``PAIR_SCHEMA``, with one row per entry."""
        return pa.record_batch(self._asdict())


def find_frequent_pairs(
    df: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[PairCounts]],
    min_count: int,
    estimated_occurrences: float,
    bucket_pairs: int = PAIRS_PER_BUCKET,
) -> DataFrame:
    """Return ``(context, token, n)`` for pairs that ``count_fn`` finds at least ``min_count`` times across ``df``.

    ``estimated_occurrences`` is the approximate total number of pair occurrences. It and ``bucket_pairs``
    affect only performance, not the result.
    """
    ship_package(df.sparkSession)
    num_buckets = max(1, math.ceil(estimated_occurrences / bucket_pairs))
    return (
        df.mapInArrow(
            lambda batches: (
                _pack_counts(counts, num_buckets) for counts in count_fn(batches)
            ),
            _PACKED_SCHEMA,
        )
        .repartitionById(num_buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_frequent_pairs_by_bucket, min_count, bucket_pairs),
            PAIR_SCHEMA,
        )
    )


def hash_to_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash 64-bit keys to bucket IDs, using the smallest dtype so that NumPy can use radix sort."""
    high_bits = (keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.uint32
    )
    return (high_bits % np.uint32(num_buckets)).astype(np.min_scalar_type(num_buckets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, plus the final end offset. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-2))


def _pack_counts(counts: PairCounts, num_buckets: int) -> pa.RecordBatch:
    bucket_ids = hash_to_buckets(counts.hashes(), num_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    sorted_bucket_ids = bucket_ids[order].astype(np.int32)
    offsets = run_offsets(sorted_bucket_ids)
    arrays = {
        name: binary_array(values, offsets)
        for name, values in counts.take(order)._asdict().items()
    }
    return pa.record_batch({"bucket": sorted_bucket_ids[offsets[:-1]], **arrays})


def _unpack_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, PairCounts]]:
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        for start, stop in pairwise(run_offsets(bucket_ids)):
            arrays = (
                byte_view(batch[name][start:stop])[0].view(np.int64)
                for name in PairCounts._fields
            )
            yield bucket_ids[start], PairCounts(*arrays)


def _find_frequent_pairs_by_bucket(
    min_count: int, bucket_pairs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(_unpack_counts(batches), itemgetter(0)):
        counts = _merge_counts(map(itemgetter(1), group), bucket_pairs)
        yield counts.take(counts.n >= min_count).to_batch()


def _merge_counts(
    partial_counts: Iterable[PairCounts], max_pending_pairs: int
) -> PairCounts:
    """Merge partial counts incrementally so that pairs repeated across many blocks use no extra memory."""

    def merge_buffer() -> PairCounts:
        return PairCounts(*map(np.concatenate, zip(*buffer))).summed()

    buffer, num_pending = [], 0
    for counts in partial_counts:
        if num_pending > max_pending_pairs:
            buffer, num_pending = [merge_buffer()], 0
        buffer.append(counts)
        num_pending += len(counts.n)
    return merge_buffer()
