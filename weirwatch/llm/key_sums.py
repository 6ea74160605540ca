"""Sum values from a large lookup table over each row's keys, for rows with hundreds of keys.

A join would shuffle one row per lookup key. Instead, the table and the key lists are hash-partitioned into
size-bounded buckets, and each block of rows is shuffled as one row of packed arrays per bucket. To handle
skew, hot buckets are replicated across several partitions (lanes) that split the lookups between them. The
partial sums, at most one per lookup, are packed the same way and shuffled by row id for aggregation.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.llm.batches import (
    binary_array,
    blocks,
    byte_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from weirwatch.llm.pair_counts import hash_to_buckets, run_offsets
from weirwatch.session import scratch_space, ship_package

KEYS_PER_BUCKET = 250_000
LOOKUPS_PER_LANE = 2_500_000

# The payload holds each key's values for table records, and (row id, key count) pairs for lookup requests.
_PACKED_SCHEMA = "bucket int, keys binary, payload binary"


def sum_lookup_values(
    df: DataFrame,
    table_df: DataFrame,
    passes: int = 1,
    keys_per_bucket: int = KEYS_PER_BUCKET,
    lookups_per_lane: int = LOOKUPS_PER_LANE,
) -> DataFrame:
    """For each ``row``, sum each value column of ``table_df`` over its ``keys`` (64-bit hashes packed as binary).

    The first column of ``table_df`` is its unique key, and the rest are numeric. Missing keys contribute zero,
    and rows with no matches may be omitted. Each pass shuffles a subset of the buckets.
    ``passes``, ``keys_per_bucket`` and ``lookups_per_lane`` only affect how the work is partitioned.
    """
    ship_package(df.sparkSession)
    df = df.select("row", "keys")
    names = table_df.columns[1:]
    pass_results = []
    buckets = max(passes, math.ceil(table_df.count() / keys_per_bucket))
    schema = ", ".join(["row long", *(f"{name} double" for name in names)])
    lane_ids = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    with scratch_space(df.sparkSession) as save:
        lookup_counts_df = df.mapInArrow(
            partial(_count_lookups_per_bucket, buckets), "bucket long, n long"
        )
        lanes_df = lookup_counts_df.groupBy("bucket").agg(
            F.ceil(F.sum("n") / lookups_per_lane).alias("lanes")
        )
        pass_window = Window.partitionBy(F.col("bucket") % passes).orderBy("bucket")
        lanes_df = save(
            lanes_df.withColumn(
                "first_task", F.sum("lanes").over(pass_window) - F.col("lanes")
            )
        )
        for pass_index in range(passes):
            pass_lanes_df = lanes_df.where(F.col("bucket") % passes == pass_index)
            packed_table_df = table_df.mapInArrow(
                partial(_pack_table, buckets, pass_index, passes), _PACKED_SCHEMA
            )
            packed_table_df = packed_table_df.join(
                F.broadcast(pass_lanes_df), "bucket"
            ).withColumn("lane", lane_ids)
            requests_df = df.mapInArrow(
                partial(_pack_lookups, buckets, pass_index, passes), _PACKED_SCHEMA
            )
            requests_df = requests_df.join(
                F.broadcast(pass_lanes_df), "bucket"
            ).withColumn("lane", F.pmod(F.hash("payload"), "lanes"))
            num_partitions, partition_id = pass_lanes_df.agg(F.sum("lanes")).first()[
                0
            ] or 1, F.col("first_task") + F.col("lane")
            partial_sums_df = (
                union_by_name(
                    [
                        packed_table_df.withColumn("is_lookup", F.lit(0)),
                        requests_df.withColumn("is_lookup", F.lit(1)),
                    ]
                )
                .repartitionById(num_partitions, partition_id.cast("int"))
                .sortWithinPartitions("bucket", "is_lookup")
                .mapInArrow(
                    partial(_pack_partial_sums, names, num_partitions), _PACKED_SCHEMA
                )
                .repartitionById(num_partitions, "bucket")
            )
            pass_results.append(
                save(
                    partial_sums_df.mapInArrow(
                        partial(_merge_partial_sums, names), schema
                    ),
                    keep=True,
                )
            )
    return (
        union_by_name(pass_results)
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in names))
    )


def _unpack_array(packed: pa.Array, dtype: type = np.int64) -> np.ndarray:
    return byte_view(packed)[0].view(dtype)


def _iter_key_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[block] for batch in batches for block in blocks(batch["keys"]))


def _count_lookups_per_bucket(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for block in _iter_key_blocks(batches):
        counts += np.bincount(
            hash_to_buckets(_unpack_array(block["keys"]), buckets), minlength=buckets
        )
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _partition_keys(
    keys: np.ndarray, buckets: int, share: int, of: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return key indices sorted by bucket, bucket ids and bucket offsets, where ``bucket % of == share``."""
    bucket_ids = hash_to_buckets(keys, buckets)
    indices = np.flatnonzero(bucket_ids % of == share)
    indices = indices[np.argsort(bucket_ids[indices], kind="stable")]
    sorted_bucket_ids = bucket_ids[indices].astype(np.int32)
    offsets = run_offsets(sorted_bucket_ids)
    return indices, sorted_bucket_ids[offsets[:-1]], offsets


def _pack_table(
    buckets: int, share: int, of: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, *columns = (column.to_numpy() for column in batch.columns)
        indices, bucket_ids, offsets = _partition_keys(keys, buckets, share, of)
        values = np.stack([column[indices] for column in columns], axis=1, dtype=float)
        payload = binary_array(values.ravel(), offsets * len(columns))
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "keys": binary_array(keys[indices], offsets),
                "payload": payload,
            }
        )


def _pack_lookups(
    buckets: int, share: int, of: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_key_blocks(batches):
        data, byte_offsets = byte_view(block["keys"])
        keys = data.view(np.int64)
        indices, bucket_ids, offsets = _partition_keys(keys, buckets, share, of)
        row_indices = offsets_to_segment_ids(byte_offsets // keys.itemsize)[indices]
        group_offsets = run_offsets(
            offsets_to_segment_ids(offsets) * len(block) + row_indices
        )
        row_key_counts = np.stack(
            [
                block["row"].to_numpy()[row_indices[group_offsets[:-1]]],
                np.diff(group_offsets),
            ],
            axis=1,
        )
        payload = binary_array(
            row_key_counts.ravel(), 2 * np.searchsorted(group_offsets, offsets)
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "keys": binary_array(keys[indices], offsets),
                "payload": payload,
            }
        )


def _iter_bucket_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield ``(bucket, is_lookup, rows)`` for each run of rows with the same ``bucket`` and ``is_lookup``."""
    for block in _iter_key_blocks(batches):
        bucket_ids = block["bucket"].to_numpy()
        is_lookup = block["is_lookup"].to_numpy()
        for start, stop in pairwise(run_offsets(2 * bucket_ids + is_lookup)):
            yield bucket_ids[start], is_lookup[start], block[start:stop]


def _sum_by_bucket(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexed_bucket = None
    for (bucket, is_lookup), runs in groupby(
        _iter_bucket_runs(batches), itemgetter(0, 1)
    ):
        if not is_lookup:
            table_batch = pa.concat_batches([run for *_, run in runs])
            indexed_bucket = bucket
            key_index = pd.Index(_unpack_array(table_batch["keys"]))
            # Missing keys map to index -1, which selects the appended zeros.
            columns = (
                np.append(
                    _unpack_array(table_batch["payload"], float), np.zeros(len(names))
                )
                .reshape(-1, len(names))
                .T
            )
        elif bucket == indexed_bucket:
            for *_, run in runs:
                row_ids, key_counts = _unpack_array(run["payload"]).reshape(-1, 2).T
                indices, offsets = key_index.get_indexer(
                    _unpack_array(run["keys"])
                ), lengths_to_offsets(key_counts)
                sums = {
                    name: segment_sums(values[indices], offsets)
                    for name, values in zip(names, columns)
                }
                yield pa.record_batch({"row": row_ids, **sums})


def _pack_partial_sums(
    names: list[str], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _pack_table(buckets, 0, 1, _sum_by_bucket(names, batches))


def _merge_partial_sums(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_ids, totals = np.empty(0, np.int64), [np.empty(0)] * len(names)
    for block in _iter_key_blocks(batches):
        row_indices, row_ids = pd.factorize(
            np.append(row_ids, _unpack_array(block["keys"]))
        )
        columns = _unpack_array(block["payload"], float).reshape(-1, len(names)).T
        totals = [
            np.bincount(row_indices, np.append(total, partial_sums))
            for total, partial_sums in zip(totals, columns)
        ]
    yield pa.record_batch({"row": row_ids, **dict(zip(names, totals))})
