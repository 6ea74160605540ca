"""Skew-tolerant pairwise comparison of index entries within each bucket.

Large buckets are split into blocks, and each pair of blocks forms a tile that any task can process. Every
pair of entries in a bucket is compared in exactly one tile. Pairs are only materialized inside a task,
in bounded batches; each task outputs at most one row per entry.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_budget,
)
from weirwatch.operators.joins import lookup_join
from weirwatch.session import save_frame, ship_package, shuffle_partitions

BLOCK_ROWS = 512
_TILE_KEYS = ("bucket", "low", "high")
_MAX_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles. ``numbers`` holds the tile index of each entry."""

    entries: pa.RecordBatch
    numbers: np.ndarray

    def __getitem__(self, column: str) -> np.ndarray:
        return self.entries[column].to_numpy()

    def pairs(
        self, rows: np.ndarray, key_byte: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``rows`` to compare in each tile, limited to those with the same ``key_byte``."""
        is_high_block = self["block"][rows] != self["low"][rows]
        keys = (self.numbers[rows] * 256 + key_byte) * 2 + is_high_block
        order = np.argsort(keys, kind="stable")
        rows, keys = rows[order], keys[order]
        is_diagonal = self["low"][rows] == self["high"][rows]
        match_starts = np.where(
            is_diagonal,
            np.arange(1, len(rows) + 1),
            np.searchsorted(keys, keys, "right"),
        )
        match_counts = np.searchsorted(keys, keys | 1, "right") - match_starts
        offsets = lengths_to_offsets(match_counts)
        return (
            np.repeat(rows, match_counts),
            rows[
                np.arange(offsets[-1])
                + np.repeat(match_starts - offsets[:-1], match_counts)
            ],
        )


def with_block_counts(
    entries: DataFrame, block_rows: int, drop_lone: bool = False
) -> DataFrame:
    """Add a ``blocks`` column to ``(bucket, node)`` entries with the number of blocks in their bucket.

    ``drop_lone`` filters out singleton buckets, which is worthwhile if wide columns are joined to
    the remaining entries afterwards.
    """
    block_counts = (
        entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > (1 if drop_lone else block_rows))
        .select(
            "bucket", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")
        )
    )
    joined = lookup_join(
        entries,
        save_frame(block_counts),
        "bucket",
        "inner" if drop_lone else "left",
        salt="node",
    )
    return joined.fillna({"blocks": 1})


def compare_tiles(
    entries: DataFrame, compare: Callable[[TileBatch], dict], schema: str
) -> DataFrame:
    """Partition the output of :func:`with_block_counts` by tile and apply ``compare`` to each batch of tiles."""
    spark = entries.sparkSession
    ship_package(spark)
    tiled = (
        entries.withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("blocks", "partner")
        .repartition(shuffle_partitions(spark), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    return tiled.mapInArrow(
        lambda batches: (
            pa.record_batch(compare(tile_batch))
            for tile_batch in _iter_tile_batches(batches)
        ),
        schema,
    )


def _iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    for entries in _align_batches_to_tiles(batches):
        offsets = _tile_offsets(entries)
        for chunk in slice_by_budget(np.diff(offsets) ** 2, _MAX_PAIRS_PER_BATCH):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            yield TileBatch(
                entries[chunk_offsets[0] : chunk_offsets[-1]],
                offsets_to_segment_ids(chunk_offsets),
            )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that every batch ends on a tile boundary."""
    carryover = []
    for batch in batches:
        entries = pa.concat_batches([*carryover, batch])
        last_tile_start = _tile_offsets(entries)[-2]
        carryover = [entries[last_tile_start:]]
        if last_tile_start:
            yield entries[:last_tile_start]
    yield from carryover


def _tile_offsets(entries: pa.RecordBatch) -> np.ndarray:
    is_boundary = np.any(
        [np.diff(entries[column].to_numpy()) != 0 for column in _TILE_KEYS], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(entries)]])
