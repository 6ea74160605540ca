"""A Bloom filter of bounded size that tasks can probe with whole arrays of keys."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirwatch.llm.batches import binary_array, byte_view
from weirwatch.session import ship_package

# 16 MiB at most. More keys than fit only let more absent keys pass.
_MAX_WORD_BITS = 21
_KEYS_PER_WORD = 2
# Where a key's three bit numbers lie in it; its highest bits choose the word.
_BIT_FIELDS = (0, 6, 12)
_CHUNK_WORDS = 1 << 14
_CHUNK_SCHEMA = "start long, words binary"


@dataclass(frozen=True)
class KeyFilter:
    """Passes every key that it was built from, and few others. Keys must be well-mixed 64-bit hashes."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "KeyFilter":
        """Build the filter from one column. Each core fills one, and those are merged piece by piece."""
        ship_package(rows.sparkSession)
        word_bits = min(
            _MAX_WORD_BITS, (rows.count() // _KEYS_PER_WORD + 1).bit_length()
        )
        keys = rows.select(column).coalesce(
            rows.sparkSession.sparkContext.defaultParallelism
        )
        filled = keys.mapInArrow(
            partial(_build_filter_chunks, word_bits), _CHUNK_SCHEMA
        )
        words = np.zeros(1 << word_bits, np.uint64)
        for start, piece in (
            filled.groupBy("start")
            .applyInArrow(_merge_filter_chunks, _CHUNK_SCHEMA)
            .collect()
        ):
            words[start : start + _CHUNK_WORDS] = np.frombuffer(piece, np.uint64)
        return cls(words)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """The positions of the unsigned ``keys`` that may be in the set."""
        words = self.words[keys >> np.uint64(65 - len(self.words).bit_length())]
        present = np.uint64(1)
        for field in _BIT_FIELDS:
            present = present & words >> (keys >> np.uint64(field) & np.uint64(63))
        return np.flatnonzero(present.astype(bool))


def _build_filter_chunks(
    word_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    words = np.zeros(1 << word_bits, np.uint64)
    for batch in batches:
        keys = batch[0].to_numpy().view(np.uint64)
        mask = np.uint64(0)
        for field in _BIT_FIELDS:
            mask = mask | np.uint64(1) << (keys >> np.uint64(field) & np.uint64(63))
        np.bitwise_or.at(words, keys >> np.uint64(64 - word_bits), mask)
    starts = np.arange(0, len(words), _CHUNK_WORDS)
    yield pa.record_batch(
        {"start": starts, "words": binary_array(words, np.append(starts, len(words)))}
    )


def _merge_filter_chunks(pieces: pa.Table) -> pa.Table:
    words = byte_view(pieces["words"].combine_chunks())[0].reshape(len(pieces), -1)
    return pa.table(
        {"start": pieces["start"][:1], "words": [np.bitwise_or.reduce(words).tobytes()]}
    )
