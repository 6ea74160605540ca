"""Vectorized 64-bit word hashing for a batch of texts, without allocating a string per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirwatch.llm.batches import (
    byte_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

# The increment and the two multipliers of SplitMix64.
_STEP, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([256**num_bytes - 1 for num_bytes in range(9)])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A to Z, split on ASCII whitespace, and return the word hashes and per-text offsets into them."""
    data, offsets = byte_view(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.binary()), b" " * 8, b""
        )
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    lengths = stops - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return _mix_bits(
            (uint64_view[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _STEP
        )

    hashes = hash_chunks(starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    chunk_offsets = lengths_to_offsets((lengths[long_word_ids] - 1) // 8)
    segment_ids = offsets_to_segment_ids(chunk_offsets)
    word_ids = long_word_ids[segment_ids]
    byte_pos = 8 * (np.arange(chunk_offsets[-1]) - chunk_offsets[segment_ids] + 1)
    tail_hashes = segment_sums(
        hash_chunks(starts[word_ids] + byte_pos, lengths[word_ids] - byte_pos),
        chunk_offsets,
    )
    hashes[long_word_ids] = _mix_bits(hashes[long_word_ids] + tail_hashes)
    return hashes, np.searchsorted(starts, offsets)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31
