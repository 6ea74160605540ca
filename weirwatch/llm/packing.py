"""Pack documents into training sequences, grouping similar documents together.

Each document's hashed token counts are projected to a low-dimensional point, whose Hilbert curve index
is used as the sort key. The sorted documents are concatenated and the token stream is split into
sequences, so only the final sequence needs padding.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_budget,
    sanitize_text,
    with_block_results,
)
from weirwatch.llm.ranges import compute_range_bounds, find_range_index
from weirwatch.llm.tokens import DocumentEncoder
from weirwatch.session import save_frame

SEQUENCE_LENGTH = 2048
TOKENS_PER_RANGE = 1 << 27

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_FEATURE_BITS = 10
_DIMENSIONS, _BITS_PER_AXIS = 4, 10
# Low-order sort key bits, below the Hilbert index. They act as a salt that spreads duplicate texts across ranges.
_TIE_BITS = 63 - _DIMENSIONS * _BITS_PER_AXIS
_MAX_CHUNK_TOKENS = 1 << 20


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    range_tokens: int = TOKENS_PER_RANGE,
) -> DataFrame:
    """Pack documents and return one row per piece, with its position in the document and in its sequence.

    ``start`` and ``length`` locate the piece within the document's ``doc_tokens`` tokens, and ``offset``
    locates it within ``sequence_id``. ``ids`` holds its token IDs as little-endian 32-bit integers. Every
    token of every row belongs to exactly one piece: empty text yields only the end token, and duplicate
    rows and rows with a null ``doc_id`` are packed normally. Other columns are ignored.

    A large corpus is sorted in ranges of about ``range_tokens`` tokens. The resulting layout is independent
    of both that setting and the input partitioning.
    """
    tokenized_df = with_block_results(
        docs.select(F.col("doc_id").cast("long"), "text"),
        sanitize_text(),
        partial(_encode_with_curve_keys, encoder),
        "curve_key long, doc_tokens long, ids binary",
    )
    sort_key = F.shiftleft("curve_key", _TIE_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - _TIE_BITS
    )
    keyed_df = save_frame(
        tokenized_df.select(sort_key.alias("key"), "doc_id", "doc_tokens", "ids")
    )

    bounds = compute_range_bounds(
        keyed_df, "key", weight="doc_tokens", capacity=range_tokens
    )
    ranged_df = keyed_df.withColumn("range", find_range_index(F.col("key"), bounds))
    tokens_by_range = dict(ranged_df.groupBy("range").sum("doc_tokens").collect())
    range_starts = lengths_to_offsets(
        [tokens_by_range[range_index] for range_index in range(len(bounds))]
    )
    sorted_df = ranged_df.repartitionById(
        max(len(bounds), 1), "range"
    ).sortWithinPartitions("key", "doc_id", "ids")
    return sorted_df.mapInArrow(
        partial(
            _split_range_into_pieces, range_starts, encoder.id_type, sequence_length
        ),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    ``ids`` is padded to ``sequence_length`` unless the unpadded length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    length = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(sequence_length).cast("int")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of integer coordinates below ``2**bits``.

    Follows Skilling, "Programming the Hilbert curve": undo the reflections and swaps at each level,
    interleave the bits of the axes, and decode the result as a Gray code.
    """
    axes = coords.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@cache
def _random_projection_matrix() -> np.ndarray:
    return np.random.RandomState(0).choice(
        np.float32([-1, 1]), (1 << _FEATURE_BITS, _DIMENSIONS)
    )


def _encode_with_curve_keys(encoder: DocumentEncoder, texts: pa.Array) -> dict:
    token_ids, offsets = encoder.encode(texts)
    features = (token_ids * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
    counts = np.bincount(
        offsets_to_segment_ids(offsets) << _FEATURE_BITS | features,
        minlength=len(texts) << _FEATURE_BITS,
    )
    # Log-scale counts (bit length) to downweight frequent tokens. These small integers sum exactly in any order.
    vectors = np.frexp(counts.reshape(len(texts), -1).astype(np.float32))[1].astype(
        np.float32
    )
    points = (vectors @ _random_projection_matrix()) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    coords = (1 + points / (1 + np.abs(points))) * 2 ** (_BITS_PER_AXIS - 1)
    keys = hilbert_keys(coords, _BITS_PER_AXIS)
    return {
        "curve_key": keys,
        "doc_tokens": np.diff(offsets),
        "ids": binary_array(token_ids, offsets),
    }


def _split_range_into_pieces(
    range_starts: np.ndarray,
    id_type: np.dtype,
    sequence_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split one range's token stream at document and sequence boundaries."""
    tokens_processed = 0
    for batch in batches:
        for chunk in slice_by_budget(batch["doc_tokens"].to_numpy(), _MAX_CHUNK_TOKENS):
            docs = batch[chunk]
            global_offset = range_starts[docs["range"][0].as_py()] + tokens_processed
            offsets = lengths_to_offsets(docs["doc_tokens"].to_numpy())
            boundaries = np.union1d(
                offsets,
                np.arange(
                    -global_offset % sequence_length, offsets[-1], sequence_length
                ),
            )
            doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            sequence_ids, sequence_offsets = np.divmod(
                global_offset + boundaries[:-1], sequence_length
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": boundaries[:-1] - offsets[doc_indices],
                    "length": np.diff(boundaries),
                    "doc_tokens": docs["doc_tokens"].take(doc_indices),
                    "sequence_id": sequence_ids,
                    "offset": sequence_offsets,
                    "ids": binary_array(
                        byte_view(docs["ids"])[0].view(id_type).astype("<u4"),
                        boundaries,
                    ),
                }
            )
            tokens_processed += offsets[-1]
