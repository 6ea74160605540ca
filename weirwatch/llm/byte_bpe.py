"""Byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file."""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import lengths_to_offsets, sanitize_text, with_block_results

# Pre-tokenization pattern used by the public byte-level vocabularies. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 50_000

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Splitting here is safe: SPLIT_PATTERN has no lookbehind, and no match crosses from non-whitespace to whitespace.
_SAFE_BOUNDARY_REGEX = regex.compile(r"\S(?=\s)")


class ByteBpe:
    """Byte-level BPE tokenizer without special tokens.

    The rank file is read at construction and serialized with the instance, so executors do not need a
    local copy. Texts longer than ``segment_chars`` are encoded in segments, with identical output.
    """

    def __init__(self, rank_path: str, segment_chars: int = SEGMENT_CHARS):
        self._rank_lines = Path(rank_path).read_bytes()
        self._segment_chars = segment_chars

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of ``text``. Empty text yields an empty array."""
        return with_block_results(
            docs_df, sanitize_text(), self._encode_block, "ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the raw bytes of ``ids``, which may start or end mid-character.

        The result is null if ``ids`` is null or contains a null or out-of-vocabulary id.
        """
        return with_block_results(
            encoded_df, F.col("ids"), self._decode_block, "decoded binary"
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Apply :meth:`encode` followed by :meth:`decode` in a single Python UDF."""
        return with_block_results(
            docs_df,
            sanitize_text(),
            self._round_trip_block,
            "ids array<int>, decoded binary",
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode_segments(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_REGEX.search(text, start + self._segment_chars)
            segment = text[start : boundary.end() if boundary else len(text)]
            start += len(segment)
            if len(segment) <= 2 * self._segment_chars:
                yield self._splitting.encode_to_numpy(segment, disallowed_special=())
            else:
                # A very long whitespace run would overflow the stack in tiktoken's regex engine.
                for match in _SPLIT_REGEX.finditer(segment):
                    yield self._unsplit.encode_to_numpy(match[0], disallowed_special=())

    def _encode_block(self, texts: pa.Array) -> dict:
        id_buffer, lengths = bytearray(), []
        for text in texts.to_pylist():
            start_offset = len(id_buffer)
            for segment in self._encode_segments(text):
                id_buffer += segment.data
            lengths.append((len(id_buffer) - start_offset) // 4)
        return {
            "ids": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), np.frombuffer(id_buffer, np.int32)
            )
        }

    def _decode_block(self, id_lists: pa.Array) -> dict:
        return {
            "decoded": pa.array(
                [self._decode(ids.values) for ids in id_lists], pa.binary()
            )
        }

    def _decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._splitting.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    def _round_trip_block(self, texts: pa.Array) -> dict:
        encoded = self._encode_block(texts)
        return encoded | self._decode_block(encoded["ids"])
