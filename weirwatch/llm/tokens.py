"""Tokenize text with the ``tokenizers`` library, caching token ids to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from weirwatch.llm.batches import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    slice_by_budget,
)

_CACHE_BYTES = 48 * 1024 * 1024
_ENCODE_BATCH_SIZE = 64 * 1024
# Bytes that may start a whitespace character in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))
_PROBE_TEXT = "One of the ones,  we'll say: it's 1,024.\n\n In the\tU.S.A., Crème brûlée!? And so on... (e.g. x.y) "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    Special token strings in the input are treated as ordinary text. The tokenizer file is read at
    construction and serialized with the encoder, so executors do not need a copy.

    Texts are split into pieces before each word and before its trailing punctuation or line break, where
    word-based pre-tokenizers split anyway, and the token ids of each piece are cached. Splitting is
    disabled if it changes how the tokenizer encodes a probe text.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self._cache = _PieceCache(self.id_type)
        data, offsets = byte_view(pa.array([_PROBE_TEXT]))
        piecewise_ids = (
            self._encode_anew(binary_array(data, _piece_offsets(data, offsets)))
            .flatten()
            .to_pylist()
        )
        self._may_cut = (
            piecewise_ids
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets."""
        data, offsets = byte_view(texts)
        split_offsets = (
            _piece_offsets(data, offsets) if self._may_cut else np.unique(offsets)
        )
        pieces = binary_array(data, split_offsets).dictionary_encode()
        ids = self._cache.ids_of(pieces.dictionary, self._encode_anew).take(
            pieces.indices
        )
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)]
        return np.insert(
            ids.flatten().to_numpy(), token_offsets[1:], self.end_id
        ), token_offsets + np.arange(len(token_offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode_anew(self, pieces: pa.Array) -> pa.ListArray:
        ids, lengths = [], []
        for chunk in slice_by_budget(
            pc.binary_length(pieces).to_numpy(), _ENCODE_BATCH_SIZE
        ):
            words = pieces[chunk].cast(pa.string()).to_pylist()
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.id_type))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )


class _PieceCache:
    """Caches token ids by piece. Lookups binary-search the sorted hashes, then compare bytes to confirm a hit."""

    def __init__(self, id_type: np.dtype):
        # The empty piece is a sentinel with the maximum hash, so every search returns a valid index.
        self._pieces = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.from_numpy_dtype(id_type)))
        self._hashes = np.uint64([2**64 - 1])
        self._slots = np.int32([0])

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct ``pieces``, calling ``encode`` only for cache misses."""
        self._make_room()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, pieces.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(pieces),
        )
        order = np.argsort(hashes)
        slots = np.empty(len(pieces), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        slots[order] = self._slots[positions]
        is_miss = pc.not_equal(self._pieces.take(slots), pieces).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_pieces = pieces.filter(is_miss)
            is_miss_sorted = is_miss[order]
            slots[is_miss] = len(self._pieces) + np.arange(len(new_pieces))
            self._ids = pa.concat_arrays([self._ids, encode(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._hashes = np.insert(
                self._hashes, positions[is_miss_sorted], hashes[order[is_miss_sorted]]
            )
            self._slots = np.insert(
                self._slots, positions[is_miss_sorted], slots[order[is_miss_sorted]]
            )
        return self._ids.take(slots)

    def _make_room(self) -> None:
        # Frequent pieces tend to be cached first, so evict the newer half when the cache is full.
        while self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            new_size = len(self._pieces) // 2
            keep_mask = self._slots < new_size
            self._pieces, self._ids = self._pieces[:new_size], self._ids[:new_size]
            self._hashes, self._slots = self._hashes[keep_mask], self._slots[keep_mask]


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    line_ends = np.flatnonzero((data[1:] == ord("\n")) | (data[1:] == ord("\r")))
    is_boundary[line_ends[_IS_VISIBLE[data[line_ends]]] + 1] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
