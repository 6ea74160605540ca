"""Language identification using prediction by partial matching (PPM, escape method C with exclusion).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context
in which it was observed, after an escape from each longer context. The statistics are frozen after
training, and a text is assigned to the language with the shortest code length. A text that is cheaper
to store as raw bytes than to encode in any language matches none of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import (
    BLOCK_BYTES,
    byte_view,
    segment_sums,
    iter_text_blocks,
    sanitize_text,
    with_block_results,
)
from weirwatch.llm.sampling import balanced_sample
from weirwatch.session import ship_package

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 16 * 1024 * 1024
MIN_SCORE = 0.5

# A context and its next byte are packed into one integer, with the most recent byte least significant.
_MAX_ORDER = 6
# Pad the context at the start of each text with a byte that never occurs in UTF-8.
_START_BYTE = 0xFF
# Fixed penalty on the raw-byte (unknown language) baseline, so one unusual word cannot cause a rejection.
_UNSEEN_BYTE_BITS = 32


class _CostTable(NamedTuple):
    """Lookup table of costs in bits, sorted by ascending key."""

    keys: np.ndarray
    bits: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that are present and their costs in bits (zero for missing keys)."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[indices] == keys
        return found, self.bits[indices] * found


class ContextTree:
    """Precomputed symbol and escape costs at each context depth for one language."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._symbols: list[_CostTable] = []
        self._escapes: list[_CostTable] = []
        for depth in range(order + 1):
            keys, key_indices = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            symbol_counts = np.bincount(key_indices, counts)
            contexts, context_indices, distinct_counts = np.unique(
                keys >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, symbol_counts) + distinct_counts
            # An escape excludes the context's bytes, which reduces the denominator at the next lower order.
            if depth == 0:
                remaining_mass = 1 - distinct_counts / 256
            else:
                excluded_counts = lower_order_counts[
                    np.searchsorted(self._symbols[-1].keys, _last_bytes(keys, depth))
                ]
                backoff_totals = lower_order_totals[
                    np.searchsorted(
                        self._escapes[-1].keys, _last_bytes(contexts, depth - 1)
                    )
                ]
                remaining_mass = (
                    1 - np.bincount(context_indices, excluded_counts) / backoff_totals
                )
            self._symbols.append(
                _CostTable(keys, np.log2(totals[context_indices] / symbol_counts))
            )
            self._escapes.append(
                _CostTable(contexts, np.log2(totals / distinct_counts * remaining_mass))
            )
            lower_order_counts = symbol_counts
            lower_order_totals = totals

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending_indices = np.flatnonzero(_last_bytes(ngrams, 1) != _START_BYTE)
        for depth in reversed(range(len(self._symbols))):
            keys = _last_bytes(ngrams[pending_indices], depth + 1)
            found, cost = self._symbols[depth].find(keys)
            bits[pending_indices] += cost
            pending_indices = pending_indices[~found]
            bits[pending_indices] += self._escapes[depth].find(keys[~found] >> 8)[1]
        bits[pending_indices] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language. Model size is bounded by the size of the training sample."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return exact code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngram_windows(texts, self.order):
            ngram_indices, unique_ngrams = pd.factorize(ngrams, sort=True)
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += segment_sums(
                    tree.code_lengths(unique_ngrams)[ngram_indices], offsets
                )
        return bits

    def predict(self, texts: pa.Array) -> dict:
        """Return the most likely language of each text and its posterior probability."""
        if not self.trees:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        bits = self.code_lengths(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        candidate_bits = np.column_stack(
            [bits, 8.0 * pc.binary_length(texts).to_numpy() + _UNSEEN_BYTE_BITS]
        )
        posterior = np.exp2(
            -np.logaddexp2.reduce(
                bits.min(axis=1, keepdims=True) - candidate_bits, axis=1
            )
        )
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }


def train_language_model(
    docs_df: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on rows with a ``lang`` and non-empty text.

    Samples about ``sample_bytes`` of whole texts, split evenly across languages. Duplicates count once.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    ship_package(docs_df.sparkSession)
    labeled_df = docs_df.where(F.col("text") != "").select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    counts = (
        balanced_sample(
            labeled_df, "lang", "text", F.octet_length("text"), sample_bytes
        )
        .mapInArrow(partial(_count_ngrams, order), "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {
        language: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy(), order)
        for language, rows in _group_by_language(counts)
    }
    return LanguageModel(order, trees)


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its posterior probability ``score`` under a uniform prior.

    The posterior includes a raw-byte baseline, so text in an unseen script, or encoded data, gets the
    closest language but a score near 0. Ties are broken alphabetically. If the text has no letters or
    the model has no languages, the prediction is ``und`` with a score of 0.
    """
    return with_block_results(
        docs_df, sanitize_text(), model.predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return rows, unchanged, predicted as one of ``languages`` (default: all trained) with at least ``min_score``."""
    predictions_df = identify_language(
        docs_df.select("text", F.struct("*").alias("row")), model
    )
    allowed_languages = set(model.trees if languages is None else languages) - {
        UNDETERMINED
    }
    return predictions_df.where(
        F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
    ).select("row.*")


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded windows of packed byte n-grams, along with the text offsets within each window."""
    data, offsets = byte_view(
        pc.binary_join_element_wise(
            bytes([_START_BYTE] * 7), texts.cast(pa.binary()), b""
        )
    )
    if len(data) < 8:
        return
    sliding_view = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    for start in range(0, len(sliding_view), BLOCK_BYTES):
        ngrams = _last_bytes(sliding_view[start : start + BLOCK_BYTES], order + 1)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for language in sorted(rows["lang"].unique().to_pylist()):
        yield language, rows.filter(pc.equal(rows["lang"], language))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        for language, rows in _group_by_language(block):
            for ngrams, _ in _iter_ngram_windows(rows["text"], order):
                unique_ngrams, counts = np.unique(
                    ngrams[_last_bytes(ngrams, 1) != _START_BYTE], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(unique_ngrams)),
                        "gram": unique_ngrams,
                        "n": counts,
                    }
                )
