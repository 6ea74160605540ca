"""Bag-of-subwords toxicity classifier (Joulin et al., "Bag of tricks for efficient text classification").

Each text is represented as a bag of words and character n-grams. Their embeddings are averaged and
passed through a linear softmax layer to produce a probability. An unseen misspelling still shares
most of its n-grams, and therefore most of its embeddings, with the original word.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    sanitize_text,
    with_block_results,
)
from weirwatch.llm.sampling import balanced_sample

THRESHOLD = 0.3
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 10 * 1024 * 1024

_NGRAM_LENGTHS = (3, 4, 5, 6)
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMBEDDING_DIM = 8
_EPOCHS = 60
_LEARNING_RATE = 0.3
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_PSEUDO_COUNT = 4
_MIN_LEARNING_RATE_SCALE = 1e-3
_MAX_ENTRIES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings of the hashed subwords in ``buckets``, and a softmax layer over (clean, toxic).

    All other subwords map to the zero vector. Model size is bounded by the number of hash buckets.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> dict:
        """Return the probability of the toxic class for each text."""
        words = Words.split(texts)
        word_indices, buckets = hash_subwords(words.distinct)
        word_margins = np.bincount(
            word_indices, self._margins[buckets], len(words.distinct)
        )
        subword_counts = np.bincount(word_indices, minlength=len(words.distinct))
        margin_sums, bag_sizes = (
            segment_sums(values[words.positions], words.offsets)
            for values in (word_margins, subword_counts)
        )
        return {
            "score": _toxic_probability(
                margin_sums / np.maximum(bag_sizes, 1), self.bias
            )
        }

    @cached_property
    def _margins(self) -> np.ndarray:
        """The toxic logit minus the clean logit per bucket. Averaging these equals projecting the mean embedding."""
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (self.weights[1] - self.weights[0])
        return margins


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``sample_rows`` documents and about ``sample_bytes`` of untruncated text, split
    evenly between the classes. Duplicates count once. If only one class is present, the model always
    predicts that class; with no examples, it predicts clean.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    sampled_labels = balanced_sample(
        valid_labels, "toxic", "doc_id", F.lit(1), sample_rows
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = balanced_sample(
        examples, "toxic", "text", F.octet_length("text"), sample_bytes
    ).toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("text", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. A text without words gets the model's prior."""
    return with_block_results(docs, sanitize_text(), model.scores, "score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each subword in ``words``.

    Hashing is case-insensitive, and non-alphanumeric characters are treated as word boundary markers.
    """
    lowercased = pc.utf8_lower(words)
    max_length = max(_NGRAM_LENGTHS)
    chars = np.frombuffer(
        f" {' '.join(lowercased.to_pylist())}{' ' * max_length}".encode("utf-32-le"),
        "<U1",
    )
    code_points = np.where(np.strings.isalnum(chars), chars.view("<u4"), 0)
    offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    char_to_word = offsets_to_segment_ids(offsets).astype(np.int32)
    char_count = offsets[-1]
    word_indices, buckets = [], []

    def add_subwords(indices: np.ndarray, hashes: np.ndarray) -> None:
        word_indices.append(indices)
        buckets.append((hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))

    ngram_hashes = np.zeros(char_count, np.uint64)
    within_word = np.ones(char_count, bool)
    for length in range(1, max_length + 1):
        ngram_hashes = (
            (ngram_hashes ^ ngram_hashes >> np.uint64(29))
            + code_points[length - 1 :][:char_count]
            + np.uint64(1)
        ) * _HASH_MULTIPLIER
        if length > 2:
            within_word &= code_points[length - 2 :][:char_count] != 0
        if length in _NGRAM_LENGTHS:
            add_subwords(char_to_word[within_word], ngram_hashes[within_word])
        if length == min(_NGRAM_LENGTHS):
            word_hashes = segment_sums(ngram_hashes * within_word, offsets)
            add_subwords(
                np.flatnonzero(word_hashes).astype(np.int32),
                word_hashes[word_hashes != 0] * _HASH_MULTIPLIER,
            )
    return np.concatenate(word_indices), np.concatenate(buckets)


def fit(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with full-batch Adam on the cross-entropy loss.

    Only a few words make a text toxic, and most subwords are noise that the model would overfit on a small
    sample. Each embedding's learning rate therefore grows with its subword's overrepresentation in toxic texts.
    """
    weights = (
        np.random.default_rng(0).normal(0, 0.5, (2, _EMBEDDING_DIM)).astype(np.float32)
    )
    if is_toxic.all() or not is_toxic.any():
        bias = np.log([1, 99] if is_toxic.any() else [99, 1])
        return ToxicityModel(
            np.zeros(0, np.int32), np.zeros((0, _EMBEDDING_DIM)), weights, bias
        )

    bags = _SubwordBags(texts)
    toxic_counts = bags.occurrences(is_toxic)
    clean_counts = bags.occurrences(~is_toxic)
    expected_counts = clean_counts * (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    log_ratio = np.log(
        (toxic_counts + _PSEUDO_COUNT) / (2 * expected_counts + _PSEUDO_COUNT)
    ).clip(min=0)
    lr_scale = (
        (log_ratio / log_ratio.max(initial=1e-9)) ** 3 + _MIN_LEARNING_RATE_SCALE
    ).astype(np.float32)

    embeddings = np.zeros((len(bags.buckets), _EMBEDDING_DIM), np.float32)
    bias = np.zeros(2, np.float32)
    optimizers = (
        _AdamOptimizer(embeddings, lr_scale[:, None]),
        _AdamOptimizer(weights),
        _AdamOptimizer(bias),
    )
    signs = np.float32([-1, 1])
    for _ in range(_EPOCHS):
        weight_diff = weights[1] - weights[0]
        errors = (
            _toxic_probability(bags.means(embeddings @ weight_diff), bias) - is_toxic
        ) / len(is_toxic)
        margin_grads = bags.spread(errors).astype(np.float32)
        gradients = (
            np.outer(margin_grads, weight_diff),
            np.outer(signs, margin_grads @ embeddings),
            signs * errors.sum(),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return ToxicityModel(bags.buckets, embeddings, weights, bias)


class _SubwordBags:
    """Bag-of-subwords features, factored into two sparse matrices: text-by-word and word-by-subword."""

    def __init__(self, texts: pa.Array):
        words = Words.split(texts)
        self._text_count = len(texts)
        self._word_count = len(words.distinct)
        flat_indices = (
            offsets_to_segment_ids(words.offsets) * self._word_count + words.positions
        )
        flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
        self._texts, self._words = np.divmod(flat_indices, self._word_count)
        self._owners, buckets = hash_subwords(words.distinct)
        is_used = np.zeros(1 << _BUCKET_BITS, bool)
        is_used[buckets] = True
        self.buckets = np.flatnonzero(is_used)
        self._subwords = (np.cumsum(is_used, dtype=np.int32) - 1)[buckets]
        subword_counts = np.bincount(self._owners, minlength=self._word_count)
        bag_sizes = np.bincount(
            self._texts, term_counts * subword_counts[self._words], len(texts)
        )
        self._shares = term_counts / np.maximum(bag_sizes, 1)[self._texts]

    def means(self, subword_values: np.ndarray) -> np.ndarray:
        """Average ``subword_values`` over each text's bag of subwords."""
        word_values = _scatter_add(
            subword_values, self._subwords, self._owners, self._word_count
        )
        return np.bincount(
            self._texts, self._shares * word_values[self._words], self._text_count
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Backpropagate ``text_values`` to the subwords. This is the transpose of :meth:`means`."""
        return self._by_subword(self._shares * text_values[self._texts])

    def occurrences(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each subword's occurrences in the texts selected by ``text_mask``, counting a word once per text."""
        return self._by_subword(text_mask[self._texts])

    def _by_subword(self, text_word_values: np.ndarray) -> np.ndarray:
        word_values = np.bincount(self._words, text_word_values, self._word_count)
        return _scatter_add(
            word_values, self._owners, self._subwords, len(self.buckets)
        )


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Sum ``values[sources]`` by target index, in chunks to keep temporary arrays small."""
    chunks = (
        slice(start, start + _MAX_ENTRIES_PER_CHUNK)
        for start in range(0, len(sources), _MAX_ENTRIES_PER_CHUNK)
    )
    return sum(
        (np.bincount(targets[chunk], values[sources[chunk]], size) for chunk in chunks),
        np.zeros(size),
    )


class _AdamOptimizer:
    """Adam optimizer that updates a single parameter array in place."""

    def __init__(self, params: np.ndarray, lr_scale: np.ndarray | float = 1.0):
        self._values = params
        self._rate = _LEARNING_RATE * lr_scale
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - _SQUARE_DECAY**self._steps)) + 1e-12
        self._values -= self._rate * self._mean / (1 - _MEAN_DECAY**self._steps) / scale


def _toxic_probability(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute the softmax probability of the toxic class from the difference between the two logits."""
    return np.exp(-np.logaddexp(0, bias[0] - bias[1] - margins))
