"""Word-level probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia").

The root is a unigram model with add-0.5 smoothing. The tree is built level by level from frequent
contexts. Each context stores discounted probabilities for the tokens that follow it at least
``min_token_count`` times. The remaining probability mass is distributed over all other tokens by backing
off to the parent, which is the context without its first word. A context is retained if its distribution
diverges significantly from its parent's, or if it is a suffix of a longer retained context. Each token
is scored using the longest retained context that precedes it.

The tree is stored as a table that grows with the corpus; all thresholds are absolute. Words and n-grams
are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.columns import union_by_name
from weirwatch.llm.batches import (
    binary_array,
    lengths_to_offsets,
    segment_sums,
    slice_by_budget,
    iter_text_blocks,
    sanitize_text,
    with_block_results,
)
from weirwatch.llm.key_filter import KeyFilter
from weirwatch.llm.key_sums import sum_lookup_values
from weirwatch.llm.pair_counts import PairCounts, find_frequent_pairs
from weirwatch.llm.word_hashes import hash_words
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.session import save_frame, scratch_space, ship_package

MAX_DEPTH = 3
MIN_TOKEN_COUNT = 3
HEAD_ROWS = 2_000_000

_DISCOUNT = 0.75
# Lookups are hash-partitioned into enough passes to keep each shuffle below this many keys per token.
_LOOKUPS_PER_TOKEN = 0.25
# N-grams that occur less than once in this many tokens are rarely seen by a task, so are not worth broadcasting.
_TOKENS_PER_HEAD_USE = 2_000_000
# A text block has at most about one distinct word per this many bytes. Only used to size the word count buckets.
_BYTES_PER_DISTINCT_WORD = 16
# Hashing temporarily allocates dozens of bytes per token, so blocks are processed in windows of this size.
_WINDOW_BYTES = 256 * 1024
_WINDOW_TOKENS = 32 * 1024
_ROOT_HASH = 0
# Arbitrary hash for the end-of-text token, which is also the initial context of the next text.
_END_TOKEN_HASH = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class SuffixTree:
    """A trained tree, stored as one row per n-gram, with the token counts of its training corpus.

    Each row of ``grams`` holds the n-gram hash ``gram``, its count ``n``, an ``is_token`` flag and a
    ``weight``. The weights of all n-grams in a text sum to the log10 likelihood ratio between the
    longest-context model and the root, because the parent terms cancel along each context's path.
    """

    grams: DataFrame
    depth: int
    train_tokens: int
    distinct_tokens: int


class _TreeLevel(NamedTuple):
    """The contexts at one depth and their frequent next tokens."""

    followers: DataFrame
    nodes: DataFrame


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_context_count: int | None = None,
    min_token_count: int = MIN_TOKEN_COUNT,
    penalty: float = 0.5,
) -> SuffixTree:
    """Train a suffix tree on all of ``docs``, with one pass per level. Rows are not deduplicated.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each. A context
    stores every token that follows it at least ``min_token_count`` times. A context with count n passes the
    divergence test if n times its Kullback-Leibler divergence from its parent exceeds ``penalty`` times
    ln(n) per stored token; 0.5 corresponds to the Bayesian information criterion.

    ``min_context_count`` defaults to ``min_token_count``, so every context that could store a token is tested.
    """
    if min_context_count is None:
        min_context_count = min_token_count
    if not 1 <= min_token_count <= min_context_count:
        raise ValueError("min_token_count must be from 1 to min_context_count")
    ship_package(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    is_frequent = F.col("n") >= min_token_count
    with scratch_space(docs.sparkSession) as save:
        vocabulary = followers = save(_count_unigrams(docs))
        total_tokens, vocab_size = vocabulary.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        smoothed = vocabulary.withColumn(
            "p", (F.col("n") + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
        )
        levels = []
        for depth in range(1, max_depth + 1):
            contexts = _extend_contexts(
                followers.where(F.col("n") >= min_context_count), depth
            )
            if not (occurrences := contexts.agg(F.sum("seen")).first()[0]):
                break
            context_filter = docs.sparkSession.sparkContext.broadcast(
                KeyFilter.of(contexts, "context")
            )
            counts = save(
                find_frequent_pairs(
                    texts,
                    partial(_count_next_tokens, depth, context_filter),
                    min_token_count,
                    occurrences,
                )
            )
            context_filter.destroy()
            parent_probs = (
                smoothed.where(is_frequent)
                .select("context", "token", "p")
                .toDF("parent", "token", "parent_p")
            )
            # Avoid forcing a broadcast per level: they would accumulate on every executor until garbage collected.
            counts_with_context = skewed_lookup_join(
                counts, contexts, "context", salt="token"
            )
            followers = save(
                counts_with_context.join(parent_probs, ["parent", "token"])
            )
            levels.append(
                _TreeLevel(followers, save(_compute_node_stats(followers, penalty)))
            )
            smoothed = followers.withColumn("p", _discounted_probability())

        unigrams = vocabulary.select("token", "n", F.lit(0.0), F.lit(True)).toDF(
            "gram", "n", "weight", "at_root"
        )
        ngrams = (
            union_by_name([unigrams, *_retained_weights(levels, save)])
            .groupBy("gram")
            .agg(
                F.max("n").alias("n"),
                (F.count("at_root") > 0).alias("is_token"),
                F.sum("weight").alias("weight"),
            )
        )
        return SuffixTree(
            save(ngrams, keep=True), len(levels), total_tokens, vocab_size
        )


def score_texts(
    docs: DataFrame, tree: SuffixTree, head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row; other columns are ignored.

    ``score`` is the text's log10 probability, and ``base_score`` is the same under the root unigram model.
    ``n_known`` counts the in-vocabulary tokens. An empty text consists of the end token only. A tree
    trained on an empty corpus scores every text as 0.

    Up to ``head_rows`` of the most frequent n-grams are looked up map-side. Only rarer n-grams that
    pass a Bloom filter are joined to the tree, so frequent words are never shuffled.
    """
    is_head = F.col("n") >= max(
        _min_head_count(tree.grams, head_rows),
        tree.train_tokens // _TOKENS_PER_HEAD_USE,
    )
    is_token = F.col("is_token").cast("int")
    value_cols = [
        is_token.alias("known"),
        (is_token * F.log10(2 * F.col("n") + 1)).alias("base"),
        F.col("weight"),
    ]
    head = tree.grams.where(is_head).select("gram", *value_cols).toArrow()
    tail = tree.grams.where(~is_head).select("gram", *value_cols)
    lookup = _FrequentNgramLookup(
        head.combine_chunks(), KeyFilter.of(tree.grams, "gram"), tree.depth
    )

    schema = "n_tokens long, known double, base double, weight double, n_pending long, pending binary"
    partial_scores = with_block_results(
        docs.select("doc_id", "text"), sanitize_text(), lookup.sum_up, schema
    )
    partial_scores = save_frame(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    tail_sums = _sum_tail_lookups(partial_scores, tail)
    known, base, weight = (
        F.col(name) + F.coalesce(f"more_{name}", F.lit(0.0))
        for name in tail.columns[1:]
    )
    base += F.col("n_tokens") * math.log10(
        0.5 / (tree.train_tokens + 0.5 * (tree.distinct_tokens + 1))
    )
    score_cols = base.alias("base_score"), (base + weight).alias("score")
    return partial_scores.join(tail_sums, "row", "left").select(
        "doc_id", "n_tokens", known.cast("long").alias("n_known"), *score_cols
    )


def _sum_tail_lookups(partial_scores: DataFrame, tail: DataFrame) -> DataFrame:
    """Sum each value column of ``tail`` over the ``pending`` n-grams of each ``row``, as ``more_<column>``."""
    lookups_per_token = (
        partial_scores.agg(F.sum("n_pending") / F.sum("n_tokens")).first()[0] or 0
    )
    num_passes = 1 + int(lookups_per_token / _LOOKUPS_PER_TOKEN)
    sums = sum_lookup_values(
        partial_scores.withColumnRenamed("pending", "keys"), tail, num_passes
    )
    return sums.withColumnsRenamed({name: f"more_{name}" for name in tail.columns[1:]})


def _extend_context_hash(context_col: str) -> Column:
    """Return the hash of a context with ``token`` appended. Must match :func:`_iter_ngram_hashes`."""
    return (
        F.shiftleft(context_col, 1)
        .bitwiseOR(F.shiftrightunsigned(context_col, 63))
        .bitwiseXOR(F.col("token"))
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes of ``texts``, including end tokens, and the per-text offsets."""
    chunks = [
        hash_words(texts[chunk])
        for chunk in slice_by_budget(pc.binary_length(texts).to_numpy(), _WINDOW_BYTES)
    ]
    tokens = np.concatenate(
        [np.insert(hashes, offsets[1:], _END_TOKEN_HASH) for hashes, offsets in chunks]
    )
    return tokens, lengths_to_offsets(
        np.concatenate([np.diff(offsets) + 1 for _, offsets in chunks])
    )


def _iter_ngram_hashes(
    tokens: np.ndarray, max_length: int
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each window's start and the hashes of the n-grams of length 0 to ``max_length`` ending at each position.

    Each array starts one position before its window to include the context of the window's first token.
    """
    for start in range(0, len(tokens), _WINDOW_TOKENS):
        prefix = tokens[np.arange(start - max_length, start) % len(tokens)]
        window = np.concatenate([prefix, tokens[start : start + _WINDOW_TOKENS]])
        ngram_hashes = [np.full_like(window, _ROOT_HASH)]
        for _ in range(max_length):
            context_hashes = np.roll(ngram_hashes[-1], 1)
            ngram_hashes.append(
                (context_hashes << np.uint64(1) | context_hashes >> np.uint64(63))
                ^ window
            )
        yield start, [hashes[max_length - 1 :] for hashes in ngram_hashes]


def _extend_contexts(followers: DataFrame, depth: int) -> DataFrame:
    """Build the next level's contexts by appending each token to its context. End tokens only extend the root."""
    if depth == 1:
        return followers.select("token", F.lit(_ROOT_HASH).cast("long"), "n").toDF(
            "context", "parent", "seen"
        )
    within_text = followers.where(F.col("token") != _END_TOKEN_HASH)
    return within_text.select(
        _extend_context_hash("context"), _extend_context_hash("parent"), "n"
    ).toDF("context", "parent", "seen")


def _count_unigrams(docs: DataFrame) -> DataFrame:
    """Return ``(context, token, n)`` for every distinct token, with the root as the context."""
    estimated_words = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_DISTINCT_WORD
    return find_frequent_pairs(
        docs.select(sanitize_text().alias("text")),
        partial(_count_next_tokens, 0, None),
        1,
        estimated_words,
    )


def _count_next_tokens(
    depth: int, contexts: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[PairCounts]:
    """Yield per-block (context, next token) counts for the contexts of length ``depth`` that pass the filter."""

    def iter_pairs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, ngram_hashes in _iter_ngram_hashes(
            _hash_tokens(texts)[0], max(depth, 1)
        ):
            context_hashes = ngram_hashes[depth][:-1]
            next_tokens = ngram_hashes[1][1:]
            matches = contexts.value.passing(context_hashes) if depth else slice(None)
            yield context_hashes[matches], next_tokens[matches]

    for block in iter_text_blocks(batches):
        context, token = (
            np.concatenate(hashes).view(np.int64)
            for hashes in zip(*iter_pairs(block["text"]))
        )
        yield PairCounts(context, token, np.ones_like(token)).summed()


def _discounted_probability() -> Column:
    """Return P(token | context) with absolute discounting."""
    return (F.col("n") - _DISCOUNT) / F.col("seen")


def _compute_node_stats(followers: DataFrame, penalty: float) -> DataFrame:
    """Compute each context's backoff weight and whether it passes the divergence test."""
    p = _discounted_probability()
    parent_p = F.col("parent_p")
    context_count = F.col("seen")
    back_off = (1 - F.sum(p)) / (1 - F.sum(parent_p))
    divergence = F.sum(p * F.log(p / parent_p)) + (1 - F.sum(p)) * F.log(back_off)
    is_retained = context_count * divergence > penalty * F.log(context_count) * F.count(
        "*"
    )
    return followers.groupBy("context", "parent", "seen").agg(
        back_off.alias("back_off"), is_retained.alias("retained")
    )


def _retained_weights(
    levels: list[_TreeLevel], save: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield ``(gram, n, weight)`` for the retained contexts and their stored tokens, deepest level first."""
    retained_nodes, back_off = None, F.col("back_off")
    for followers, nodes in reversed(levels):
        if retained_nodes is not None:
            parents = retained_nodes.select(
                F.col("parent").alias("context"), F.lit(True).alias("has_child")
            ).distinct()
            nodes = nodes.join(parents, "context", "left").withColumn(
                "retained", F.coalesce("has_child", "retained")
            )
        retained_nodes = save(nodes.where("retained"))
        yield retained_nodes.select("context", "seen", F.log10(back_off)).toDF(
            "gram", "n", "weight"
        )
        retained_followers = skewed_lookup_join(
            followers,
            retained_nodes.select("context", "back_off"),
            "context",
            salt="token",
        )
        weight = F.log10(_discounted_probability() / (back_off * F.col("parent_p")))
        yield retained_followers.select(
            _extend_context_hash("context"), "n", weight
        ).toDF("gram", "n", "weight")


def _min_head_count(ngrams: DataFrame, head_rows: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``head_rows`` n-grams."""
    cumulative_rows = 0
    for bit_length, count in sorted(
        ngrams.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True
    ):
        cumulative_rows += count
        if cumulative_rows > head_rows:
            return 2**bit_length
    return 1


@dataclass(frozen=True)
class _FrequentNgramLookup:
    """Sums the matching ``head`` rows for each text and collects the remaining n-grams that may be in the tree."""

    head: pa.Table
    in_tree: KeyFilter
    depth: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.head["gram"].to_numpy())

    @cached_property
    def _gains(self) -> dict[str, np.ndarray]:
        """The value columns of ``head``, each with a trailing zero so that a lookup miss (index -1) adds nothing."""
        return {
            name: np.append(self.head[name].to_numpy(), 0.0)
            for name in self.head.column_names[1:]
        }

    def sum_up(self, texts: pa.Array) -> dict:
        tokens, offsets = _hash_tokens(texts)
        sums = {name: np.zeros(len(texts)) for name in self._gains}
        miss_counts = np.zeros(len(texts), np.int64)
        missed_ngrams = []
        for start, ngram_hashes in _iter_ngram_hashes(tokens, self.depth + 1):
            ngrams, ngram_offsets = self._candidates(
                [hashes[1:] for hashes in ngram_hashes[1:]], offsets - start
            )
            head_indices = self._index.get_indexer(ngrams)
            for name, values in self._gains.items():
                sums[name] += segment_sums(values[head_indices], ngram_offsets)
            miss_indices = np.flatnonzero(head_indices < 0)
            miss_counts += np.diff(np.searchsorted(miss_indices, ngram_offsets))
            missed_ngrams.append(ngrams[miss_indices])
        pending = binary_array(
            np.concatenate(missed_ngrams), lengths_to_offsets(miss_counts)
        )
        return {
            "n_tokens": np.diff(offsets),
            **sums,
            "n_pending": miss_counts,
            "pending": pending,
        }

    def _candidates(
        self, ngram_hashes: list[np.ndarray], offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's n-grams that pass the Bloom filter, ordered by position, and the per-text offsets."""
        is_candidate = np.zeros((len(ngram_hashes[0]), len(ngram_hashes)), bool)
        indices = np.arange(len(is_candidate))
        for length, hashes in enumerate(ngram_hashes):
            # An n-gram can only be in the tree if its (n-1)-gram suffix is too.
            indices = indices[self.in_tree.passing(hashes[indices])]
            is_candidate[indices, length] = True
        indices = np.flatnonzero(is_candidate)
        ngrams = np.stack(ngram_hashes, axis=1).ravel()[indices].view(np.int64)
        return ngrams, np.searchsorted(indices, offsets * len(ngram_hashes))
