"""The distributed suffix tree matches a reference implementation built and traversed token by token."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows
from weirwatch.llm.batches import BLOCK_BYTES
from weirwatch.llm.key_filter import KeyFilter
from weirwatch.llm.queries import language_model_scores
from weirwatch.llm.suffix_tree import (
    _FrequentNgramLookup,
    score_texts,
    train_suffix_tree,
)

END_TOKEN = b" "


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3, min_context_count=3, min_token_count=3):
        self.depth = depth
        self.follows = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.follows[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.follows.items()
        }
        self.listed = {}
        self.back_off = {}
        self.states = {()}
        for context in sorted(
            (
                c
                for c, context_count in self.totals.items()
                if c and context_count >= min_context_count
            ),
            key=len,
        ):
            frequent_tokens = {
                token
                for token, count in self.follows[context].items()
                if count >= min_token_count
            }
            self.listed[context] = frequent_tokens
            prob_pairs = [
                (self.probability(token, context), self.probability(token, context[1:]))
                for token in frequent_tokens
            ]
            remaining_mass = 1 - sum(p for p, _ in prob_pairs), 1 - sum(
                q for _, q in prob_pairs
            )
            self.back_off[context] = remaining_mass[0] / remaining_mass[1]
            kl_divergence, context_count = (
                sum(p * math.log(p / q) for p, q in [*prob_pairs, remaining_mass]),
                self.totals[context],
            )
            if context_count * kl_divergence > 0.5 * math.log(context_count) * len(
                frequent_tokens
            ):
                self.states.update(context[start:] for start in range(len(context)))

    def steps(self, text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, token, context) -> float:
        count = self.follows[context][token]
        if not context:
            return (count + 0.5) / (self.totals[()] + 0.5 * (len(self.follows[()]) + 1))
        if token in self.listed[context]:
            return (count - 0.75) / self.totals[context]
        return self.back_off[context] * self.probability(token, context[1:])

    def longest_state(self, history):
        return next(
            history[start:]
            for start in range(len(history) + 1)
            if history[start:] in self.states
        )

    def score(self, text) -> tuple:
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.follows[()] for _, token in steps),
            sum(math.log10(self.probability(token, ())) for _, token in steps),
            sum(
                math.log10(self.probability(token, self.longest_state(history)))
                for history, token in steps
            ),
        )


def test_sample_corpus_matches_reference_and_beats_unigram_baseline(
    spark, sample_dir, sample_texts
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in sample_texts
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in sample_texts.items() if not held_out[doc_id]]
    )
    scores = {doc_id: reference.score(text) for doc_id, text in sample_texts.items()}
    actual = language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, held_out[doc_id], *score[:2], reference.totals[()], *score[2:])
            for doc_id, score in scores.items()
        ],
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_deep_contexts_and_edge_case_texts_match_reference_for_any_head_rows(spark):
    # The token after "b c" depends only on the word before "b c".
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(seed, 30, 'x y')} a b c d e b c f" for seed in range(60)),
    ]
    reference = ReferenceSuffixTree(
        training_texts, min_context_count=4, min_token_count=2
    )
    assert (b"a", b"b", b"c") in reference.states and set(
        reference.back_off
    ) - reference.states
    for state in reference.states:
        assert sum(
            reference.probability(token, state)
            for token in [*reference.follows[()], b"unseen"]
        ) == pytest.approx(1)

    tree = train_suffix_tree(
        documents(spark, training_texts), min_context_count=4, min_token_count=2
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a b c d", "a b c f", "unseen a b c d " * 20_000]
        ),
        (None, "x"),
        (3, "one"),
    ]
    for head_rows in (0, 12, 10**6):
        actual = score_texts(
            frame(spark, DOCUMENTS_SCHEMA, rows), tree, head_rows
        ).collect()
        assert_same_rows(
            actual, [(doc_id, *reference.score(text)) for doc_id, text in rows]
        )


def test_context_at_minimum_count_predicts_next_token(spark):
    training_texts = ["a b c d", "e b c f"] * 3 + [generate_text(1, 500, "x y")]
    texts = ["a b c d", "a b c f"]
    reference = ReferenceSuffixTree(training_texts)
    tree = train_suffix_tree(documents(spark, training_texts))
    actual = sorted(score_texts(documents(spark, texts), tree).collect())
    assert actual[0].score > actual[0].base_score + 3
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)]
    )


def test_next_token_is_not_pruned_when_parent_probability_is_similar(spark):
    tree = train_suffix_tree(documents(spark, ["a b"] * 97 + ["a c"] * 3), max_depth=1)
    # P("a" | start) * P("c" | "a") * P(end | "c")
    expected = math.log10(99.25 / 100 * 2.25 / 100 * 2.25 / 3)
    assert score_texts(documents(spark, ["a c"]), tree).first().score == pytest.approx(
        expected
    )


def test_tree_trained_on_empty_corpus_has_no_known_tokens(spark):
    tree = train_suffix_tree(documents(spark, []))
    assert collect_sorted_rows(score_texts(documents(spark, ["a b", None]), tree)) == [
        (0, 3, 0, 0, 0),
        (1, 1, 0, 0, 0),
    ]


def test_contexts_are_counted_and_scored_across_window_boundaries(spark):
    texts = [generate_text(seed, 70_001, "x y z") for seed in range(3)] + ["", "x"]
    reference = ReferenceSuffixTree(texts)
    docs_df = documents(spark, texts).coalesce(1)
    actual = score_texts(docs_df, train_suffix_tree(docs_df), head_rows=1000).collect()
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)]
    )


def test_block_scoring_peak_memory_is_under_three_times_result_size():
    text = generate_text(1, 400)
    texts = pa.array([text] * (BLOCK_BYTES // len(text)))
    match_all_filter = KeyFilter(np.full(2, 2**64 - 1, np.uint64))
    lookup = _FrequentNgramLookup(
        pa.table({"gram": [1], "weight": [0.0]}), match_all_filter, depth=3
    )
    tracemalloc.start()
    try:
        result = lookup.sum_up(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result["n_pending"].tolist() == [4 * 401] * len(texts)
    assert peak_bytes < 3 * result["pending"].nbytes


def test_training_does_not_force_broadcast_of_tree_levels(spark, monkeypatch):
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda _: pytest.fail("a level was sent whole to every executor"),
    )
    assert train_suffix_tree(documents(spark, ["a b"] * 5), max_depth=1).depth == 1
