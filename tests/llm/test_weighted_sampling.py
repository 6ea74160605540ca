"""The collision rate of weighted fingerprints estimates the generalised Jaccard similarity."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import frame, get_physical_plan, collect_sorted_rows
from weirwatch.llm.weighted_sampling import (
    estimate_jaccard_similarity,
    weighted_fingerprints,
)

WEIGHTS = [
    ({"a": 1, "b": 1, "c": 1}, {"a": 1, "b": 1, "d": 1}),
    ({"a": 1}, {"a": 2}),
    ({"a": 9, "b": 1}, {"a": 1, "b": 9}),
    ({"a": 40, "b": 7, "c": 1}, {"a": 33, "b": 7, "d": 3}),
    ({"a": 3}, {"b": 3}),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rows = [
        (case_index, side, " ".join(Counter(weights).elements()))
        for case_index, pair in enumerate(WEIGHTS)
        for side, weights in zip(("one", "other"), pair)
    ]
    num_samples = 8192
    fingerprints_df = weighted_fingerprints(
        frame(spark, "n INT, side STRING, text STRING", rows),
        ["n", "side"],
        num_samples,
    )
    pairs_df = (
        fingerprints_df.groupBy("n")
        .pivot("side", ["one", "other"])
        .agg(F.first("fingerprint"))
    )
    for case_index, collision_rate in collect_sorted_rows(
        pairs_df, "n", estimate_jaccard_similarity(F.col("one"), F.col("other"))
    ):
        left_counts, right_counts = map(Counter, WEIGHTS[case_index])
        similarity = (left_counts & right_counts).total() / (
            left_counts | right_counts
        ).total()
        assert collision_rate == pytest.approx(
            similarity,
            abs=4 * math.sqrt(similarity * (1 - similarity) / num_samples) + 1e-3,
        )


def test_fingerprint_depends_only_on_word_counts_of_full_text(spark):
    long_text = generate_text(1, 100_000)
    texts = [*EDGE_CASE_TEXTS, "words\ntwo", long_text, long_text + " extra" * 100_000]
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(
            weighted_fingerprints(documents(spark, texts))
        )
    ]
    first_match_indices = [
        fingerprints.index(fingerprint) for fingerprint in fingerprints
    ]
    assert first_match_indices == [0, 0, 0, 3, 4, 5, 5, 7, 8, 9, 10, 11, 4, 13, 14]
    assert len(set(map(len, fingerprints))) == 1


def test_deduplicates_identical_rows_without_python_udfs(spark):
    fingerprints_df = weighted_fingerprints(
        frame(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (1, "b"), (None, "a")])
    )
    assert collect_sorted_rows(fingerprints_df, "doc_id") == [(None,), (1,), (1,)]
    assert "Python" not in get_physical_plan(fingerprints_df)


def test_similarity_is_null_for_fingerprints_of_different_lengths(spark):
    pairs_df = frame(
        spark,
        "one STRING, other STRING",
        [("00aa11bb", "00aa"), (None, "00aa"), ("00aa11bb", "00aa11bc")],
    )
    assert collect_sorted_rows(
        pairs_df, estimate_jaccard_similarity(F.col("one"), F.col("other"))
    ) == [(None,), (None,), (0.5,)]
