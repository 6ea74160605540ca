"""Test that embedding deduplication has no false positives and high recall against an all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpora import reference_connected_components
from tests.support import frame, collect_sorted_rows
from weirwatch.llm.embedding_dedup import near_duplicate_vectors
from weirwatch.llm.quantization import fit_quantizer, learn_rotation, l2_normalize_rows
from weirwatch.llm.queries import embedding_groups

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def make_vectors_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return frame(
        spark,
        VECTORS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def reference_dedup_results(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = l2_normalize_rows(vectors)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]


def test_sample_vectors_match_brute_force(spark, sample_dir):
    embeddings_pdf = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    expected = reference_dedup_results(
        np.stack(embeddings_pdf.embedding).astype(float),
        embeddings_pdf.label.to_numpy(),
    )
    assert collect_sorted_rows(embedding_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize("shared_offset", [0, 2], ids=["spread", "in a narrow cone"])
def test_recall_at_threshold_with_quantizer_fit_on_sample(spark, shared_offset):
    rng = np.random.default_rng(1)
    anchors = l2_normalize_rows(rng.normal(shared_offset, size=(1200, 48)))
    orthogonal = rng.normal(size=(1200, 48))
    orthogonal = l2_normalize_rows(
        orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(1200) < 1000, 0.980001, 0.979999)[:, None]
    vectors = np.vstack(
        [anchors, 3 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    labels = np.zeros(2400, int)
    actual = np.array(
        collect_sorted_rows(
            near_duplicate_vectors(
                make_vectors_df(spark, vectors, labels), sample_rows=500
            )
        )
    )[:, 1]
    expected = np.array(reference_dedup_results(vectors, labels))[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


def test_counts_each_edge_once_with_skewed_bucket_and_exact_duplicates(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + rng.normal(scale=0.01, size=(120, 16))
    vectors = np.vstack(
        [rng.normal(size=(150, 16)), cluster, cluster[:10], cluster[:10]]
    )
    labels = np.arange(len(vectors)) % 2
    result_df = near_duplicate_vectors(
        make_vectors_df(spark, vectors, labels), block_rows=16
    )
    assert collect_sorted_rows(result_df) == reference_dedup_results(vectors, labels)


def test_invalid_vectors_are_singletons_and_transitive_matches_share_component(spark):
    def make_vector(degrees: float, magnitude: float = 1.0) -> list[float]:
        return [
            magnitude * math.cos(math.radians(degrees)),
            magnitude * math.sin(math.radians(degrees)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        (make_vector(0), None),
        (make_vector(0), None),
    ]
    singletons += [(make_vector(0), 2), ([1.0, 0.0, 0.0], 1)]
    transitive_rows = [
        (100, make_vector(0, 1e300), 1),
        (101, make_vector(10), 1),
        (102, make_vector(20, 1e-300), 1),
    ]
    duplicate_rows = [
        (200, make_vector(90), 1),
        (200, make_vector(90), 1),
        (None, make_vector(91), 1),
    ]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(singletons)),
        *transitive_rows,
        *duplicate_rows,
    ]
    assert collect_sorted_rows(
        near_duplicate_vectors(frame(spark, VECTORS_SCHEMA, rows))
    ) == [
        (None, 2, 200, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        (100, 1, 100, True),
        (101, 2, 100, False),
        (102, 1, 100, False),
        *[(200, 2, 200, True)] * 2,
    ]


def test_training_reduces_quantization_error_and_bits_are_balanced():
    points = np.random.default_rng(3).normal(size=(2000, 8)) * np.arange(1, 9)
    before, after = (
        points @ learn_rotation(points, np.random.default_rng(0), iterations)
        for iterations in (0, 20)
    )
    assert (
        np.square(np.sign(after) - after).sum()
        < np.square(np.sign(before) - before).sum()
    )
    assert np.linalg.norm(after, axis=1) == pytest.approx(
        np.linalg.norm(points, axis=1)
    )
    codes = fit_quantizer(points + 3, 0.98, 0.99, 8).substrings(points + 3)
    assert np.bitwise_count(codes).mean(axis=0) == pytest.approx(4, abs=0.4)
