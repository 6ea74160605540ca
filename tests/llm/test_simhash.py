"""SimHash groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_text,
    split_words,
)
from tests.support import frame, override_group_limit, collect_sorted_rows
from weirwatch.llm.queries import simhash_groups
from weirwatch.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
    with_simhash,
)


def plain_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.uint64([xxh64_intdigest(shingle, 42) for shingle in shingles])
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_groups(fingerprints: dict, max_distance: int = 4) -> dict:
    pairs = combinations(fingerprints.items(), 2)
    return reference_connected_components(
        fingerprints,
        ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance),
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: plain_simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = reference_groups(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in groups.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sample_texts
    ]
    assert collect_sorted_rows(simhash_groups(spark, sample_dir)) == expected


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "five words give a tie",
        generate_text(1, 130_000),
        "same " * 70_000,
    ]
    actual = collect_sorted_rows(
        with_simhash(documents(spark, texts)), "doc_id", "simhash"
    )
    assert [simhash % 2**64 for _, simhash in actual] == [
        plain_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "route_bytes"), [(4, 1), (4, 2), (4, 4), (2, 3), (7, 0)]
)
def test_clusters_match_brute_force_across_index_configurations(
    spark, max_distance, route_bytes
):
    rng, values = random.Random(max_distance), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(8):
            # Flip each bit in a different byte, which is the worst case for the count filter.
            for byte_index in rng.sample(
                range(8), rng.choice([max_distance, max_distance, max_distance + 1])
            ):
                value ^= 1 << 8 * byte_index + rng.randrange(8)
            values.add(value)
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in values}
    fingerprints_df = frame(spark, "simhash BIGINT", zip(signed_to_unsigned))
    labels = cluster_fingerprints(
        fingerprints_df, max_distance, block_rows=2, route_bytes=route_bytes
    ).collect()
    assert reference_connected_components(
        signed_to_unsigned, labels
    ) == reference_groups(signed_to_unsigned, max_distance)


def test_large_groups_of_exact_and_near_duplicates_are_not_split(spark):
    original = generate_text(2, 300)
    texts = (
        [original] * 150
        + [f"{original} {generate_text(seed, 4)}" for seed in range(150)]
        + [generate_text(3, 50), None, ""]
    )
    with override_group_limit(spark, 60):
        actual = collect_sorted_rows(
            near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
        )
    assert dict(actual) == reference_groups(dict(enumerate(map(plain_simhash, texts))))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
        (8, None),
        (7, " "),
    ]
    docs_df = frame(spark, DOCUMENTS_SCHEMA, rows)
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id", "text") == [
        (None, text_b),
        (3, text_a),
        (5, text_c),
        (7, " "),
    ]


def test_rejects_max_distance_too_large_to_guarantee_a_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        cluster_fingerprints(frame(spark, "simhash BIGINT", []), max_distance=8)
