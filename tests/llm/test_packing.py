"""Test that sequence packing preserves every token, leaves no gaps and groups similar documents."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import frame, collect_sorted_rows, session_settings
from weirwatch.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from weirwatch.llm.queries import packed_pieces, build_packing_encoder


def expected_id_bytes(text: str | None) -> bytes:
    return np.array(reference_token_ids("byte_bpe_50k.json", text, 1), "<u4").tobytes()


def sort_and_validate_pieces(pieces_df, sequence_length: int) -> list:
    """Collect the pieces in sequence order and assert that they fill their sequences without gaps or overflow."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.fixture(scope="module")
def encoder():
    return build_packing_encoder()


def test_each_sample_corpus_token_is_packed_exactly_once(
    spark, sample_dir, sample_texts
):
    bytes_by_doc = {
        doc_id: expected_id_bytes(text) for doc_id, text in sample_texts.items()
    }
    token_counts = defaultdict(int)
    for piece in sort_and_validate_pieces(packed_pieces(spark, sample_dir), 2048):
        assert (piece.start, 4 * piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(bytes_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            bytes_by_doc[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(id_bytes) // 4 for doc_id, id_bytes in bytes_by_doc.items()
    }


def test_packs_edge_case_duplicate_and_long_documents_losslessly(spark, encoder):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (3, "one"),
        (3, "another"),
        (None, "no id"),
    ]
    reassembled = []
    for piece in sort_and_validate_pieces(
        pack_documents(frame(spark, DOCUMENTS_SCHEMA, rows), encoder, 50), 50
    ):
        if piece.start == 0:
            reassembled.append((piece.doc_id, bytearray()))
        reassembled[-1][1].extend(piece.ids)
    assert sorted(reassembled, key=str) == sorted(
        ((doc_id, bytearray(expected_id_bytes(text))) for doc_id, text in rows), key=str
    )


def test_layout_is_independent_of_partitioning_and_clusters_by_topic(spark, encoder):
    topics = ["ba ko li", "zu wex qi", "ph tr sch", "0 7 4"]
    docs = documents(
        spark, [generate_text(seed, 200, topics[seed % 4]) for seed in range(300)]
    )
    pieces = sort_and_validate_pieces(pack_documents(docs, encoder), 2048)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sort_and_validate_pieces(pack_documents(docs.repartition(5), encoder), 2048)
            == pieces
        )
    small_ranges_df = pack_documents(docs, encoder, range_tokens=8000)
    assert (
        small_ranges_df.rdd.getNumPartitions() > 8
        and sort_and_validate_pieces(small_ranges_df, 2048) == pieces
    )
    topic_order = [piece.doc_id % 4 for piece in pieces if piece.start == 0]
    assert sum(prev == curr for prev, curr in pairwise(topic_order)) > 0.85 * len(
        topic_order
    )


@pytest.mark.parametrize(("words", "padded"), [(7, [8]), (11, [8, 4]), (10, [8, 8])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, words, padded
):
    pieces_df = pack_documents(documents(spark, [" a" * words]), encoder, 8)
    sequences = [
        ids
        for _, ids in collect_sorted_rows(
            assemble_sequences(pieces_df, 300, 8), "sequence_id", "ids"
        )
    ]
    assert [len(ids) // 4 for ids in sequences] == padded
    assert b"".join(sequences) == expected_id_bytes(" a" * words) + (300).to_bytes(
        4, "little"
    ) * (sum(padded) - words - 1)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
