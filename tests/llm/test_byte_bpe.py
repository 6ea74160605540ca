"""Test that byte-level BPE matches a rank-based reference implementation and decodes losslessly."""

import base64
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame, collect_sorted_rows
from weirwatch.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from weirwatch.llm.queries import byte_bpe_round_trip
from weirwatch.llm.tokens import get_tokenizer_path

VOCABULARY = "byte_bpe_50k.tiktoken"


@cache
def ranks() -> dict[bytes, int]:
    lines = Path(get_tokenizer_path(VOCABULARY)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def merged(piece: str) -> list[int]:
    parts = [bytes([byte]) for byte in piece.encode()]
    while merges := [
        (ranks()[a + b], idx)
        for idx, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks()
    ]:
        idx = min(merges)[1]
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return [ranks()[part] for part in parts]


def reference_token_ids(text: str | None) -> list[int]:
    return [
        rank
        for piece in regex.findall(SPLIT_PATTERN, text or "")
        for rank in merged(piece)
    ]


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    def compute_count_and_digests(text: str) -> tuple:
        token_ids = reference_token_ids(text)
        return len(token_ids), *(
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, token_ids)), text)
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample_texts.items()
    ]
    assert collect_sorted_rows(byte_bpe_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("segment_chars", [1, 7, 50_000])
def test_token_ids_and_round_trip_are_independent_of_segment_size(spark, segment_chars):
    codec = ByteBpe(get_tokenizer_path(VOCABULARY), segment_chars)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    actual = collect_sorted_rows(
        codec.decode(codec.encode(documents(spark, texts))), "doc_id", "ids", "decoded"
    )
    assert actual == [
        (doc_id, reference_token_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_round_trips_long_runs_without_safe_split_point(spark):
    docs = documents(spark, [f"a{' ' * 1_200_000}b", "ab" * 300_000])
    round_trip_df = ByteBpe(get_tokenizer_path(VOCABULARY)).round_trip(docs)
    assert collect_sorted_rows(
        round_trip_df, F.col("decoded") == F.col("text").cast("binary")
    ) == [(True,), (True,)]


def test_decodes_partial_utf8_to_raw_bytes_and_invalid_ids_to_null(spark):
    id_lists = [
        [ranks()[b"\xf0"], ranks()[b"\x9f"]],
        [],
        None,
        [1, None],
        [10**6],
        [-1],
    ]
    decoded_df = ByteBpe(get_tokenizer_path(VOCABULARY)).decode(
        frame(spark, "n INT, ids ARRAY<INT>", enumerate(id_lists))
    )
    assert [
        content for _, content in collect_sorted_rows(decoded_df, "n", "decoded")
    ] == [b"\xf0\x9f", b"", None, None, None, None]
