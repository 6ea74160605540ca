"""Encoding text in cached chunks produces the same token IDs as calling the tokenizer directly."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from weirwatch.llm import tokens
from weirwatch.llm.tokens import DocumentEncoder, get_tokenizer_path

TRICKY_TEXTS = some.text(
    "ast'lA1 \n\r\t.,!é\u0301Σ\u00a0\u2003\u3000\x85\x1c漢🙂", max_size=30
)


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def encode_to_lists(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(name):
    encoder = DocumentEncoder(get_tokenizer_path(name), end_id=2)

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(some.lists(TRICKY_TEXTS | some.text(), min_size=1, max_size=6))
    @example([text or "" for text in EDGE_CASE_TEXTS])
    @example(["", ""])
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            reference_token_ids(name, text, 2) for text in texts
        ]

    assert_matches_reference()


def test_long_text_without_spaces_is_tokenized_line_by_line(monkeypatch):
    encoder = DocumentEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=1)
    text = "one\ntwo,2\r\n" * 5000
    original_encode = encoder._encode_anew
    recorded_chunks = []
    monkeypatch.setattr(
        encoder,
        "_encode_anew",
        lambda chunks: recorded_chunks.extend(chunks.to_pylist())
        or original_encode(chunks),
    )
    assert encode_to_lists(encoder, [text]) == [
        reference_token_ids("byte_bpe_50k.json", text, 1)
    ]
    assert max(map(len, recorded_chunks)) < 10


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    encoder = DocumentEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=1)
    for text in [
        *(generate_text(seed, 400) for seed in range(4)),
        "x" * 5000,
        generate_text(0, 400),
    ]:
        assert encode_to_lists(encoder, [text]) == [
            reference_token_ids("byte_bpe_50k.json", text, 1)
        ]


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "xxh3_64_intdigest", len)
    encoder = DocumentEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=1)
    for text in (generate_text(0, 400), generate_text(1, 400), generate_text(0, 400)):
        assert encode_to_lists(encoder, [text]) == [
            reference_token_ids("byte_bpe_50k.json", text, 1)
        ]


def test_text_is_not_chunked_when_tokens_span_words(tmp_path):
    vocabulary = {"o": 0, "f": 1, " ": 2, "t": 3, "f ": 4, "f t": 70_000}
    Tokenizer(models.BPE(vocabulary, [("f", " "), ("f ", "t")])).save(
        str(tmp_path / "spanning.json")
    )
    assert encode_to_lists(
        DocumentEncoder(str(tmp_path / "spanning.json"), end_id=9), ["of t"]
    ) == [[0, 70_000, 9]]
