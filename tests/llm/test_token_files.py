"""Token files store each document once, in order, and support random access by document."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import frame, collect_sorted_rows, session_settings
from weirwatch.llm.queries import token_file_contents
from weirwatch.llm.seekable import CorruptTokenFile, FrameReader
from weirwatch.llm.token_files import read_token_files, write_token_files
from weirwatch.llm.tokens import DocumentEncoder, get_tokenizer_path

VOCABULARY = "word_bpe_49k.json"
ROWS = [
    (None, "no id"),
    (-5, "twice"),
    (-5, "twice"),
    *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
    (2**62, "last"),
]


def expected_documents(rows) -> list[tuple]:
    encoded_docs = [reference_token_ids(VOCABULARY, text, 2) for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row[0], offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, offset, token_ids in zip(rows, offsets, encoded_docs)
    ]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(get_tokenizer_path(VOCABULARY), end_id=2)


@pytest.fixture
def folder(spark, encoder, tmp_path):
    """Write ``ROWS`` to multiple token files and return their directory."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            frame(spark, DOCUMENTS_SCHEMA, ROWS[::-1]),
            str(tmp_path / "my tokens"),
            encoder,
        )
    return tmp_path / "my tokens"


def test_sample_corpus_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_texts
):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_documents(list(sample_texts.items()))
    ]
    assert collect_sorted_rows(token_file_contents(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_and_files_are_standard_zstd(spark, folder):
    expected = expected_documents(ROWS)
    assert collect_sorted_rows(read_token_files(spark, str(folder))) == expected
    files = sorted(folder.glob("*.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(path.read_bytes() for path in files)
    )
    assert len(files) > 2
    assert np.frombuffer(stream.readall(), "<u2").astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_large_id_lookup_is_split_into_batches(spark, encoder, tmp_path, tiny_groups):
    rows = [(2 * i, f"text {i}") for i in range(40)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(frame(spark, DOCUMENTS_SCHEMA, rows), output_dir, encoder)
    requested_ids_df = frame(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in (None, -1, 10, 10, *range(10, 200))],
    )
    assert (
        collect_sorted_rows(read_token_files(spark, output_dir, requested_ids_df))
        == expected_documents(rows)[5:]
    )


def test_file_count_can_exceed_shuffle_partitions(spark, encoder, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(120)]
    output_dir = tmp_path / "tokens"
    write_token_files(
        frame(spark, DOCUMENTS_SCHEMA, rows),
        str(output_dir),
        encoder,
        file_documents=10,
    )
    assert len(list(output_dir.glob("*.zst"))) == 12
    assert collect_sorted_rows(
        read_token_files(spark, str(output_dir))
    ) == expected_documents(rows)


def test_only_requested_frames_are_decompressed(spark, folder):
    first_file = min(folder.glob("*.zst"))
    # Deliberately corrupt the first document's frame, just after its header.
    content = bytearray(first_file.read_bytes())
    content[10] ^= 1
    first_file.write_bytes(content)
    requested_ids_df = frame(
        spark,
        "doc_id BIGINT",
        [(-5,), (7,), (7,), (2**62,), (999,), (2**62 + 1,), (None,)],
    )
    expected = [row for row in expected_documents(ROWS) if row[0] in (-5, 7, 2**62)]
    assert (
        collect_sorted_rows(read_token_files(spark, str(folder), requested_ids_df))
        == expected
    )
    with pytest.raises(PythonException, match="frame 0 fails its checksum"):
        read_token_files(spark, str(folder)).collect()

    first_file.write_bytes(content[:-3])
    with first_file.open("rb") as stream, pytest.raises(
        CorruptTokenFile, match="seek table"
    ):
        FrameReader(stream)


def test_empty_corpus_round_trips_and_cannot_be_overwritten(spark, encoder, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir, encoder)
    assert read_token_files(spark, output_dir).isEmpty()
    assert read_token_files(spark, output_dir, documents(spark, ["any"])).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["new"]), output_dir, encoder)
