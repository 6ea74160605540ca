"""Read and write a tokenized corpus as seekable Zstandard files, sorted by ascending document id.

A corpus is a folder with one :mod:`~weirwatch.llm.seekable` file per id range, plus a Parquet
manifest that is committed only after all files are complete. Tasks access the folder through
PyArrow, so it can be a shared mount or an ``hdfs://``, ``s3a://`` or ``gs://`` URI.
"""

import io
import math
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirwatch.llm.batches import (
    BLOCK_BYTES,
    binary_array,
    lengths_to_offsets,
    slice_by_budget,
    iter_text_blocks,
    sanitize_text,
)
from weirwatch.llm.ranges import find_range_index
from weirwatch.llm.seekable import FrameReader, FrameWriter
from weirwatch.llm.tokens import DocumentEncoder
from weirwatch.session import group_row_limit, ship_package, shuffle_partitions
from weirwatch.sources.files import Files

DOCUMENTS_PER_FILE = 250_000

_FILE_SCHEMA = "file string, last_doc_id long, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_READ_BUFFER_BYTES = 256 * 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    compression_level: int = 1,
    file_documents: int = DOCUMENTS_PER_FILE,
) -> None:
    """Tokenize every row of ``docs`` and write the result to ``folder``, which must not already exist.

    An empty text is encoded as the end id only. Rows with a null ``doc_id`` sort first. Rows with a
    duplicate ``doc_id`` are all stored, ordered by text hash.

    Writes up to one file per shuffle partition, or more if files would otherwise exceed ``file_documents``
    documents, because writers and readers keep a file's seek table in memory. Each file is written
    to a temporary path and then renamed, so task retries are idempotent.
    """
    spark = docs.sparkSession
    fs = Files(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    ship_package(spark)
    uri = fs.absolute(folder)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    manifest = (
        _repartition_by_id_range(
            docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
            file_documents,
        )
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(
            lambda batches: _write_file(
                batches, uri, broadcast_encoder.value, compression_level
            ),
            _FILE_SCHEMA,
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, last document id, counts and starting token offset."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents, or only for the ``doc_id`` values in ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian 32-bit
    integers. Only files and frames containing requested documents are read; unknown and null ids are
    ignored. A corrupt frame raises :class:`~weirwatch.llm.seekable.CorruptTokenFile`.
    """
    ship_package(spark)
    uri, manifest = Files(spark, folder).absolute(folder), read_manifest(spark, folder)
    if doc_ids is not None:
        upper_bounds = sorted(
            row[0] for row in manifest.select("last_doc_id").dropna().collect()
        )
        requests = _build_read_requests(doc_ids, upper_bounds)
        manifest = (
            manifest.dropna()
            .withColumn("range", find_range_index(F.col("last_doc_id"), upper_bounds))
            .join(requests, "range")
        )
    repartitioned = manifest.repartition(shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        lambda batches: _read_files(batches, uri), _DOCUMENT_SCHEMA
    )


def _repartition_by_id_range(docs: DataFrame, file_documents: int) -> DataFrame:
    """Range-partition into one partition per file. Without an explicit count, Spark coalesces small partitions."""
    min_partitions = math.ceil(docs.count() / file_documents)
    if min_partitions > shuffle_partitions(docs.sparkSession):
        return docs.repartitionByRange(min_partitions, "doc_id")
    return docs.repartitionByRange("doc_id")


def _build_read_requests(doc_ids: DataFrame, upper_bounds: list[int]) -> DataFrame:
    """Group ``doc_ids`` by file ``range`` into ``wanted`` lists of adjacent ids, capped at the group row limit."""
    row_index = F.row_number().over(Window.partitionBy("range").orderBy("doc_id")) - 1
    return (
        doc_ids.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .withColumn("range", find_range_index(F.col("doc_id"), upper_bounds))
        .filter(F.col("range") < len(upper_bounds))
        .withColumn("part", F.floor(row_index / group_row_limit(doc_ids.sparkSession)))
        .groupBy("range", "part")
        .agg(F.collect_list("doc_id").alias("wanted"))
        .drop("part")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri.removeprefix("file:")))


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: DocumentEncoder,
    compression_level: int,
) -> Iterator[pa.RecordBatch]:
    blocks = iter_text_blocks(batches)
    if (block := next(blocks, None)) is None:
        return
    fs, folder = _resolve_filesystem(uri)
    file_name = f"tokens-{TaskContext.get().partitionId():07d}.zst"
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    document_count = 0
    token_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        writer = FrameWriter(stream, encoder.id_type.itemsize, compression_level)
        for block in chain([block], blocks):
            ids, offsets = encoder.encode(block["text"])
            for doc_id, content in zip(
                block["doc_id"].to_pylist(), binary_array(ids, offsets).to_pylist()
            ):
                writer.add(doc_id, content)
            document_count, token_count = document_count + len(
                block
            ), token_count + len(ids)
        writer.finish()
    fs.move(temp_path, f"{folder}/{file_name}")
    yield pa.record_batch(
        {
            "file": [file_name],
            "last_doc_id": block["doc_id"][-1:],
            "n_documents": [document_count],
            "n_tokens": [token_count],
        }
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.BufferedReader(
            fs.open_input_file(f"{folder}/{entry['file']}"), _READ_BUFFER_BYTES
        ) as stream:
            reader = FrameReader(stream)
            token_counts = reader.token_counts
            start_offsets = entry["start"] + lengths_to_offsets(token_counts)
            frames = (
                reader.frames_of(np.array(entry["wanted"]))
                if "wanted" in entry
                else np.arange(len(token_counts))
            )
            for chunk in slice_by_budget(4 * token_counts[frames], BLOCK_BYTES):
                chunk_frames = frames[chunk].tolist()
                ids = np.concatenate(
                    [reader.token_ids(frame) for frame in chunk_frames], dtype="<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            map(reader.doc_id, chunk_frames), pa.int64()
                        ),
                        "start": start_offsets[chunk_frames],
                        "n_tokens": token_counts[chunk_frames],
                        "ids": binary_array(
                            ids, lengths_to_offsets(token_counts[chunk_frames])
                        ),
                    }
                )
