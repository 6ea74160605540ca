"""Working on texts inside tasks, one block of bounded size at a time."""

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.session import ship_package

BLOCK_BYTES = 4 * 1024 * 1024
# What a row counts for besides its text, which also bounds the rows in a block of very short texts.
_BYTES_PER_ROW = 512


def sanitize_text(column: str = "text") -> Column:
    """The column as valid UTF-8, and empty where it is null."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column. It is computed once per row, also if later filters use it."""
    holder = f"_{uuid.uuid4().hex}"
    held = rows.withColumn(holder, F.explode(F.array(struct)))
    return held.withColumns(
        {name: F.col(holder)[name] for name in held.schema[holder].dataType.names}
    ).drop(holder)


def with_block_results(
    rows: DataFrame, values: Column, compute: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` returns by name for each block of texts or lists.

    ``compute`` is broadcast, so a worker keeps it, with any model or cache in it, from task to task.
    """
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(compute)

    @F.arrow_udf(schema)
    def per_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch):
                yield pa.record_batch(shared.value(batch[block])).to_struct_array()

    return with_struct_fields(rows, per_block(values))


def blocks(values: pa.Array) -> Iterator[slice]:
    """Consecutive slices of texts, or of lists of ids, of about ``BLOCK_BYTES`` each."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        4 * np.diff(values.offsets).astype(np.int64)
        if is_list
        else pc.binary_length(values).to_numpy()
    )
    return slice_by_budget(sizes + _BYTES_PER_ROW, BLOCK_BYTES)


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in :func:`blocks` of their ``text`` column."""
    for batch in batches:
        for block in blocks(batch["text"]):
            yield batch[block]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose costs add up to at most ``budget``. A costlier item stands alone."""
    spent, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(spent, spent[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each position, the number of the segment that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values``, which the segments cover; zero for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), np.result_type(values, np.uint32))
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, without a copy, and the offsets of the texts in them."""
    wide = texts.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """A block's distinct words, which of them stands at each position, and the offsets of its texts."""

    distinct: pa.Array
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space, with A to Z in lower case."""
        lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        # A blank text is split into one empty word.
        has_words = pc.not_equal(pc.list_element(lists, 0), "")
        words = lists.filter(has_words).flatten().dictionary_encode()
        lengths = np.diff(lists.offsets) * has_words.to_numpy(zero_copy_only=False)
        return cls(
            words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)
        )
