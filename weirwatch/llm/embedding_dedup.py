"""Near-duplicate vector detection using multi-index Hamming search over learned binary codes.

Each substring of a vector's :mod:`~weirwatch.llm.quantization` code is its bucket key in one hash table.
Vectors that share a bucket and whose full codes are within the Hamming radius form candidate pairs, which
are verified by cosine similarity on the original vectors. Exact duplicates are indexed once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    with_block_results,
)
from weirwatch.llm.quantization import Quantizer, fit_quantizer
from weirwatch.llm.sampling import balanced_sample
from weirwatch.llm.tiles import BLOCK_ROWS, TileBatch, compare_tiles, with_block_counts
from weirwatch.operators.components import (
    compute_component_labels,
    find_component_roots,
)
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.session import save_frame

MIN_COSINE = 0.98
RECALL = 0.999
SAMPLE_ROWS = 8192

_SUBSTRING_BITS = range(8, 32)
_MAX_CODED_WIDTH = 2048
_MAX_CHUNK_ELEMENTS = 1 << 20


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if they have the same label and dimension and a cosine similarity of at least
    ``min_cosine``. There are no false positives. Recall is about ``recall`` at the threshold and higher for
    more similar pairs. The quantizer is fitted on at most ``sample_rows`` vectors, but all are indexed.

    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the row with that id.
    Rows with a null label, a null or zero vector, or a null or non-finite element are never linked.
    Duplicate rows are linked to each other. Rows with a null id are linked as usual but never kept.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    digest = F.when(
        is_valid,
        F.struct(*(F.xxhash64(F.lit(seed), "label", embedding) for seed in (0, 1))),
    )
    digests_df = save_frame(vectors.select("vec_id", digest.alias("digest")))
    nodes_df = save_frame(
        vectors.select(digest.alias("digest"), "label", "embedding", "vec_id")
        .dropna(subset="digest")
        .groupBy("digest", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    neighbors_df = save_frame(
        _search_neighbors(nodes_df, min_cosine, recall, sample_rows, block_rows)
    )
    members_df = save_frame(
        nodes_df.select("node", "digest", "copies", "least_id")
        .join(
            neighbors_df.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(
            compute_component_labels(neighbors_df.select("node", "other")),
            "node",
            "left",
        )
        .withColumn("label", F.coalesce("label", "node"))
    )
    component_ids_df = members_df.groupBy("label").agg(
        F.min("least_id").alias("component_id")
    )
    node_results_df = skewed_lookup_join(
        members_df, component_ids_df, "label", salt="node"
    ).select(
        "digest",
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        "component_id",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skewed_lookup_join(
        digests_df, node_results_df, "digest", "left", salt="vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _search_neighbors(
    nodes_df: DataFrame,
    min_cosine: float,
    recall: float,
    sample_rows: int,
    block_rows: int,
) -> DataFrame:
    """For each tile and linked ``node``, return its neighbor row count and an ``other`` node in its component."""
    schema = "node long, partners long, other long"
    node_count, max_label_count = (
        nodes_df.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not node_count:
        return nodes_df.sparkSession.createDataFrame([], schema)
    sample = balanced_sample(
        nodes_df.withColumn("label", F.lit(0)),
        "label",
        "embedding",
        F.lit(1),
        sample_rows,
    )
    sample = sample.toArrow()["embedding"].combine_chunks()
    # Allocate several buckets per vector so that non-duplicates rarely collide.
    substring_bits = int(
        np.clip(
            max_label_count.bit_length() + 4, _SUBSTRING_BITS[0], _SUBSTRING_BITS[-1]
        )
    )
    width = min(int(np.median(sample.value_lengths())), _MAX_CODED_WIDTH)
    quantizer = fit_quantizer(
        _to_scaled_matrix(sample, width), min_cosine, recall, substring_bits
    )

    codes_df = with_block_results(
        nodes_df,
        F.col("embedding"),
        partial(_compute_codes, quantizer),
        "code array<int>",
    )
    codes_df = save_frame(
        codes_df.select(
            "node", "code", F.xxhash64("label", F.size("embedding")).alias("kind")
        )
    )
    entries_df = codes_df.select(
        "node", "kind", F.posexplode("code").alias("table", "substring")
    ).select("node", "table", F.xxhash64("kind", "table", "substring").alias("bucket"))
    node_details_df = nodes_df.select("node", "embedding", "copies").join(
        codes_df.drop("kind"), "node"
    )
    candidates_df = with_block_counts(entries_df, block_rows, drop_lone=True).join(
        node_details_df, "node"
    )
    return compare_tiles(
        candidates_df, partial(_find_edges, quantizer.radius, min_cosine), schema
    )


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to float64 matrix rows, summing elements by index modulo ``width``.

    Each vector is scaled by a power of two, which preserves cosine similarity and avoids overflow when squaring.
    """
    offsets = lengths_to_offsets(vectors.value_lengths())
    row_indices = offsets_to_segment_ids(offsets)
    values = vectors.flatten().to_numpy().astype(np.float64)
    values = np.ldexp(
        values,
        -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][row_indices],
    )
    flat_indices = (
        row_indices * width + (np.arange(len(values)) - offsets[row_indices]) % width
    )
    return np.bincount(flat_indices, values, len(vectors) * width).reshape(-1, width)


def _compute_codes(quantizer: Quantizer, vectors: pa.Array) -> dict:
    substrings = quantizer.substrings(_to_scaled_matrix(vectors, len(quantizer.center)))
    return {
        "code": pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * quantizer.tables, substrings.ravel()
        )
    }


def _find_edges(radius: int, min_cosine: float, tiles: TileBatch) -> dict:
    nodes = tiles["node"]
    row_counts = tiles["copies"]
    tables = tiles["table"]
    left, right = tiles.pairs(np.arange(len(nodes)))
    distances = np.zeros(len(left), np.int16)
    for table, substrings in enumerate(
        tiles.entries["code"].flatten().to_numpy().reshape(len(nodes), -1).T
    ):
        substring_distances = np.bitwise_count(substrings[left] ^ substrings[right])
        distances += substring_distances
        # Deduplicate pairs across tables: count each only in the first table where it shares a bucket.
        is_candidate = (distances <= radius) & (
            (substring_distances > 0) | (table >= tables[left])
        )
        left = left[is_candidate]
        right = right[is_candidate]
        distances = distances[is_candidate]

    is_match = (
        _cosine_similarities(tiles.entries["embedding"], left, right) >= min_cosine
    )
    left, right = left[is_match], right[is_match]
    neighbor_counts = np.bincount(left, row_counts[right], len(nodes)) + np.bincount(
        right, row_counts[left], len(nodes)
    )
    linked_indices = np.flatnonzero(neighbor_counts)
    roots = nodes[find_component_roots(len(nodes), left, right)]
    return {
        "node": nodes[linked_indices],
        "partners": neighbor_counts[linked_indices].astype(np.int64),
        "other": roots[linked_indices],
    }


def _cosine_similarities(
    vectors: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair. Both vectors in a pair must have the same length."""
    cosines = np.empty(len(left))
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths[left]).tolist():
        matrix = _to_scaled_matrix(vectors.filter(lengths == length), length)
        row_indices = np.cumsum(lengths == length) - 1
        norms = np.linalg.norm(matrix, axis=1)
        pair_indices = np.flatnonzero(lengths[left] == length)
        for chunk in np.array_split(
            pair_indices, 1 + len(pair_indices) * length // _MAX_CHUNK_ELEMENTS
        ):
            left_rows = row_indices[left[chunk]]
            right_rows = row_indices[right[chunk]]
            cosines[chunk] = np.einsum(
                "ij,ij->i", matrix[left_rows], matrix[right_rows]
            ) / (norms[left_rows] * norms[right_rows])
    return cosines
