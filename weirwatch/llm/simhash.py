"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index
maps each (position, byte) to a posting list of fingerprints. Scanning these lists counts the matching
bytes per pair; pairs with at least 8 - d become candidates and are verified by exact Hamming distance.

Each posting list holds 1/256 of the corpus, so the index is sharded. If a pair matches in 8 - d bytes,
its first r matches fall within the first d + r positions. Each combination of r such positions is called
a route. Fingerprints that match on a route form a shard, where matches at later positions are counted.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from weirwatch.llm.batches import sanitize_text, with_block_results
from weirwatch.llm.tiles import BLOCK_ROWS, TileBatch, compare_tiles, with_block_counts
from weirwatch.operators.components import (
    compute_component_labels,
    find_component_roots,
)
from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.session import save_frame

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
# Small enough that the 16-bit per-bit counts cannot overflow.
_MAX_CHUNK_SHINGLES = 60_000
_TYPICAL_SHARD_ROWS = 16


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, a long in which each bit is set if it is set in more than half of the text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle is counted. Text
    with fewer than ``shingle_words`` words forms a single shingle, and text with no words gets fingerprint 0.
    """
    return with_block_results(
        docs,
        sanitize_text(),
        partial(_compute_fingerprints, shingle_words),
        "simhash long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, simhash, component_id)`` for every row, ignoring other columns.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, so all texts
    with no words form one group. ``component_id`` is the minimum ``doc_id`` in the connected component. Rows
    with a null ID are grouped normally, and ``component_id`` is null only if every ID in the group is null.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance)
    groups_df = members_df.groupBy("label").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    joined_df = skewed_lookup_join(
        members_df,
        save_frame(groups_df.filter(F.col("size") > 1)),
        "label",
        "left",
        salt="doc_id",
    )
    return joined_df.select(
        "doc_id", "simhash", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicate_groups` group, preserving all columns.

    Keeps the row with the minimum ``doc_id``, nulls last. Only one of any rows with the same ID and text is kept.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance)
    first_row_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "identity"))[
        "identity"
    ]
    retained_keys_df = members_df.groupBy("label").agg(first_row_key.alias("identity"))
    keyed_df = docs.select(_row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return keyed_df.join(retained_keys_df, "identity").select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
    route_bytes: int = 0,
) -> DataFrame:
    """Return ``(simhash, label)`` for each distinct ``simhash`` with a neighbor, labelled by connected component.

    ``route_bytes`` and ``block_rows`` affect only performance, not the result. By default, the route length
    is chosen to keep the typical shard small.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, or linked fingerprints need share no byte"
        )
    nodes_df = save_frame(
        fingerprints.select(F.col("simhash").alias("node")).dropna().distinct()
    )
    target_route_bytes = (
        route_bytes or 1 + (nodes_df.count() // _TYPICAL_SHARD_ROWS).bit_length() // 8
    )
    route_bytes = min(target_route_bytes, _FINGERPRINT_BYTES - max_distance)
    routes = list(combinations(range(max_distance + route_bytes), route_bytes))
    masks = (
        np.uint64([sum(255 << 8 * position for position in route) for route in routes])
        .view(np.int64)
        .tolist()
    )
    index_df = nodes_df.select(
        "node", F.posexplode(F.lit(masks)).alias("route", "mask")
    ).select(
        "node",
        F.xxhash64("route", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"),
        F.get(F.lit([route[-1] for route in routes]), F.col("route")).alias(
            "route_end"
        ),
    )
    find_edges = partial(_find_edges, max_distance, route_bytes)
    edges_df = compare_tiles(
        with_block_counts(index_df, block_rows), find_edges, "node long, other long"
    )
    return compute_component_labels(edges_df).toDF("simhash", "label")


def _row_key() -> Column:
    return F.concat_ws(":", "doc_id", F.xxhash64(sanitize_text())).alias("identity")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's fingerprint and group label. Duplicate fingerprints are indexed only once."""
    hashed_df = with_simhash(docs.select("doc_id", "text"), shingle_words)
    keyed_df = save_frame(hashed_df.select("doc_id", "simhash", _row_key()))
    labelled_df = skewed_lookup_join(
        keyed_df,
        cluster_fingerprints(keyed_df, max_distance),
        "simhash",
        "left",
        salt="doc_id",
    )
    return save_frame(labelled_df.withColumn("label", F.coalesce("label", "simhash")))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    normalised = pc.binary_join(words, pa.scalar(" ", texts.type)).cast(pa.binary())
    return {
        "simhash": np.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in normalised.to_pylist()
            ],
            np.int64,
        )
    }


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``. Words must be separated by single spaces so that each shingle is a slice."""
    if not text:
        return 0
    space_offsets = np.flatnonzero(np.frombuffer(b" %b " % text, np.uint8) == ord(" "))
    width = min(shingle_words, len(space_offsets) - 1)
    starts = space_offsets[:-width]
    stops = space_offsets[width:] - 1
    bit_counts = np.zeros(64, np.int64)
    for chunk_start in range(0, len(starts), _MAX_CHUNK_SHINGLES):
        chunk = slice(chunk_start, chunk_start + _MAX_CHUNK_SHINGLES)
        shingles = [
            text[start:stop]
            for start, stop in zip(starts[chunk].tolist(), stops[chunk].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8", len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), signed=True
    )


def _find_edges(max_distance: int, route_bytes: int, tiles: TileBatch) -> dict:
    """Return a reduced edge list with the same connected components as the near-duplicate pairs in ``tiles``."""
    nodes = tiles["node"]
    # If the route alone provides enough matching bytes, generate pairs from the posting list of its last byte.
    min_extra_matches = _FINGERPRINT_BYTES - max_distance - route_bytes
    start_positions = tiles["route_end"] + (min_extra_matches > 0)
    pair_keys = []
    for position in range(_FINGERPRINT_BYTES):
        row_indices = np.flatnonzero(start_positions <= position)
        left, right = tiles.pairs(
            row_indices, (nodes[row_indices] >> 8 * position) & 255
        )
        pair_keys.append(left * len(nodes) + right)
    pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    left, right = np.divmod(pairs[match_counts >= min_extra_matches], len(nodes))
    is_match = (
        np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64)) <= max_distance
    )
    roots = nodes[find_component_roots(len(nodes), left[is_match], right[is_match])]
    return {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
