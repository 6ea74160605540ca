"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.operators.joins import skewed_lookup_join
from weirwatch.session import group_row_limit, save_frame, ship_package


def find_connected_components(
    links: DataFrame, node_column: str, link_keys: list[str]
) -> DataFrame:
    """Return one row per ``node_column`` value, with a ``component`` label shared by all connected nodes.

    Nodes are connected, directly or transitively, if they appear in ``links`` with equal ``link_keys``.
    Each node is linked only to the smallest node with the same key, so a key shared by n nodes
    produces n edges rather than n squared.
    """
    node_keys = save_frame(
        links.select(
            F.col(node_column).alias("node"), F.struct(*link_keys).alias("shared")
        )
    )
    min_node_by_key = node_keys.groupBy("shared").agg(F.min("node").alias("other"))
    edges = skewed_lookup_join(
        node_keys, min_node_by_key, "shared", salt="node"
    ).select("node", "other")
    return (
        node_keys.select("node")
        .distinct()
        .join(compute_component_labels(edges), "node", "left")
        .select(
            F.col("node").alias(node_column),
            F.coalesce("label", "node").alias("component"),
        )
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for non-isolated nodes in ``(node, other)`` edges. Labels are component members.

    Each iteration merges every node into whichever of itself and its neighbors has the lowest hash. Rehashing
    each time shrinks any graph, including long chains, by a constant fraction on average, so the number of
    iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis").
    Once the edge count is within the session's group row limit, a single task contracts the remaining graph.
    """
    spark = edges.sparkSession
    node = F.col("node")
    neighbor = F.col("other")
    contractions = []
    while True:
        endpoints = F.least(node, neighbor).alias("node"), F.greatest(
            node, neighbor
        ).alias("other")
        edges = save_frame(edges.filter(node != neighbor).select(*endpoints).distinct())
        if edges.count() <= group_row_limit(spark):
            break
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(contractions)), endpoint).alias("lot"),
                endpoint.alias("end"),
            )
            for endpoint in (node, neighbor)
        ]
        contraction = save_frame(
            edges.select(
                F.explode(F.array(node, neighbor)).alias("node"),
                F.least(*hashed_endpoints).alias("winner"),
            )
            .groupBy("node")
            .agg(F.min("winner")["end"].alias("label"))
        )
        contractions.append(contraction)
        edges = _relabel(
            save_frame(_relabel(edges, "node", contraction, salt="other")),
            "other",
            contraction,
            salt="node",
        )

    ship_package(spark)
    remaining_edges = edges.toDF("node", "label")
    labels = save_frame(
        remaining_edges.coalesce(1).mapInArrow(
            _contract_partition, remaining_edges.schema
        )
    )
    for contraction in reversed(contractions):
        labels = save_frame(_relabel(contraction, "label", labels, salt="node"))
    return labels.select("node", "label")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node ``0 .. num_nodes - 1`` to the smallest node in its component, given edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[i] for i in (0, 1) for batch in edge_batches]
        ).dictionary_encode()
        roots = find_component_roots(
            len(endpoints.dictionary), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": endpoints.dictionary, "label": endpoints.dictionary.take(roots)}
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame, salt: str) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined = skewed_lookup_join(df, label_lookup, column, "left", salt)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
