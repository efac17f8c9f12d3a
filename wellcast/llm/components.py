"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.shipping import ship_library
from wellcast.operators.skew import salted_join
from wellcast.workspace import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its component, given (``node``, ``root``) edges.

    The smallest node itself has no output row. Each iteration merges edges within each partition,
    then applies pointer jumping (replacing each root with its own root), so that paths shrink
    geometrically. Edges are partitioned by ``node`` only, so any number may share a ``root``.
    """
    ship_library(edges.sparkSession)
    edges = materialize(edges.select("node", "root"))
    num_partitions = edges.count() // edges_per_task + 1
    while True:
        star_edges = materialize(
            edges.repartition(num_partitions, "node").mapInArrow(
                _local_connected_components, EDGE_SCHEMA
            )
        )
        unconverged = materialize(_find_unconverged_nodes(star_edges))
        if not unconverged.count():
            return star_edges
        edges = salted_join(star_edges, unconverged, ["root"], "node", "left").select(
            "node", F.coalesce("next_root", "root").alias("root")
        )


def _find_unconverged_nodes(star_edges: DataFrame) -> DataFrame:
    """Return the minimum root of each node that has several roots, or both has and is a root."""
    as_node = F.struct(F.col("node").alias("root"), F.col("root").alias("next_root"))
    as_root = F.struct("root", F.lit(None).cast("long").alias("next_root"))
    return (
        star_edges.select(F.inline(F.array(as_node, as_root)))
        .groupBy("root")
        .agg(F.min("next_root").alias("next_root"), F.count("*").alias("links"))
        .filter(F.col("next_root").isNotNull() & (F.col("links") > 1))
        .drop("links")
    )


def _local_connected_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node reachable through this partition's edges."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parent != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )
