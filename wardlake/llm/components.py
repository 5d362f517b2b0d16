"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.shingles import mix_hashes
from wardlake.llm.workers import prepare_workers
from wardlake.llm.workspace import Workspace

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame,
    workspace: Workspace,
    links_per_task: int = EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Return the ``component`` of each node (``item``) in a materialized edge list (``a``, ``b``).

    Each task contracts its own edges in chunks of ``links_per_task`` (16 MB by default), choosing
    the nodes that rank first in a random order as roots. If a node gets several roots, those roots
    are connected in the next round. This uses an aggregation with map-side combining, so
    high-degree nodes do not cause skew, and it shrinks even a long path spread across partitions
    by a constant factor. Recursion continues until no edges remain.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _label(edges, depth) for edges in _iter_edge_chunks(batches, links_per_task)
        )

    prepare_workers(workspace.spark)
    roots_df = workspace.store(
        edges_df.mapInArrow(contract_partition, "item long, root long")
    )
    representative = F.min_by("root", F.xxhash64("root", F.lit(depth))).alias("name")
    labels_df = workspace.store(roots_df.groupBy("item").agg(representative))
    contracted_df = roots_df.join(labels_df, "item").selectExpr(
        "root AS a", "name AS b"
    )
    contracted_df = workspace.store(contracted_df.where("a != b").distinct())
    if contracted_df.isEmpty():
        return labels_df.withColumnRenamed("name", "component")

    components_df = connected_components(
        contracted_df, workspace, links_per_task, depth + 1
    )
    joined_df = labels_df.join(
        components_df.withColumnRenamed("item", "name"), "name", "left"
    )
    return workspace.store(
        joined_df.select("item", F.coalesce("component", "name").alias("component"))
    )


def _iter_edge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the edges in ``batches`` as (2, n) endpoint arrays of at most ``chunk_size`` edges."""
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack([edges, [batch["a"].to_numpy(), batch["b"].to_numpy()]])
        while edges.shape[1] >= chunk_size:
            yield edges[:, :chunk_size]
            edges = edges[:, chunk_size:]
    if edges.size:
        yield edges


def _label(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Label each node with its root using union-find with path compression; lowest hash is root."""
    nodes = edges.ravel()
    hashes = mix_hashes(mix_hashes(mix_hashes(nodes.view(np.uint64)) + np.uint64(seed)))
    _, first_indices, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    unique_nodes = nodes[first_indices]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(first_indices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.record_batch({"item": unique_nodes, "root": unique_nodes[parent]})
