"""Distributed union-find: connected components by repeated local contraction.

See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm.arrays import mix64
from tallylog.llm.frames import Batches, Workspace

EDGES_SETTING = "spark.tallylog.unionFind.edgesPerTask"
_DEFAULT_EDGES_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID reachable from it.

    Edges are BIGINT pairs ``(a, b)``. Self-loops and edges with a null endpoint are ignored, and
    duplicate edges are allowed. Each task runs union-find on a bounded partition of the edges. The
    resulting roots form a smaller graph that is solved recursively, so the number of rounds is
    logarithmic regardless of the graph's diameter or node degrees.
    """
    edges_df = workspace.save(
        edges_df.filter(F.col("a") != F.col("b")).select("a", "b")
    )
    edges_per_task = int(
        workspace.spark.conf.get(EDGES_SETTING, str(_DEFAULT_EDGES_PER_TASK))
    )
    roots_df = _find_roots(edges_df, workspace, edges_per_task, seed=1)
    if edges_df.count() <= edges_per_task:
        return roots_df.withColumnRenamed("root", "component")
    component_ids_df = roots_df.groupBy("root").agg(F.min("node").alias("component"))
    return workspace.save(
        workspace.lookup(roots_df, component_ids_df, "root").drop("root")
    )


def _find_roots(
    edges_df: DataFrame, workspace: Workspace, edges_per_task: int, seed: int
) -> DataFrame:
    """Map each node to its component's ``root`` (the smallest node if the edges fit one task)."""
    schema = "node BIGINT, root BIGINT"
    edge_count = edges_df.count()
    if edge_count <= edges_per_task:
        return workspace.save(edges_df.coalesce(1).mapInArrow(_run_union_find, schema))

    # Range partitioning colocates a node's edges but splits high-degree nodes across partitions.
    bidirectional_df = edges_df.union(edges_df.select("b", "a"))
    partitioned_df = bidirectional_df.repartitionByRange(
        math.ceil(2 * edge_count / edges_per_task), "a", "b"
    )
    local_roots_df = workspace.save(
        partitioned_df.mapInArrow(partial(_run_union_find, seed=seed), schema)
    )
    parents_df = workspace.save(
        local_roots_df.groupBy("node").agg(F.min("root").alias("parent"))
    )
    contracted_df = local_roots_df.join(parents_df, "node").filter(
        F.col("root") != F.col("parent")
    )
    contracted_df = contracted_df.select(
        F.col("root").alias("a"), F.col("parent").alias("b")
    ).distinct()

    parent_roots_df = _find_roots(
        workspace.save(contracted_df), workspace, edges_per_task, seed + 1
    ).withColumnRenamed("node", "parent")
    joined_df = workspace.lookup(parents_df, parent_roots_df, "parent", "left")
    return workspace.save(
        joined_df.select("node", F.coalesce("root", "parent").alias("root"))
    )


def _run_union_find(batches: Batches, seed: int | None = None) -> Batches:
    """Run union-find on one partition. Each root has the smallest ID, or hash if seeded."""
    batches = list(filter(len, batches))
    if not batches:
        return
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in "ab" for batch in batches]
    )
    sort_keys = (
        endpoints
        if seed is None
        else mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
    )
    _, first_indices, node_indices = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    nodes, (left, right) = endpoints[first_indices], node_indices.reshape(2, -1)

    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
