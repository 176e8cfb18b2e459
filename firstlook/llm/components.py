"""Connected components of a graph of duplicates.

Nodes are hash-partitioned. In each iteration, a partition merges all edges incident to its nodes
and replaces them with trees of depth two: each node points to its leader, the smallest connected
node in its own partition, and only leaders point to the smallest node overall. This limits skew,
as the root of a huge component gets one edge per partition instead of one per member. See Park,
Park, Myaeng and Kang, "Partition Aware Connected Component Computation in Distributed Systems",
2016.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.llm.arrays import mix_hash64
from firstlook.llm.batches import rebatch
from firstlook.scratch import materialize

_TREE_SCHEMA = "node long, parent long, root long, node_part long, parent_part long"


class DisjointSets:
    """Vectorised union-find over ``range(size)``; each set's root is its smallest member."""

    def __init__(self, size: int) -> None:
        self.parents = np.arange(size)

    def find(self, items: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the roots of the given items, or of all items by default."""
        parents = self.parents
        roots = parents[items].copy()
        while not np.array_equal(ancestors := parents[roots], roots):
            parents[roots] = parents[ancestors]
            roots = parents[roots]
        parents[items] = roots
        return roots

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[i]`` and ``right[i]`` for every i."""
        while len(left):
            left, right = self.find(left), self.find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self.parents, np.maximum(left, right), np.minimum(left, right)
            )


def _contract_edges(
    edges: pa.Table | pa.RecordBatch, num_partitions: int
) -> tuple[pa.RecordBatch, bool]:
    """Return the contracted trees and whether all cross-partition edges pointed to a root."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    union_find = DisjointSets(len(nodes))
    union_find.join(src, dst)
    roots = union_find.find()
    partition_ids = (
        mix_hash64(nodes.view(np.uint64)) % np.uint64(num_partitions)
    ).astype(np.int64)
    _, group_leaders, group_ids = np.unique(
        roots * num_partitions + partition_ids, return_index=True, return_inverse=True
    )
    leaders = group_leaders[group_ids]
    parents = np.where(leaders == np.arange(len(nodes)), roots, leaders)
    converged = bool(
        np.all((partition_ids[src] == partition_ids[dst]) | (roots[dst] == dst))
    )
    trees = {
        "node": nodes,
        "parent": nodes[parents],
        "root": nodes[roots],
        "node_part": partition_ids,
        "parent_part": partition_ids[parents],
    }
    return pa.record_batch(trees), converged


def connected_components(edges: DataFrame, edges_per_part: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the integer edges ``(node, parent)``.

    A component's id is its smallest node. Self-loops and duplicate edges are allowed.
    """
    edges = materialize(
        edges.select(F.col("node").cast("long"), F.col("parent").cast("long"))
    )
    num_partitions = max(1, math.ceil(edges.count() / edges_per_part))

    def contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _contract_edges(batch, num_partitions)[0]
            for batch in rebatch(batches, edges_per_part)
        )

    def contract_partition(key: tuple, incident_edges: pa.Table) -> pa.Table:
        trees, converged = _contract_edges(incident_edges, num_partitions)
        is_local = pa.array(trees["node_part"].to_numpy() == key[0].as_py())
        flagged = pa.table(trees).append_column("own", is_local)
        return flagged.append_column("settled", pa.repeat(converged, trees.num_rows))

    trees = edges.mapInArrow(contract_locally, _TREE_SCHEMA)
    endpoint_partitions = F.explode(
        F.array_distinct(F.array("node_part", "parent_part"))
    ).alias("part")
    while True:
        by_partition = trees.select("node", "parent", endpoint_partitions).groupBy(
            "part"
        )
        schema = f"{_TREE_SCHEMA}, own boolean, settled boolean"
        trees = materialize(by_partition.applyInArrow(contract_partition, schema))
        # At convergence, both partitions of each edge agree on its root, so a component has one.
        if trees.filter(~F.col("settled")).isEmpty():
            return trees.filter("own").select("node", F.col("root").alias("component"))
