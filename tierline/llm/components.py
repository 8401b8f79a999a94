"""Connected components by iterative graph contraction.

No task needs to hold a whole component or all edges of a high-degree node. Each task contracts a
bounded number of edges into stars, mapping every node to the root of its local component. A node
with multiple roots creates edges between them, and this much smaller graph is contracted
recursively. Roots are chosen with a different hash at each level, so that even a long chain
shrinks by a constant factor per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierline.llm.batches import Batches, map_partitions
from tierline.llm.words import mix64
from tierline.operators.joins import salted_join
from tierline.sources.scratch import materialize

STAR_COLUMNS = {"node": "bigint", "root": "bigint"}
LINKS_PER_TASK = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def local_stars(edge_batches: Iterable[Edges], level: int = 0) -> Iterator[Edges]:
    """Contract a stream of edges into ``(nodes, roots)`` arrays, using a bounded buffer."""
    buffer, edge_count = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        edge_count += len(batch[0])
        if edge_count > LINKS_PER_TASK:
            buffer = [_edges_to_stars(buffer, level)]
            edge_count = len(buffer[0][0])
            if edge_count > LINKS_PER_TASK // 2:
                yield buffer.pop()
                edge_count = 0
    if edge_count:
        yield _edges_to_stars(buffer, level)


def merge_stars(
    stars_df: DataFrame, edges_per_task: int = LINKS_PER_TASK, level: int = 1
) -> DataFrame:
    """Merge the output of :func:`local_stars` into one row per ``node`` with its final ``root``."""
    observation = Observation()
    per_node_df = stars_df.groupBy("node").agg(F.collect_set("root").alias("roots"))
    roots_df = materialize(
        per_node_df.observe(observation, F.sum(F.size("roots") - 1).alias("links"))
    )
    parents_df = roots_df.select("node", F.array_min("roots").alias("root"))
    if not (edge_count := observation.get["links"]):
        return parents_df
    edges_df = roots_df.select(
        F.explode("roots").alias("node"), F.array_min("roots").alias("root")
    )
    edges_df = edges_df.filter(F.col("node") != F.col("root"))

    def contract_partition(batches: Batches) -> Iterator[Edges]:
        edge_batches = (
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )
        return local_stars(edge_batches, level)

    # Range partitioning co-locates a root's edges but splits high-degree roots to avoid skew.
    partitioned_df = edges_df.repartitionByRange(
        ceil(edge_count / edges_per_task), "root", "node"
    )
    final_roots_df = merge_stars(
        map_partitions(partitioned_df, STAR_COLUMNS, contract_partition),
        edges_per_task,
        level + 1,
    )
    joined_df = salted_join(parents_df, final_roots_df.toDF("root", "final"), ["root"])
    return joined_df.select("node", F.coalesce("final", "root").alias("root"))


def _edges_to_stars(edge_batches: list[Edges], level: int) -> Edges:
    nodes, endpoints = np.unique(
        np.hstack([np.stack(batch) for batch in edge_batches]), return_inverse=True
    )
    hash_order = np.argsort(mix64(mix64(nodes.view(np.uint64)) + np.uint64(level)))
    left, right = np.argsort(hash_order)[endpoints.reshape(2, -1)]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return nodes[hash_order], nodes[hash_order[parent]]
