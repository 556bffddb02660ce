"""Connected components of a graph of any size and diameter.

Uses randomized contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node is merged into its lowest-hash neighbour. This needs a logarithmic
number of passes even on long chains, and high-degree nodes are pre-aggregated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import join_dimension
from airshed.workspace import written

# Contraction stops at this many edges (8 MB); a single task then runs union-find on them.
EDGES_PER_TASK = 500_000


def with_component(
    rows: DataFrame, links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Replace each row's ``node`` with ``component``, the id of its connected component.

    ``links`` is an undirected edge list of node ids ``a`` and ``b``, and may contain duplicates.
    """
    contractions = []
    links = _deduplicate_edges(links)
    while links.count() > links_per_task:
        leaders = written(_elect_leaders(links, seed=len(contractions)))
        links = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(links, "a", leaders), "b", leaders)
        )
        contractions.append(leaders)

    components = written(
        links.coalesce(1).mapInArrow(_run_union_find, "node BIGINT, leader BIGINT")
    )
    for leaders in reversed(contractions):
        components = written(_relabel_nodes(leaders, "leader", components))
    return _relabel_nodes(rows, "node", components).withColumnRenamed(
        "node", "component"
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    canonical_edges = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return written(canonical_edges.filter(F.col("a") < F.col("b")).distinct())


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = links.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel_nodes(rows: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    leader_lookup = leaders.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    joined = join_dimension(rows, leader_lookup, [node_col], rows.columns)
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        rows.columns
    )


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest id in its component using union-find with path compression."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    node_indices = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while np.not_equal(*(edge_roots := root[node_indices])).any():
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "leader": nodes[root]})
