"""Connected components, computed first within blocks of the graph and then across them.

The cross-block step uses graph contraction. Each iteration merges every node into the neighbour that
ranks first in a new pseudo-random order and drops the resulting self-loops. The graph shrinks by a
constant factor per iteration regardless of topology, so a million-node chain takes only dozens of
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from airshed.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each integer ``node`` in the undirected edges ``(a, b, block)``.

    A component is labelled by one of its nodes. All edges of a ``block`` are processed in one task, so
    the caller must bound the block size. The result is correct for any block assignment, but keeping
    adjacent edges in the same block reduces the cross-block work.
    """
    return _merge_trees(materialize(_find_roots_per_block(edges), "block_roots"))


def connected_components_from_stars(edges: DataFrame) -> DataFrame:
    """Compute connected components for materialized edges ``(a, b)`` that point to a few star centres ``b``.

    The result is correct for any edges. No task collects a whole star, so one may span most of the graph.
    """
    centres = edges.selectExpr("b AS node", "b AS root").distinct()
    return _merge_trees(edges.selectExpr("a AS node", "b AS root").union(centres))


def _merge_trees(roots: DataFrame) -> DataFrame:
    """Merge trees that share a ``node``. Graph contraction runs on their roots only."""
    nodes = roots.groupBy("node").agg(F.min("root").alias("component"))
    cross_block_edges = roots.join(nodes, "node").selectExpr(
        "root AS a", "component AS b"
    )
    return _relabel(nodes, "component", _contract_graph(cross_block_edges))


def _find_roots_per_block(edges: DataFrame) -> DataFrame:
    """Run union-find on each block's edges and return every ``node`` with its ``root`` in that block."""

    def union_find(block: pa.Table) -> pa.Table:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for a, b in zip(block["a"].to_pylist(), block["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
        nodes = list(parents)
        return pa.table({"node": nodes, "root": [find_root(node) for node in nodes]})

    return edges.groupBy("block").applyInArrow(union_find, "node bigint, root bigint")


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Contract the graph and return the ``component`` of each ``node`` that has an edge to another node."""
    merges = []
    for seed in count():
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct(), "edges")
        if edges.isEmpty():
            break
        merges.append(materialize(_select_merge_targets(edges, seed), "merges"))
        edges = _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])

    labels = merges.pop() if merges else edges.toDF("node", "component")
    for merge in reversed(merges):
        labels = _relabel(merge, "component", labels)
    return labels


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    min_hash_node = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS offer"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64(offer, {seed})) AS component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labels = labels.select(col("node").alias(column), col("component").alias("_label"))
    relabelled = df.join(labels, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return relabelled.select(*df.columns)
