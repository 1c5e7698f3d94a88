"""Distributed connected components using only DataFrame operations.

Each iteration connects every node to its smallest neighbour, shortcuts that edge to the grandparent, and moves all
other edges to the parents of their endpoints; see Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
Connected Components" (2019). It converges in few iterations even on long chains, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.runtime.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node, where `root` is the smallest node in its component.

    `edges` has two columns of the same sortable type. Direction, duplicates, self-loops and edges with a null endpoint
    are ignored. Adjacency lists are never collected: partial aggregation and AQE skew joins handle high-degree nodes.
    """
    current_edges = _orient_edges(edges.toDF("one", "other"))
    while True:
        endpoints = current_edges.selectExpr(
            "inline(array(struct(node, root), struct(root AS node, NULL AS root)))"
        )
        # At convergence, each component is a star: a node either has no smaller neighbour or is a leaf.
        not_converged = F.expr("count(root) > 0 AND count(*) > 1 AS unfinished")
        parents = checkpoint(
            endpoints.groupBy("node").agg(
                F.expr("coalesce(min(root), node) AS parent"), not_converged
            )
        )
        if parents.filter("unfinished").isEmpty():
            return current_edges
        edges_with_parents = current_edges.join(
            parents.select("node", "parent"), "node"
        ).join(parents.selectExpr("node AS root", "parent AS other"), "root")
        current_edges = _orient_edges(
            edges_with_parents.selectExpr(
                "if(root = parent, node, parent) AS one", "other"
            )
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient `one, other` edges from the larger `node` to the smaller `root`, dropping self-loops and duplicates."""
    oriented = edges.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    return checkpoint(oriented.distinct())
