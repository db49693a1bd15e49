"""Connected components by alternating large-star and small-star steps (Kiveris et al., "Connected components
in MapReduce and beyond", 2014). The edge count never grows, and no adjacency list is collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.rows import join_totals, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges(node, other)`` to its ``root``, the smallest node in its component."""
    directed_edges = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    forest = store(directed_edges.distinct())
    while not _is_star_forest(forest):
        forest = store(_small_star(_large_star(forest)))
    return forest


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    edges_with_min = join_totals(
        edges,
        _get_min_neighbors(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return edges_with_min.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    edges_with_min = join_totals(edges, _get_min_neighbors(edges), "node")
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    role_counts = endpoints.groupBy("node").agg(
        F.expr("count_if(has_root) + int(bool_or(NOT has_root)) AS n_roles")
    )
    return role_counts.where("n_roles > 1").count() == 0
