"""Operations on the bipartite graph of products and reviewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.operators.products import distinct_reviewer_pairs
from termloom.plans.joins import join_lookup
from termloom.plans.storage import Measured, materialize_with_stats

_MIN_PAIRS_TO_SHRINK = 2_000_000


def compute_k_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Compute the largest subgraph in which every product and reviewer has degree at least ``k``.

    Returns ``asin``, ``reviewer_id``, and their ``n_reviewers`` and ``n_products`` within the core.
    Nodes with degree below ``k`` are pruned until none remain. Each iteration shuffles only the degrees
    and the edges of newly pruned nodes. Once most edges are removed, the rest are materialized again
    so that the many later iterations scan little more than the core.
    """
    node_key = ["is_product", "node"]
    is_below_k = F.col("degree") < k
    totals = {"n_weak": F.count_if(is_below_k), "n_ends": total("degree")}
    pairs = materialize_with_stats(distinct_reviewer_pairs(reviews))
    degrees = materialize_with_stats(
        _to_directed_edges(pairs.frame)
        .groupBy(*node_key)
        .agg(F.count("*").alias("degree")),
        **totals,
    )
    stored_degrees = degrees
    while degrees.totals["n_weak"]:
        if (
            pairs.n_rows > _MIN_PAIRS_TO_SHRINK
            and degrees.totals["n_ends"] < pairs.n_rows
        ):
            pairs = materialize_with_stats(_with_degrees(pairs.frame, degrees))
            stored_degrees = degrees
        load = stored_degrees.frame.withColumnRenamed("degree", "load")
        pruned_edges = join_lookup(
            _to_directed_edges(pairs.frame),
            degrees.where(is_below_k).select(*node_key),
            node_key,
            "left_semi",
            load,
        )
        decrements = pruned_edges.selectExpr(
            "NOT is_product AS is_product", "neighbour AS node", "NULL AS degree"
        )
        updated_degrees = (
            degrees.frame.where(~is_below_k)
            .unionByName(decrements)
            .groupBy(*node_key)
            .agg(F.expr("max(degree) - count_if(degree IS NULL) AS degree"))
        )
        degrees = materialize_with_stats(
            updated_degrees.where("degree IS NOT NULL"), **totals
        )
    return _with_degrees(pairs.frame, degrees)


def _to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into one edge per direction: ``is_product``, ``node``, ``neighbour``."""
    return pairs.selectExpr(
        "stack(2, true, string(asin), string(reviewer_id), false, string(reviewer_id), string(asin))"
        " AS (is_product, node, neighbour)"
    )


def _with_degrees(pairs: DataFrame, degrees: Measured) -> DataFrame:
    """Keep pairs with both endpoints in ``degrees``, and add ``n_reviewers`` and ``n_products``."""
    edges = pairs.select("asin", "reviewer_id")
    for is_product, node_col, degree_col in (
        (True, "asin", "n_reviewers"),
        (False, "reviewer_id", "n_products"),
    ):
        node_degrees = degrees.where(F.col("is_product") == is_product)
        node_id = F.col("node").cast(pairs.schema[node_col].dataType).alias(node_col)
        edges = join_lookup(
            edges,
            node_degrees.select(node_id, F.col("degree").alias(degree_col)),
            node_col,
        )
    return edges.select("asin", "reviewer_id", "n_reviewers", "n_products")
