"""Score documents against a batch of query vectors and select the top hits.

``query_vectors`` has ``query_id``, ``term`` and ``query_weight``, L2-normalised per query. Only the
postings of query terms are shuffled, and only as partial sums per document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.common import round_for_comparison
from termloom.operators.vectors import Vectors
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows
from termloom.plans.storage import Measured, materialize, materialize_with_stats

_HIT_COLUMNS = ("query_id", "rank", "doc_id", "score")
_PRUNED_SCORE_FRACTION = 0.6
_TOLERANCE = 1e-6


def ranking_order() -> list[Column]:
    """Return the sort order for hits: rounded score descending, then document id ascending."""
    return [round_for_comparison("score").desc(), F.asc("doc_id")]


def is_match() -> Column:
    """Return a predicate that is true when ``score``, rounded to nine decimals, is positive."""
    return round_for_comparison("score") > 0


def sum_weight_products(matches: DataFrame) -> DataFrame:
    """Sum ``weight * query_weight`` over shared terms, returning ``query_id``, ``doc_id``, ``score``."""
    return matches.groupBy("query_id", "doc_id").agg(
        F.expr("sum(weight * query_weight) AS score")
    )


def cosine_scores(vectors: Vectors, query_vectors: Measured | DataFrame) -> DataFrame:
    """Return ``query_id``, ``doc_id``, ``score`` for each query-document pair that shares a term."""
    return vectors.divide(
        sum_weight_products(vectors.join_terms(query_vectors)), "score"
    )


def score_pairs(entries: DataFrame, query_vectors: Measured) -> DataFrame:
    """Score selected query-document pairs from document vector entries labelled with ``query_id``."""
    return sum_weight_products(
        join_lookup(entries, query_vectors, ["query_id", "term"])
    )


def score_with_thresholds(
    vectors: Vectors, query_vectors: Measured, thresholds: DataFrame
) -> DataFrame:
    """Return exact scores for a superset of the documents that reach their query's threshold (``floor``).

    A long query contains common terms, so it matches nearly every document. The terms with the most
    postings (column ``df``) relative to their weight are therefore pruned from the first pass, as long
    as their combined L2 norm stays well below the threshold. That norm is an upper bound on their
    contribution to a unit vector's score, so they are looked up only for candidates that can still
    reach the threshold. A query without a threshold is scored without pruning.
    """
    cost_expr = "floor(log2(df / (pow(query_weight, 2) + 1e-30))) AS price"
    term_costs = query_vectors.frame.selectExpr("*", cost_expr)
    cost_buckets = term_costs.groupBy("query_id", "price").agg(
        F.expr("sum(pow(query_weight, 2)) AS square")
    )
    cost_desc_window = Window.partitionBy("query_id").orderBy(F.desc("price"))
    cutoffs = materialize_with_stats(
        cost_buckets.withColumn(
            "length", F.sqrt(F.sum("square").over(cost_desc_window))
        )
        .join(thresholds, "query_id")
        .where(f"length < {_PRUNED_SCORE_FRACTION} * floor")
        .groupBy("query_id")
        .agg(
            F.min("price").alias("cut"),
            F.expr(f"min(floor - length) - {_TOLERANCE} AS needed"),
        )
    )
    query_terms = materialize_with_stats(
        join_lookup(term_costs, cutoffs, "query_id", "left")
    )
    is_pruned = F.expr("(price >= cut) IS TRUE")
    partial_scores = join_lookup(
        cosine_scores(vectors, query_terms.where(~is_pruned)),
        cutoffs,
        "query_id",
        "left",
    )
    candidates = materialize(partial_scores.where("needed IS NULL OR score >= needed"))
    candidate_entries = vectors.entries_of(
        candidates.where("needed IS NOT NULL").select("query_id", "doc_id")
    )
    residual_scores = score_pairs(candidate_entries, query_terms.where(is_pruned))
    return _sum_partial_scores(
        candidates.select(*residual_scores.columns).unionByName(residual_scores)
    )


def top_matches(scores: DataFrame, n: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id``, ``score`` for up to ``n`` top documents per query scoring above 0."""
    return top_rows(
        scores.where(is_match()), ranking_order(), n, by=["query_id"]
    ).select(*_HIT_COLUMNS)


def top_hits(
    vectors: Vectors, scores: DataFrame, query_ids: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` documents per query, padding short results with zero-score documents.

    Ties are broken by ascending id, so only the first ``n`` documents in the corpus are needed as padding.
    """
    first_doc_ids = (
        vectors.documents.frame.orderBy("doc_id").limit(n).agg(F.collect_list("doc_id"))
    )
    padding = query_ids.select(
        "query_id", first_doc_ids.scalar().alias("first")
    ).selectExpr("query_id", "explode(first) AS doc_id", "0D AS score")
    top_scores = top_rows(scores, ranking_order(), n, by=["query_id"]).drop("rank")
    merged = _sum_partial_scores(
        top_scores.unionByName(padding).repartition("query_id")
    )
    return top_rows(merged, ranking_order(), n, by=["query_id"]).select(*_HIT_COLUMNS)


def _sum_partial_scores(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy("query_id", "doc_id").agg(
        F.sum("score").alias("score")
    )
