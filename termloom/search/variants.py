"""Search variants: fast approximate search, pseudo-relevance feedback and similar-document search."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.weights import term_weight
from termloom.operators.index import Index
from termloom.operators.vectors import Vectors
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows
from termloom.plans.storage import Measured, materialize, materialize_with_stats
from termloom.search.batch import PreparedKeywordSearch
from termloom.search.keywords import match_keywords, compute_query_weights
from termloom.search.scoring import (
    ranking_order,
    cosine_scores,
    score_pairs,
    score_with_thresholds,
    top_hits,
    top_matches,
)

_DOCUMENTS_PER_HIT = 20
_MAX_SCORE_THRESHOLD = 0.1
_TIE_MARGIN = 1e-8


def search_approximate(
    index: Index, queries: DataFrame, n: int = 10, scheme: str = "tfidf"
) -> DataFrame:
    """Return up to ``n`` matches per query with exact scores, using one scan that shuffles one row per document.

    A score is a sum over a query's m keywords, so a document that reaches a threshold gets at least 1/m of
    it from its highest-weighted keyword. Only such documents are scored, which prunes the many that contain
    only a common word. The threshold is estimated from term statistics and is confirmed once ``n`` documents
    reach it. Otherwise the query is rescored with its ``n``-th best score so far as the threshold, or with 0
    if it has fewer matches. A poor estimate therefore costs time but does not reduce recall.
    """
    weight = term_weight(scheme, index.n_files)
    keywords = materialize_with_stats(
        _with_score_thresholds(index, compute_query_weights(index, queries), weight, n)
    )
    query_terms = keywords.frame.select(
        "term", F.lit(True).alias("is_keyword")
    ).distinct()
    postings = join_lookup(
        index.frequencies,
        replace(keywords, frame=query_terms),
        "term",
        "left",
        index.term_load,
    )
    keyword_weights = F.collect_list(
        F.when(F.col("is_keyword"), F.struct("term", weight.alias("weight")))
    )
    documents = postings.groupBy("doc_id").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"), keyword_weights.alias("held")
    )
    candidates = materialize(documents.where("norm > 0 AND size(held) > 0"))

    initial_matches = materialize(
        top_matches(_score_candidates(candidates, keywords, index), n)
    )
    cutoff_scores = initial_matches.where(F.col("rank") == n).selectExpr(
        "query_id", f"score - {_TIE_MARGIN} AS reached"
    )
    retry_keywords = keywords.frame.join(cutoff_scores, "query_id", "left").withColumn(
        "reached", F.zeroifnull("reached")
    )
    retry_keywords = materialize_with_stats(
        retry_keywords.where("reached < floor")
        .drop("floor")
        .withColumnRenamed("reached", "floor")
    )
    if not retry_keywords.n_rows:
        return initial_matches
    retry_matches = top_matches(_score_candidates(candidates, retry_keywords, index), n)
    return initial_matches.join(
        retry_keywords.broadcast_if_small(), "query_id", "left_anti"
    ).unionByName(retry_matches)


def _score_candidates(
    candidates: DataFrame, keywords: Measured, index: Index
) -> DataFrame:
    """Compute exact scores for a superset of the documents that reach their query's threshold (``floor``)."""
    entries = candidates.selectExpr(
        "doc_id", "norm", "map_from_entries(held) AS own", "inline(held)"
    )
    qualifying_entries = join_lookup(entries, keywords, "term", load=index.term_load)
    qualifying_entries = qualifying_entries.where(
        "weight * size(terms) * query_weight >= floor * norm"
    )
    weight_sum = F.expr(
        "aggregate(terms, 0D, (so_far, keyword) -> so_far + coalesce(own[keyword], 0))"
    )
    return qualifying_entries.groupBy("doc_id", "query_id").agg(
        F.max(weight_sum * F.expr("query_weight / norm")).alias("score")
    )


def _with_score_thresholds(
    index: Index, keywords: DataFrame, weight: Column, n: int
) -> DataFrame:
    """Add to each keyword its query's ``terms`` and ``floor``, a score that ``n`` documents are likely to reach.

    A keyword with a high document frequency is likely to reach, in ``n`` documents, the weight of a single
    occurrence in a document of average norm. The threshold is the score contribution of the largest such weight.
    """
    terms_with_mean_tf = index.terms.frame.withColumn("tf", F.expr("occurrences / df"))
    average_norm = terms_with_mean_tf.agg(
        F.sqrt(F.sum(F.col("df") * weight * weight) / max(index.n_files, 1))
    ).scalar()
    estimated_weight = F.when(
        F.col("df") >= _DOCUMENTS_PER_HIT * n, F.try_divide(weight, average_norm)
    )
    query_window = Window.partitionBy("query_id")
    return (
        keywords.withColumn("tf", F.lit(1))
        .withColumn("mark", F.coalesce(estimated_weight, F.lit(0.0)))
        .select(
            "query_id",
            "term",
            "query_weight",
            F.collect_list("term").over(query_window).alias("terms"),
            (
                F.least(F.max("mark").over(query_window), F.lit(_MAX_SCORE_THRESHOLD))
                * F.col("query_weight")
            ).alias("floor"),
        )
    )


def search_with_feedback(search: PreparedKeywordSearch, n: int = 10) -> DataFrame:
    """Expand each query with the mean vector of its top ``n`` matches and search again.

    This retrieves relevant documents that do not contain the original keywords. A query with no matches
    produces no rows.
    """
    vectors = search.vectors
    n_feedback_docs = F.count("*").over(Window.partitionBy("query_id")).alias("n_liked")
    feedback_docs = materialize(
        top_matches(search.scores(), n).select("query_id", "doc_id", n_feedback_docs)
    )
    entries = materialize(vectors.entries_of(feedback_docs))
    original_keywords = search.keywords.frame.join(
        feedback_docs, "query_id", "left_semi"
    )
    summed_weights = (
        entries.selectExpr("query_id", "term", "weight / n_liked AS weight")
        .unionByName(
            original_keywords.selectExpr("query_id", "term", "query_weight AS weight")
        )
        .groupBy("query_id", "term")
        .agg(F.sum("weight").alias("weight"))
    )
    norms = summed_weights.groupBy("query_id").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    normalized_weights = summed_weights.join(norms, "query_id").selectExpr(
        "query_id", "term", "weight / length AS query_weight"
    )
    expanded_keywords = materialize_with_stats(
        match_keywords(search.index, normalized_weights)
    )

    # For a query with n feedback documents, their minimum new score is a lower bound for the top n hits.
    rescored = score_pairs(entries.where(F.col("n_liked") == n), expanded_keywords)
    thresholds = rescored.groupBy("query_id").agg(F.min("score").alias("floor"))
    return top_hits(
        vectors,
        score_with_thresholds(vectors, expanded_keywords, thresholds),
        feedback_docs,
        n,
    )


def find_similar_documents(
    vectors: Vectors, source_docs: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most similar documents for each ``doc_id`` in ``source_docs``, excluding itself.

    Returns ``doc_id``, ``rank``, ``similar_doc``, ``cosine``. Duplicates of a source document are not excluded.
    """
    query_docs = materialize(
        source_docs.selectExpr("doc_id", "doc_id AS query_id").distinct()
    )
    query_weights = vectors.entries_of(query_docs).selectExpr(
        "query_id", "term", "weight AS query_weight"
    )
    hits = top_hits(vectors, cosine_scores(vectors, query_weights), query_docs, n + 1)
    neighbors = hits.where("doc_id != query_id").drop("rank")
    return top_rows(neighbors, ranking_order(), n, by=["query_id"]).selectExpr(
        "query_id AS doc_id", "rank", "doc_id AS similar_doc", "score AS cosine"
    )
