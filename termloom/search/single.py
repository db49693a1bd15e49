"""Keyword search for a single query, given as the lines of a query file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.formats import score_line
from termloom.functions.weights import normalize_weight, term_weight
from termloom.operators.index import Index
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows
from termloom.search.keywords import as_single_query, compute_query_weights
from termloom.search.scoring import ranking_order


def join_query_weights(
    index: Index, query_lines: DataFrame, normalize: bool = False
) -> DataFrame:
    """Join each posting's ``tf`` and ``df`` with its term's ``query_weight`` (0 if not in the query)."""
    query_weights = compute_query_weights(
        index, as_single_query(query_lines), normalize
    ).select("term", "query_weight")
    joined = join_lookup(
        index.frequencies, query_weights, "term", "left", index.term_load
    )
    return joined.selectExpr(
        "doc_id", "term", "tf", "df", "coalesce(query_weight, 0) AS query_weight"
    )


def compute_term_products(
    index: Index, query_lines: DataFrame, scheme: str = "tfidf"
) -> DataFrame:
    """Return each posting's normalised ``weight``, its ``query_weight`` and their ``product``.

    A document's score is the sum of its products.
    """
    query_weights = compute_query_weights(index, as_single_query(query_lines)).select(
        "term", "query_weight"
    )
    joined = join_lookup(
        index.vectors(scheme).entries, query_weights, "term", "left", index.term_load
    )
    return joined.fillna({"query_weight": 0}).selectExpr(
        "doc_id", "term", "weight", "query_weight", "weight * query_weight AS product"
    )


def score_documents(
    index: Index, query_lines: DataFrame, scheme: str = "tfidf", normalize: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``score`` for every document with at least one term, including zero scores."""
    postings = join_query_weights(index, query_lines, normalize)
    return postings.groupBy("doc_id").agg(
        _cosine_score(scheme, index.n_files).alias("score")
    )


def top_documents(
    index: Index,
    query_lines: DataFrame,
    n: int | None = 10,
    scheme: str = "tfidf",
    normalize: bool = False,
) -> DataFrame:
    """Return ``rank``, ``doc_id``, ``score`` for the top ``n`` documents, or all if ``n`` is ``None``."""
    scores = score_documents(index, query_lines, scheme, normalize)
    return top_rows(scores, ranking_order(), n).select("rank", "doc_id", "score")


def top_documents_by_scheme(
    index: Index,
    query_lines: DataFrame,
    schemes: Sequence[str],
    n: int = 10,
    normalize: bool = False,
) -> DataFrame:
    """Compute :func:`top_documents` for several schemes in a single pass, adding a ``scheme`` column."""
    score_columns = (
        _cosine_score(scheme, index.n_files).alias(scheme) for scheme in schemes
    )
    wide_scores = (
        join_query_weights(index, query_lines, normalize)
        .groupBy("doc_id")
        .agg(*score_columns)
    )
    scores = wide_scores.unpivot("doc_id", list(schemes), "scheme", "score")
    return top_rows(scores, ranking_order(), n, by=["scheme"]).select(
        "scheme", "rank", "doc_id", "score"
    )


def with_report_line(hits: DataFrame, digits: int = 9) -> DataFrame:
    """Add a ``report_line`` column with each hit's formatted document id and score."""
    return hits.withColumn("report_line", score_line("doc_id", "score", digits))


def _cosine_score(scheme: str, n_files: int) -> Column:
    """Build the cosine score expression. With a single query, one aggregation gives the dot product and norm."""
    weight = term_weight(scheme, n_files)
    return normalize_weight(
        F.sum(weight * F.col("query_weight")), F.sqrt(F.sum(weight * weight))
    )
