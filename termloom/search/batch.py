"""Batch keyword search over multiple queries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.weights import term_weight
from termloom.operators.index import Index
from termloom.operators.products import with_prices, with_reviewer_counts
from termloom.plans.joins import join_lookup
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import materialize, materialize_with_stats
from termloom.search.keywords import extract_query_keywords, compute_query_weights
from termloom.search.scoring import sum_weight_products, top_hits, top_matches
from termloom.sources.postings import PostingFiles


class PreparedKeywordSearch:
    """A set of queries prepared against one index under one weighting scheme."""

    def __init__(
        self,
        index: Index,
        queries: DataFrame,
        scheme: str = "tfidf",
        normalize: bool = False,
    ):
        self.index = index
        self.scheme = scheme
        self.query_ids = queries.select("query_id")
        self.vectors, self.keywords = run_concurrently(
            index.spark,
            lambda: index.vectors(scheme, reread=False),
            lambda: materialize_with_stats(
                compute_query_weights(index, queries, normalize)
            ),
        )

    @cached_property
    def matches(self) -> DataFrame:
        """Keywords joined with their postings and unnormalised ``weight``, from a single index scan."""
        weight = term_weight(self.scheme, self.index.n_files)
        return self.index.join_terms(self.keywords).withColumn("weight", weight)

    def scores(self) -> DataFrame:
        """Return ``query_id``, ``doc_id``, ``score`` for the documents that contain a keyword."""
        return self.vectors.divide(sum_weight_products(self.matches), "score")

    def hits(self, n: int = 10) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id``, ``score`` for the top ``n`` documents per query."""
        return top_hits(self.vectors, self.scores(), self.query_ids, n)

    def breakdown(self, n: int = 10) -> DataFrame:
        """Return each matched keyword's contribution to a hit's score, with its ``tf`` and ``df``."""
        contributions = self.matches.selectExpr(
            "*", "weight * query_weight AS contribution"
        )
        hits = materialize_with_stats(self.hits(n).drop("score")).broadcast_if_small()
        normalized = self.vectors.divide(
            contributions.join(hits, ["query_id", "doc_id"]), "contribution"
        )
        return normalized.select(
            "query_id", "rank", "doc_id", "term", "tf", "df", "contribution"
        )


def search_postings(
    posting_files: PostingFiles, queries: DataFrame, n: int = 10
) -> DataFrame:
    """Return up to ``n`` top matches per query, using only its terms' blocks in a stored index."""
    blocks = materialize(
        posting_files.lookup(materialize_with_stats(extract_query_keywords(queries)))
    )
    query_norms = (
        blocks.where("block = 0")
        .groupBy("query_id")
        .agg(F.expr("sqrt(count(*)) AS length"))
    )
    scores = (
        join_lookup(blocks, query_norms, "query_id")
        .selectExpr(
            "query_id",
            "length",
            "inline(arrays_zip(doc_ids, weights)) AS (doc_id, weight)",
        )
        .groupBy("query_id", "doc_id")
        .agg(F.expr("sum(weight / length) AS score"))
    )
    return top_matches(scores, n)


def top_product_hits(
    search: PreparedKeywordSearch, reviews: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` listed products per query over review texts, with reviewer counts and prices."""
    product_ids = products.selectExpr("asin AS doc_id").distinct()
    hits = top_matches(
        search.scores().join(product_ids, "doc_id"), n
    ).withColumnRenamed("doc_id", "asin")
    hits_with_counts = with_reviewer_counts(hits, reviews)
    return with_prices(
        hits_with_counts.select("query_id", "rank", "asin", "score", "n_reviewers"),
        products,
    )
