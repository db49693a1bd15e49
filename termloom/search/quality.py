"""Compare search rankings and evaluate them against human relevance judgements."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.weights import SCHEMES
from termloom.operators.index import Index
from termloom.plans.frames import union_all
from termloom.plans.ordering import top_rows
from termloom.plans.parallel import run_concurrently
from termloom.search.batch import PreparedKeywordSearch
from termloom.search.scoring import is_match


def top_hits_by_scheme(
    index: Index, queries: DataFrame, schemes: Sequence[str] = SCHEMES, n: int = 10
) -> DataFrame:
    """Return the top ``n`` documents per query and weighting scheme, with a ``scheme`` column."""

    def run_search(scheme: str) -> DataFrame:
        return (
            PreparedKeywordSearch(index, queries, scheme)
            .hits(n)
            .select(F.lit(scheme).alias("scheme"), "*")
        )

    return union_all(
        run_concurrently(
            index.spark, *(partial(run_search, scheme) for scheme in schemes)
        )
    )


def with_previous_rank(hits: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add each hit's rank in ``baseline`` as ``previous_rank``, or null if it is not in the baseline."""
    previous_ranks = baseline.selectExpr("query_id", "doc_id", "rank AS previous_rank")
    return hits.join(previous_ranks, ["query_id", "doc_id"], "left").select(
        *hits.columns, "previous_rank"
    )


def compare_hits(
    hits: DataFrame, baseline: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count each ranking's matches, those shared with ``baseline``, and those whose rank is unchanged."""
    ranked = with_previous_rank(hits.where(is_match()), baseline.where(is_match()))
    return ranked.groupBy(*by, "query_id").agg(
        F.count("*").alias("n_matches"),
        F.count("previous_rank").alias("n_shared"),
        F.expr("count_if(rank = previous_rank) AS n_same_rank"),
    )


def evaluate_hits(
    hits: DataFrame, labels: DataFrame, by: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """Compute ``n_relevant`` and ``ndcg`` at ``n`` for each ranking from graded relevance labels.

    ``labels`` has ``query_id``, ``doc_id`` and ``grade``; a document's gain is its highest grade.
    ``by`` lists grouping columns that distinguish multiple rankings for the same query. Queries
    with no grade above 0 cannot be evaluated and are omitted.
    """
    gains = (
        labels.where("grade > 0")
        .groupBy("query_id", "doc_id")
        .agg(F.max("grade").alias("gain"))
    )
    dcg = F.expr("coalesce(sum(gain / log2(rank + 1)), 0)")
    ideal_ranking = top_rows(gains, [F.desc("gain"), "doc_id"], n, by=["query_id"])
    ideal_dcg = ideal_ranking.groupBy("query_id").agg(dcg.alias("ideal"))
    return (
        hits.join(gains, ["query_id", "doc_id"], "left")
        .groupBy(*by, "query_id")
        .agg(F.expr("int(count(gain)) AS n_relevant"), dcg.alias("gained"))
        .join(ideal_dcg, "query_id")
        .select(*by, "query_id", "n_relevant", F.expr("gained / ideal AS ndcg"))
    )
