"""Pointwise learning to rank for search candidates, trained on human relevance grades."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.learning.ridge import fit_ridge
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import number_rows
from termloom.plans.storage import materialize_with_stats
from termloom.search.batch import PreparedKeywordSearch

_FEATURES = ("score", "sqrt(score)", "coverage", "signum(coverage)", "ln(n_terms)")
_L2_PENALTY = 1e-3


def rank_candidates(search: PreparedKeywordSearch, labels: DataFrame) -> DataFrame:
    """Return ``query_id``, ``doc_id``, ``predicted_grade``, ``rank`` for the held-out pairs in ``labels``.

    ``labels`` has ``query_id``, ``doc_id``, ``grade`` and ``held_out``. Held-out grades are never
    used. If there are no training grades, every prediction is 0.
    """
    training_grade = F.when(~F.col("held_out"), F.col("grade"))
    pairs = labels.groupBy("query_id", "doc_id").agg(
        F.avg(training_grade).alias("label"),
        F.count(training_grade).alias("n"),
        F.bool_or("held_out").alias("asked"),
    )
    pair_features = materialize_with_stats(
        _build_pair_features(pairs, search), n_graded=F.count("label")
    )
    features = [F.expr(feature) for feature in _FEATURES]
    prediction = F.lit(0.0)
    if pair_features.totals["n_graded"]:
        examples = pair_features.frame.where("n > 0").withColumn(
            "features", array_to_vector(F.array(*features))
        )
        intercept, coefficients = fit_ridge(examples, _L2_PENALTY)
        prediction = sum(
            (coef * feature for coef, feature in zip(coefficients, features)),
            F.lit(intercept),
        )
    predictions = pair_features.frame.where("asked").select(
        "query_id", "doc_id", F.round(prediction, 9).alias("predicted_grade")
    )
    return number_rows(
        predictions, [F.desc("predicted_grade"), "doc_id"], by=["query_id"]
    )


def _build_pair_features(pairs: DataFrame, search: PreparedKeywordSearch) -> DataFrame:
    """Add ranking features to query-document pairs, dropping pairs with an unknown query or document.

    The features are the cosine ``score``, the ``coverage`` of the query's keywords, and the document's
    ``n_terms``.
    """
    matches = search.matches.groupBy("query_id", "doc_id").agg(
        F.expr("sum(weight * query_weight) AS dot"),
        F.expr("sum(query_weight * query_weight) AS coverage"),
    )
    return (
        join_lookup(pairs, search.query_ids, "query_id", "left_semi")
        .join(matches, ["query_id", "doc_id"], "left")
        .join(search.vectors.documents.broadcast_if_small(), "doc_id")
        .fillna({"coverage": 0.0})
        .selectExpr("*", "coalesce(try_divide(dot, divisor), 0) AS score")
    )
