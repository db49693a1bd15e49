"""Predict star ratings from review text."""

from datetime import date

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.terms import StopList, count_terms_per_text
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import materialize, materialize_with_stats

_MIN_STARS, _MAX_STARS = 1.0, 5.0
_SHRINKAGE_MIDPOINT = 3.5
_L2_PENALTY = 0.5
_MAX_ITERATIONS = 25


def predict_stars(
    reviews: DataFrame, stop_words: DataFrame, cutoff: date, n_features: int = 1 << 18
) -> DataFrame:
    """Return ``review_id``, ``predicted_overall`` for reviews that are unrated or received on or after ``cutoff``.

    Fits a ridge regression to the text of the remaining reviews using L-BFGS. Every term is hashed to
    one of ``n_features`` features, so no term is dropped regardless of vocabulary size.
    """
    is_training = (F.to_date("received_at") < cutoff) & F.col("overall").between(
        _MIN_STARS, _MAX_STARS
    )
    rows = reviews.select(
        "review_id",
        F.when(is_training, F.col("overall")).alias("label"),
        F.col("review_text").alias("text"),
    )
    stop_list, texts = run_concurrently(
        reviews.sparkSession,
        lambda: StopList(stop_words),
        lambda: materialize_with_stats(
            rows.distinct(), mean=F.avg("label"), variance=F.var_pop("label")
        ),
    )
    review_terms = (
        count_terms_per_text(texts.frame, stop_list, texts.n_rows)
        .unionByName(texts.frame.drop("text"), allowMissingColumns=True)
        .groupBy("review_id", "label")
        .agg(F.collect_list("term").alias("terms"))
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=n_features, binary=True
    )
    hashed = materialize(hasher.transform(review_terms))
    unlabelled = hashed.where("label IS NULL")
    if texts.totals["variance"]:
        predictions = _fit(
            hashed.where("label IS NOT NULL"), hasher, **texts.totals
        ).transform(unlabelled)
    else:
        predictions = unlabelled.withColumn(
            "prediction", F.lit(texts.totals["mean"] or (_MIN_STARS + _MAX_STARS) / 2)
        )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(_MIN_STARS)), F.lit(_MAX_STARS)
    )
    return predictions.select(
        "review_id", F.round(clipped_prediction, 9).alias("predicted_overall")
    )


def _fit(
    examples: DataFrame, hasher: HashingTF, mean: float, variance: float
) -> PipelineModel:
    """Fit the regression pipeline, shrinking noisy features according to the z-score of their mean rating.

    The ridge penalty is applied as one pseudo-observation per feature, labelled with the mean. Unlike ``regParam``,
    these are included in Spark's standardisation, which keeps the problem well conditioned even for rare features.
    """
    features = examples.select(
        F.explode(F.unwrap_udt("present")["indices"]).alias("feature"), "label"
    )
    z_score_expr = F.sum(F.col("label") - mean) / F.sqrt(F.count("*") * variance)
    feature_indices, z_scores = map(
        np.asarray, features.groupBy("feature").agg(z_score_expr).toArrow()
    )
    feature_weights = np.zeros(hasher.getNumFeatures())
    feature_weights[feature_indices] = z_scores**4 / (
        z_scores**4 + _SHRINKAGE_MIDPOINT**4
    )
    scalers = [
        Normalizer(inputCol="present", outputCol="unit"),
        ElementwiseProduct(
            inputCol="unit",
            outputCol="features",
            scalingVec=DenseVector(feature_weights),
        ),
    ]
    single_terms = (
        examples.select(F.explode("terms").alias("term"))
        .distinct()
        .select(F.array("term").alias("terms"))
    )
    prior = (
        hasher.transform(single_terms)
        .select("present")
        .distinct()
        .select("*", F.lit(mean), F.lit(_L2_PENALTY))
    )
    training_rows = (
        PipelineModel(scalers)
        .transform(examples)
        .selectExpr("features", "label", "1D AS n")
        .union(prior)
    )
    regression = LinearRegression(
        solver="l-bfgs", weightCol="n", maxIter=_MAX_ITERATIONS
    )
    return PipelineModel([*scalers, regression.fit(materialize(training_rows))])
