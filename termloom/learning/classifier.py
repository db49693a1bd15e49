"""Supervised topic classification of documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.common import round_for_comparison
from termloom.operators.vectors import Vectors
from termloom.plans.joins import join_lookup
from termloom.plans.storage import materialize
from termloom.search.scoring import cosine_scores, is_match


def classify_topics(vectors: Vectors, examples: DataFrame) -> DataFrame:
    """Train on ``examples(doc_id, topic)`` and return ``doc_id``, ``predicted_topic`` for all documents.

    Uses a Rocchio classifier: each topic's centroid is the normalised sum of its training vectors, and
    each document is assigned to the nearest centroid by cosine similarity. Centroids are robust to a
    few wrong labels, and the model stays a DataFrame regardless of the number of terms and topics.
    Documents that match no centroid fall back to the most frequent topic.
    """
    documents = vectors.documents.select("doc_id")
    labels = examples.select("doc_id", "topic").dropna().distinct()
    topic_weights = materialize(
        vectors.entries_of(labels)
        .groupBy("topic", "term")
        .agg(F.sum("weight").alias("weight"))
    )
    norms = topic_weights.groupBy("topic").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    centroids = join_lookup(
        topic_weights, norms.where("length > 0"), "topic"
    ).selectExpr("topic AS query_id", "term", "weight / length AS query_weight")
    nearest_topics = (
        cosine_scores(vectors, centroids)
        .where(is_match())
        .groupBy("doc_id")
        .agg(
            F.min(F.struct(-round_for_comparison("score"), "query_id"))[
                "query_id"
            ].alias("topic")
        )
    )
    matched_labels = labels.join(documents.broadcast_if_small(), "doc_id", "left_semi")
    most_frequent_topic = matched_labels.agg(
        F.mode("topic", deterministic=True)
    ).scalar()
    return documents.frame.join(nearest_topics, "doc_id", "left").select(
        "doc_id", F.coalesce("topic", most_frequent_topic).alias("predicted_topic")
    )
