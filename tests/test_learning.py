"""Test each model on small synthetic datasets and check its accuracy on held-out data."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from termloom.learning import recommender
from termloom.learning.classifier import classify_topics
from termloom.learning.mixtures import TopicModel
from termloom.learning.ranker import rank_candidates
from termloom.learning.ratings import predict_stars
from termloom.search.batch import PreparedKeywordSearch
from tests.support import (
    SAMPLE_FILES,
    make_index,
    rows,
    make_stop_words_df,
    make_topic_texts,
)

KEYWORDS_SCHEMA = "query_id bigint, term string, weight double"
TOPIC_TEXTS = make_topic_texts(90)


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def topical(spark):
    return make_index(spark, TOPIC_TEXTS).vectors()


@pytest.fixture(scope="module")
def seven(spark):
    return make_index(spark, SAMPLE_FILES)


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def test_classifier_assigns_a_training_label_to_every_document(seven, table):
    labels = [
        ("f3.txt", "tech"),
        ("f5.txt", "music"),
        ("f5.txt", "music"),
        ("f5.txt", None),
        ("gone", "art"),
    ]
    predictions = classify_topics(
        seven.vectors(), table("doc_id string, topic string", labels)
    )
    assert [topic for _, topic in rows(predictions)] == [
        "music",
        "tech",
        "tech",
        "music",
        "music",
        "music",
    ]


def test_classifier_predicts_null_without_training_labels(seven, table):
    predictions = classify_topics(
        seven.vectors(), table("doc_id string, topic string", [])
    )
    assert rows(predictions, "predicted_topic") == [(None,)] * 6


def test_held_out_grades_do_not_leak_into_ranker(seven, table):
    queries = table(
        "query_id bigint, query_text string", [(1, "spark"), (2, "guitar"), (3, None)]
    )
    search = PreparedKeywordSearch(seven, queries)
    train_rows = [
        (1, "f1.txt", 3),
        (1, "f2.txt", 2),
        (1, "f3.txt", 0),
        (1, "f4.txt", 0),
        (1, "f5.txt", None),
    ]
    test_rows = [
        (2, "f1.txt", 3),
        (2, "f5.txt", 0),
        (2, "f5.txt", None),
        (3, "f1.txt", 1),
    ]
    test_rows += [(2, "f7.txt", 1), (9, "f1.txt", 1)]
    labels = table(
        "query_id bigint, doc_id string, grade int, held_out boolean",
        [(*row, False) for row in train_rows] + [(*row, True) for row in test_rows],
    )
    ranked = rows(rank_candidates(search, labels))
    assert [(query_id, doc_id, rank) for query_id, doc_id, _, rank in ranked] == [
        (2, "f1.txt", 2),
        (2, "f5.txt", 1),
        (3, "f1.txt", 1),
    ]
    modified_labels = labels.withColumn("grade", F.expr("IF(held_out, 2, grade)"))
    assert rows(rank_candidates(search, modified_labels)) == ranked
    assert (
        rows(rank_candidates(search, labels.where("held_out")), "predicted_grade")
        == [(0,)] * 3
    )


def test_predicts_stars_for_every_held_out_or_unrated_review(spark, table):
    train_time = datetime(2024, 1, 1)
    test_time = datetime(2024, 6, 1)
    train_rows = [
        (i, 1.0 + 4 * (i % 2), ["awful thing", "Great thing!"][i % 2], train_time)
        for i in range(60)
    ]
    test_rows = [(100, 1.0, "great", test_time)] * 2 + [
        (101, None, "awful", train_time),
        (102, 9.0, None, train_time),
    ]
    schema = "review_id bigint, overall double, review_text string, received_at timestamp_ntz"

    def predict(reviews):
        return rows(
            predict_stars(
                table(schema, reviews), make_stop_words_df(spark), date(2024, 6, 1)
            )
        )

    expected = [
        (review_id, pytest.approx(stars, abs=0.1))
        for review_id, stars in enumerate([5, 1, 3], 100)
    ]
    assert predict(train_rows + test_rows) == expected
    assert predict(test_rows) == [(100, 3), (101, 3), (102, 3)]


def test_rating_model_uses_all_predictive_terms_in_large_vocabulary(spark, table):
    train_time = datetime(2024, 1, 1)
    test_time = datetime(2024, 6, 1)
    train_rows = [
        (n, 1.0 + 4 * (n % 2), f"term{n % 1200}", train_time) for n in range(24_000)
    ]
    test_rows = [(-n, None, f"term{n}", test_time) for n in range(1, 1200)]
    schema = "review_id bigint, overall double, review_text string, received_at timestamp_ntz"
    predictions = rows(
        predict_stars(
            table(schema, train_rows + test_rows),
            make_stop_words_df(spark),
            test_time.date(),
        )
    )
    assert (
        np.mean([abs(stars - 1 - 4 * (n % 2)) < 1 for n, stars in predictions]) > 0.99
    )


def test_recommends_up_to_n_unseen_products_per_reviewer(table, monkeypatch, any_size):
    monkeypatch.setattr(recommender, "_PRODUCTS_PER_STRAND", 3)
    baskets = {"all": "abcdefgh", "most": "abcdefg", "x": "ggh", "y": "gh", "z": "h"}
    baskets |= dict.fromkeys("pqr", "a")
    reviews = [
        (asin, reviewer_id, datetime(2024, 1, 1))
        for reviewer_id, basket in baskets.items()
        for asin in basket
    ]
    schema = "asin string, reviewer_id string, received_at timestamp_ntz"
    recommendations = {}
    for reviewer_id, _, asin in rows(
        recommender.recommend(table(schema, [*reviews, (None, "nobody", None)]), n=3)
    ):
        recommendations[reviewer_id] = recommendations.get(reviewer_id, "") + asin
    assert recommendations.pop("most") == "h"
    assert recommendations["z"][0] == "g"
    n_unseen = {
        reviewer_id: len(set(asins) - set(baskets[reviewer_id]))
        for reviewer_id, asins in recommendations.items()
    }
    assert n_unseen == dict.fromkeys("xyzpqr", 3)


def test_recommendations_are_independent_of_salt_bucket_size(table, monkeypatch):
    rng = random.Random(1)
    reviews = [
        (f"p{rng.randrange(60)}", f"r{n % 12}", datetime(2024, 1, rng.randint(1, 9)))
        for n in range(200)
    ]
    reviews = table(
        "asin string, reviewer_id string, received_at timestamp_ntz", reviews
    )
    expected = rows(recommender.recommend(reviews))
    monkeypatch.setattr(recommender, "_PRODUCTS_PER_STRAND", 3)
    assert rows(recommender.recommend(reviews)) == expected


def test_topic_proportions_sum_to_one_per_document(topical):
    proportions = (
        TopicModel.fit(topical, n_topics=4)
        .mixtures()
        .toPandas()
        .pivot(index="doc_id", columns="topic")
    )
    assert proportions.shape == (topical.documents.n_rows, 4)
    assert proportions.sum(axis=1).to_numpy() == pytest.approx(1)
    assert proportions.loc["zero"].to_numpy() == pytest.approx(0.25)
    assert proportions.loc["copy0"].to_numpy() == pytest.approx(
        proportions.loc["d000"].to_numpy()
    )


def test_pair_aggregation_partitions_scale_with_pair_count(spark, table):
    pairs = spark.range(1_000).selectExpr("id % 2 AS item", "id % 100 AS other")
    salt_counts = table("item bigint, n_strands bigint", [(0, 1), (1, 5)])
    counts = recommender._group_pairs(
        pairs, 200_000_000, salt_counts, "item", "other"
    ).count()
    assert counts.rdd.getNumPartitions() >= 40
    assert rows(counts, "other", "count") == [(other, 10) for other in range(100)]
    assert len(set(rows(counts, "item", "strand"))) == 6
