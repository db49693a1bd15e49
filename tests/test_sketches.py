import math
import random
from collections import Counter

import numpy as np
import pytest

from termloom.operators import sketches
from termloom.operators.terms import StopList
from tests.support import rows, make_stop_words_df

REVIEWS_SCHEMA = "asin string, reviewer_id string"


def test_reviewer_estimates_are_accurate_at_low_and_high_cardinality(spark, table):
    hot_key_df = spark.range(120_000).selectExpr(
        "'hot' AS asin", "string(id DIV 2) AS reviewer_id"
    )
    small_df = table(
        REVIEWS_SCHEMA,
        [
            ("", ""),
            ("two", "u"),
            ("two", "U"),
            ("two", "u"),
            ("none", None),
            (None, "u"),
        ],
    )
    assert dict(sketches.estimate_reviewers(hot_key_df.union(small_df)).collect()) == {
        "hot": pytest.approx(60_000, rel=0.03),
        "": 1,
        "two": 2,
    }


def test_period_rollups_deduplicate_reviewers_across_months(spark, table):
    first_id_by_time = {
        "2023-12-31 23:59:59": 0,
        "2024-01-01 00:00:00": 10_000,
        "2024-03-05 00:00:00": 20_000,
    }
    reviews = table(
        "at string, first int", [*first_id_by_time.items(), (None, 90_000)]
    ).selectExpr(
        "'A' AS asin",
        "explode(sequence(first, first + 19999)) AS reviewer_id",
        "to_timestamp_ntz(at) AS review_time",
    )
    products = table(
        "asin string, category string",
        [("A", "x"), ("A", "x"), ("A", None), ("B", "y")],
    )
    monthly_sketches = sketches.monthly_reviewer_sketches(reviews, products)
    assert max(len(row.sketch) for row in monthly_sketches.collect()) < 20_000
    expected = dict.fromkeys(["2023-12", "2024-01", "2024-03", "2023"], 20_000)
    expected |= {"2024": 30_000, "all": 40_000}
    actual = rows(sketches.reviewers_by_period(monthly_sketches))
    assert actual == [
        ("x", period, pytest.approx(n, rel=0.03))
        for period, n in sorted(expected.items())
    ]


def test_price_quantile_rank_error_is_within_one_percent(table):
    prices = np.random.default_rng(0).lognormal(3, 1, 20_000)
    listings = [("ten", price) for price in prices]
    listings += [("unreviewed", price) for price in (7.0, None, math.nan, math.inf)] + [
        (None, 1.0)
    ]
    reviews = table(
        REVIEWS_SCHEMA,
        [("ten", str(i // 2)) for i in range(20)] + [("unreviewed", None)],
    )
    actual = rows(
        sketches.price_quantiles(reviews, table("asin string, price double", listings))
    )
    assert actual[:4] == [(0, percentile, 1, 7.0) for percentile in (25, 50, 75, 95)]
    assert len(actual) == 8
    for band, percentile, n_prices, price in actual[4:]:
        assert (band, n_prices) == (2, 20_000) and price in prices
        assert 100 * (prices <= price).mean() == pytest.approx(percentile, abs=1)


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_size(spark, table):
    counts = Counter({"top": 30_000, "edge": 420, "unsure": 300, "rare": 190})
    counts.update(f"w{i}" for i in range(170_000))
    words = [*counts.elements(), *["the"] * 5000]
    random.Random(0).shuffle(words)
    texts = [[" ".join(words[i : i + 500])] for i in range(0, len(words), 500)] + [
        [None],
        [""],
    ]
    actual = rows(
        sketches.frequent_terms(
            table("text string", texts), StopList(make_stop_words_df(spark))
        )
    )
    assert {term for term, _, _ in actual} - {"unsure"} == {"top", "edge"}
    for term, estimate, total in actual:
        assert total == counts.total()
        assert estimate == pytest.approx(counts[term], abs=0.0002 * total)


def test_stop_word_only_corpus_has_no_frequent_terms(spark, table):
    assert (
        rows(
            sketches.frequent_terms(
                table("text string", [["the"]]), StopList(make_stop_words_df(spark))
            )
        )
        == []
    )
