import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from termloom.operators import coreviews, graph, products
from termloom.operators.brands import brand_rollup
from termloom.sources.tables import read_table
from tests.support import get_physical_plan, rows

REVIEWS_SCHEMA = "asin string, reviewer_id string"
PRODUCTS_SCHEMA = "asin string, price double"


@pytest.fixture
def catalogue(table):
    reviewers = {"A": "1231", "C": "45", "B": "12", "D": "1234"}
    reviews = [
        (asin, reviewer_id)
        for asin, reviewer_ids in reviewers.items()
        for reviewer_id in reviewer_ids
    ]
    listings = [
        ("A", 19.5),
        ("B", None),
        ("B", 4.25),
        ("B", 4.25),
        ("C", None),
        ("E", 1.0),
        (None, 2.0),
    ]
    return table(REVIEWS_SCHEMA, [*reviews, ("E", None), (None, "1")]), table(
        PRODUCTS_SCHEMA, listings
    )


def test_top_products_excludes_unlisted_products_and_breaks_ties_by_asin(
    catalogue, any_size
):
    report = products.with_report_line(products.top_products(*catalogue, n=3))
    assert rows(report, "rank", "report_line") == [
        (1, "<A> <3> <[19.5]>"),
        (2, "<B> <2> <[4.25, 4.25, 'N/A']>"),
        (3, "<C> <2> <['N/A']>"),
    ]


def test_every_product_is_either_ranked_or_unmatched(catalogue):
    assert rows(products.rank_catalogue(*catalogue), "rank", "asin") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]
    assert rows(products.find_unmatched_products(*catalogue)) == [
        ("D", "no_metadata", 4, 0),
        ("E", "no_reviews", 0, 1),
    ]


def test_prices_sort_ascending_with_nan_then_nulls_last(table):
    listings = table(
        PRODUCTS_SCHEMA,
        [("A", price) for price in (None, math.nan, 2.0, math.inf, None, 2.0)],
    )
    (row,) = products.price_lists(listings).collect()
    assert str(row.prices) == "[2.0, 2.0, inf, nan, None, None]"
    assert row.n_missing == 2


def test_previous_rank_can_exceed_top_n_but_only_uses_prior_month(table):
    reviewer_counts = {(1, "A"): 3, (1, "B"): 2, (1, "C"): 2, (2, "C"): 1, (4, "C"): 1}
    reviews = [
        (asin, str(reviewer_id), datetime(2024, month, 28))
        for (month, asin), n in reviewer_counts.items()
        for reviewer_id in range(n)
    ]
    listings = table(PRODUCTS_SCHEMA, [(asin, 1.0) for asin in "ABC"])
    monthly_top = products.top_per_month(
        table(f"{REVIEWS_SCHEMA}, review_time timestamp_ntz", reviews), listings, n=1
    )
    assert rows(monthly_top, "month_start", "asin", "previous_rank") == [
        (date(2024, 1, 1), "A", None),
        (date(2024, 2, 1), "C", 3),
        (date(2024, 4, 1), "C", None),
    ]


def test_reviewer_counts_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = get_physical_plan(
        products.reviewer_counts(read_table(spark, data_dir / "sf0.001", "reviews"))
    )
    assert "ReadSchema: struct<asin:string,reviewer_id:string>" in plan
    assert "PushedFilters: [IsNotNull(asin), IsNotNull(reviewer_id)]" in plan


def make_skewed_pairs() -> list[tuple[str, str]]:
    """Generate (asin, reviewer_id) pairs for two reviewers of most products, several active and many occasional."""
    rng = random.Random(4)
    sizes = [120, 110, 60, 40, 30, 25, 20, 20, *(rng.randint(1, 6) for _ in range(60))]
    return [
        (f"p{p:03}", f"r{r}")
        for r, size in enumerate(sizes)
        for p in rng.sample(range(125), size)
    ]


@pytest.mark.parametrize("prolific_from", [1, 20, 1000])
def test_co_reviewed_products_are_exact_for_any_prolific_reviewer_threshold(
    table, prolific_from
):
    assert_co_reviewed_matches(table, prolific_from)


def test_co_reviewed_products_are_exact_without_broadcasts(table, nothing_fits):
    assert_co_reviewed_matches(table, prolific_from=20)


def make_dense_pairs(n_products: int) -> list[tuple[str, str]]:
    """Generate (asin, reviewer_id) pairs for 80 reviewers who each review a random half of the catalogue."""
    rng = random.Random(6)
    return [
        (f"p{p:04}", f"r{r}")
        for r in range(80)
        for p in rng.sample(range(n_products), n_products // 2)
    ]


def test_co_reviewed_products_are_exact_when_products_exceed_tile_limit(
    table, monkeypatch, nothing_fits
):
    monkeypatch.setattr(coreviews, "MAX_MEMBERS", 43)
    sparse_pairs = [
        (f"p{p:04}", f"o{r}") for r in range(60) for p in (r % 7, r % 11 + 20)
    ]
    assert_co_reviewed_matches(
        table, prolific_from=10, pairs=make_dense_pairs(80) + sparse_pairs
    )


def assert_co_reviewed_matches(table, prolific_from, pairs=None):
    pairs = pairs or make_skewed_pairs()
    reviewers = defaultdict(set)
    for asin, reviewer_id in pairs:
        reviewers[asin].add(reviewer_id)
    expected = []
    for asin, reviewer_ids in sorted(reviewers.items()):
        overlaps = sorted(
            (-len(reviewer_ids & other_ids), other)
            for other, other_ids in reviewers.items()
            if other != asin
        )
        expected += [
            (
                asin,
                rank,
                other,
                -n,
                pytest.approx(
                    -n / math.sqrt(len(reviewer_ids) * len(reviewers[other]))
                ),
            )
            for rank, (n, other) in enumerate(overlaps[:4], 1)
            if n
        ]
    reviews = table(REVIEWS_SCHEMA, [*pairs, *pairs[:50], (None, "r0"), ("p000", None)])
    assert (
        rows(
            coreviews.top_co_reviewed_products(
                reviews, n=4, prolific_from=prolific_from
            )
        )
        == expected
    )


@pytest.mark.parametrize("sprawling_from", [1, 8, 1000])
def test_brand_rollup_counts_distinct_reviewers_for_any_fanout_threshold(
    table, sprawling_from
):
    rng = random.Random(2)
    product_ids = rng.choices(range(4), k=100) + rng.choices(range(130), k=100)
    listings = [
        (f"p{product_id:03}", *rng.choices([*"abcde", "", None], k=2))
        for product_id in product_ids
    ]
    pairs_by_group = defaultdict(set)
    for asin, reviewer_id in make_skewed_pairs():
        for category, brand in (
            (c or "", b or "")
            for listing_asin, c, b in listings
            if listing_asin == asin
        ):
            for group in (
                ("brand", category, brand),
                ("category", category, ""),
                ("all", "", ""),
            ):
                pairs_by_group[group].add((asin, reviewer_id))
    expected = [
        (*group, *(len(set(ids)) for ids in zip(*pairs)))
        for group, pairs in pairs_by_group.items()
    ]
    listings_df = table(
        "asin string, category string, brand string", [*listings, (None, "a", "a")]
    )
    assert rows(
        brand_rollup(
            table(REVIEWS_SCHEMA, make_skewed_pairs() * 2), listings_df, sprawling_from
        )
    ) == sorted(expected)


def test_k_core_iteratively_removes_low_degree_nodes(table, any_size):
    core_edges = [(asin, reviewer_id) for asin in "xy" for reviewer_id in "xy"]
    path_edges = [("x", "a"), ("b", "a"), ("b", "c"), ("d", "c")]
    core = graph.compute_k_core(
        table(REVIEWS_SCHEMA, [*core_edges, *path_edges, *path_edges, (None, "x")]), k=2
    )
    assert rows(core) == [(*edge, 2, 2) for edge in core_edges]


def test_k_core_is_unchanged_when_edges_are_rematerialized(table, monkeypatch):
    monkeypatch.setattr(graph, "_MIN_PAIRS_TO_SHRINK", 0)
    core_edges = [(asin, reviewer_id) for asin in "xy" for reviewer_id in "xy"]
    path_edges = [("x", "a"), ("b", "a"), ("b", "c"), ("d", "c")]
    leaf_edges = [("d", f"once{i}") for i in range(20)]
    core = graph.compute_k_core(
        table(REVIEWS_SCHEMA, core_edges + path_edges + leaf_edges), k=2
    )
    assert rows(core) == [(*edge, 2, 2) for edge in core_edges]


def test_k_core_matches_brute_force_and_may_be_empty(table):
    core_edges = sorted(make_skewed_pairs())
    for _ in range(len(core_edges)):
        n_reviewers, n_products = (Counter(ids) for ids in zip(*core_edges))
        core_edges = [
            (asin, reviewer_id)
            for asin, reviewer_id in core_edges
            if min(n_reviewers[asin], n_products[reviewer_id]) >= 5
        ]
    reviews = table(REVIEWS_SCHEMA, make_skewed_pairs())
    assert rows(graph.compute_k_core(reviews)) == [
        (a, r, n_reviewers[a], n_products[r]) for a, r in core_edges
    ]
    assert graph.compute_k_core(reviews, k=50).count() == 0
