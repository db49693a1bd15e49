"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.products import (
    filter_attributed_reviews,
    distinct_product_categories,
    reviewer_counts,
)
from termloom.operators.terms import StopList, extract_terms
from termloom.plans.joins import join_lookup
from termloom.plans.parallel import spread

# 2**14 HyperLogLog registers give a standard error of 0.8%. Small sets are stored and counted
# exactly.
_REGISTER_BITS = 14
_QUANTILE_ACCURACY = 2000
_COUNTERS_PER_SHARE = 40
_SKETCHES_PER_MERGE = 256


def estimate_reviewers(reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per ``asin`` as ``approx_reviewers``."""
    estimate = F.hll_sketch_estimate(_reviewer_sketch_agg()).alias("approx_reviewers")
    return filter_attributed_reviews(reviews).groupBy("asin").agg(estimate)


def monthly_reviewer_sketches(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Build a reviewer ``sketch`` of at most a few kilobytes per ``category`` and ``month``."""
    dated_reviews = (
        filter_attributed_reviews(reviews)
        .where("review_time IS NOT NULL")
        .selectExpr(
            "asin", "reviewer_id", "trunc(to_date(review_time), 'month') AS month"
        )
    )
    # Aggregate before the join to limit fan-out for popular products with many categories.
    product_sketches = dated_reviews.groupBy("asin", "month").agg(
        _reviewer_sketch_agg().alias("sketch")
    )
    categorized = join_lookup(
        product_sketches, distinct_product_categories(products), "asin"
    )
    return categorized.groupBy("category", "month").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def reviewers_by_period(sketches: DataFrame) -> DataFrame:
    """Return ``approx_reviewers`` per ``category`` and ``period`` (each month, each year and ``all``)."""
    year = "format_string('%04d', year(month))"
    periods = (
        f"array(concat({year}, format_string('-%02d', month(month))), {year}, 'all')"
    )
    return (
        sketches.selectExpr("category", f"explode({periods}) AS period", "sketch")
        .groupBy("category", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_reviewers"))
    )


def price_quantiles(
    reviews: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
) -> DataFrame:
    """Estimate price percentiles by popularity, as ``band``, ``percent``, ``n_prices`` and ``price``.

    A product's band is the number of digits in its reviewer count, or 0 if it has no reviewers.
    """
    prices = products.where(
        "asin IS NOT NULL AND abs(price) < double('Infinity')"
    ).select("asin", "price")
    bands = reviewer_counts(reviews).selectExpr(
        "asin", "length(string(n_reviewers)) AS band"
    )
    quantiles = F.percentile_approx(
        "price", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        join_lookup(prices, bands, "asin", "left")
        .groupBy(F.expr("coalesce(band, 0) AS band"))
        .agg(F.count("*").alias("n_prices"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("place", "price"))
        .select(
            "band",
            F.lit(list(percentiles))[F.col("place")].alias("percent"),
            "n_prices",
            "price",
        )
    )


def frequent_terms(
    documents: DataFrame, stop_list: StopList, min_share: float = 0.002
) -> DataFrame:
    """Return ``term``, ``approx_occurrences`` and ``total_occurrences`` for the most frequent terms.

    Every term with at least ``min_share`` of all occurrences is reported, and none with less than
    half that share. The total is exact, and each count's error is at most ``min_share / 10`` of it.
    Each task keeps a fixed number of counters, so the vocabulary is never held in memory or shuffled.
    """
    n_counters = round(_COUNTERS_PER_SHARE / min_share)
    cutoff = 0.75 * min_share
    terms = extract_terms(spread(documents.select("text")), stop_list)
    keyed_terms = terms.withColumn(
        "merge", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    )
    sketches = keyed_terms.groupBy("merge").agg(
        F.expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
        F.count("*").alias("n"),
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input yields no rows.
    return (
        sketches.groupBy(F.lit("corpus"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            F.sum("n").alias("total_occurrences"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {round(2 / cutoff)})) AS (term, approx_occurrences)",
            "total_occurrences",
        )
        .where(f"approx_occurrences >= {cutoff}D * total_occurrences")
    )


def _reviewer_sketch_agg() -> Column:
    # Hash the IDs first: the sketch ignores empty strings, which are valid reviewer IDs.
    return F.hll_sketch_agg(F.xxhash64("reviewer_id"), _REGISTER_BITS)
