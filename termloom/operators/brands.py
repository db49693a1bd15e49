"""Distinct reviewers and products per brand, per category and overall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.common import set_fingerprint, total
from termloom.operators.products import distinct_reviewer_pairs
from termloom.plans.joins import join_lookup, join_with_fanout
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import Measured, materialize, materialize_with_stats

_ROLLUP_KEYS = ["level", "category", "brand"]


def brand_rollup(
    reviews: DataFrame, products: DataFrame, fanout_threshold: int = 64
) -> DataFrame:
    """Count distinct reviewed products and their reviewers at each rollup level.

    Returns ``level``, ``category``, ``brand``, ``n_products`` and ``n_reviewers``, one row per rollup key.
    The level is ``brand``, ``category`` or ``all``; null names are treated as empty strings. A product
    counts towards the rollup keys of all its listings.

    Reviews are joined to their product's rollup keys. For products with ``fanout_threshold`` or more keys,
    that join would cause a row explosion, so their reviewers are pre-aggregated into groups and each group's
    size is added to its keys. There is no limit on the number of such high-fanout products.
    """
    listings = (
        products.where("asin IS NOT NULL")
        .select("asin", "category", "brand")
        .fillna("")
    )
    levels = (
        "stack(3, 'brand', category, brand, 'category', category, '', 'all', '', '')"
    )
    product_keys, pairs = run_concurrently(
        reviews.sparkSession,
        lambda: materialize_with_stats(
            listings.selectExpr(
                "asin", f"{levels} AS ({', '.join(_ROLLUP_KEYS)})"
            ).distinct()
        ),
        lambda: materialize(distinct_reviewer_pairs(reviews)),
    )
    key_sets = product_keys.frame.groupBy("asin").agg(
        set_fingerprint(*_ROLLUP_KEYS).alias("rack"), F.count("*").alias("n_shelves")
    )
    high_fanout = materialize_with_stats(
        key_sets.where(F.col("n_shelves") >= fanout_threshold)
    )

    low_fanout_pairs = join_lookup(pairs, high_fanout, "asin", "left_anti")
    low_fanout_reviewers = (
        join_lookup(low_fanout_pairs, product_keys, "asin")
        .select(*_ROLLUP_KEYS, "reviewer_id")
        .distinct()
    )
    partial_counts = (
        _count_reviewers_by_group(
            low_fanout_reviewers, pairs, product_keys, high_fanout
        )
        if high_fanout.n_rows
        else low_fanout_reviewers.withColumn("n", F.lit(1))
    )
    reviewed_products = join_lookup(
        product_keys.frame, pairs.select("asin").distinct(), "asin"
    )
    return (
        reviewed_products.groupBy(*_ROLLUP_KEYS)
        .agg(F.count("*").alias("n_products"))
        .join(
            partial_counts.groupBy(*_ROLLUP_KEYS).agg(F.sum("n").alias("n_reviewers")),
            _ROLLUP_KEYS,
        )
    )


def _count_reviewers_by_group(
    low_fanout_reviewers: DataFrame,
    pairs: DataFrame,
    product_keys: Measured,
    high_fanout: Measured,
) -> DataFrame:
    """Return partial counts ``n`` that sum to the distinct reviewer count of each rollup key.

    High-fanout products with the same rollup keys form a product group (``rack``), and reviewers of the same
    product groups form a reviewer group (``crowd``). Only one representative of each group is joined. A reviewer
    of a low-fanout product is counted individually only if their group is not already counted for that key.
    """
    reviewed_groups = materialize(
        join_lookup(pairs, high_fanout, "asin")
        .select("reviewer_id", "rack", "n_shelves")
        .distinct()
    )
    memberships = materialize_with_stats(
        reviewed_groups.groupBy("reviewer_id").agg(
            set_fingerprint("rack").alias("crowd")
        )
    )
    reviewer_groups = memberships.frame.groupBy("crowd").agg(
        F.min("reviewer_id").alias("reviewer_id"), F.count("*").alias("n")
    )
    representative_reviewers = materialize_with_stats(
        join_lookup(reviewed_groups, reviewer_groups, "reviewer_id"),
        n_matches=total("n_shelves"),
    )
    representative_products = high_fanout.frame.groupBy("rack").agg(
        F.min("asin").alias("asin")
    )
    product_group_keys = materialize_with_stats(
        join_lookup(product_keys.frame, representative_products, "asin").drop("asin")
    )
    group_counts = join_with_fanout(
        representative_reviewers.frame,
        product_group_keys,
        "rack",
        representative_reviewers.totals["n_matches"],
    )
    group_counts = materialize_with_stats(
        group_counts.select("crowd", *_ROLLUP_KEYS, "n").distinct()
    )

    uncounted_reviewers = join_lookup(
        join_lookup(low_fanout_reviewers, memberships, "reviewer_id", "left"),
        group_counts,
        ["crowd", *_ROLLUP_KEYS],
        "left_anti",
    )
    return uncounted_reviewers.select(*_ROLLUP_KEYS, F.lit(1).alias("n")).unionByName(
        group_counts.frame.drop("crowd")
    )
