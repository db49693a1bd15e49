"""Item-based product recommendations from co-occurrence in review histories."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from termloom.functions.common import round_for_comparison, total
from termloom.operators.products import filter_attributed_reviews, product_ranking_order
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import number_rows, top_rows
from termloom.plans.parallel import run_concurrently, estimate_task_count
from termloom.plans.storage import Measured, materialize, materialize_with_stats

_MIN_PAIRS_PER_TASK = 20_000
_PRODUCTS_PER_STRAND = 10_000
_SHRINKAGE_REVIEWERS = 5


def recommend(reviews: DataFrame, n: int = 10, window_size: int = 5) -> DataFrame:
    """Return ``reviewer_id``, ``rank``, ``asin`` for the top ``n`` products each reviewer has not reviewed.

    Two products co-occur when someone reviews them within ``window_size`` reviews of each other,
    so the cost is linear rather than quadratic in the number of reviews. The model keeps each
    product's ``n`` strongest co-occurrence links. Candidates are scored by the total link strength
    from the reviewer's products. Popularity breaks ties and backfills the list, using the whole
    catalogue if necessary.
    """
    histories, catalogue, reviewers = _prepare_inputs(reviews)
    n_reviews = reviewers.totals["n_reviews"]
    links = _compute_top_item_links(histories, n_reviews, catalogue, window_size, n)
    candidates = (
        join_lookup(histories, links, "item")
        .selectExpr("reviewer_id", "other AS item", "strength")
        .unionByName(_get_popular_candidates(reviewers.frame, catalogue.n_rows, n))
        .unionByName(
            histories.selectExpr("reviewer_id", "item", "true AS seen"),
            allowMissingColumns=True,
        )
    )
    n_candidates = (n + 2) * n_reviews + n * reviewers.n_rows
    unseen = (
        _group_pairs(
            candidates,
            n_candidates,
            reviewers.frame.select("reviewer_id", "n_strands"),
            "reviewer_id",
            "item",
        )
        .agg(F.sum("strength").alias("score"), F.count("seen").alias("n_seen"))
        .where("n_seen = 0")
    )
    top_items = materialize(
        top_rows(
            unseen,
            [round_for_comparison("score").desc(), "item"],
            n,
            by=["reviewer_id"],
        )
    )
    return join_lookup(top_items, catalogue.select("item", "asin"), "item").select(
        "reviewer_id", "rank", "asin"
    )


def _prepare_inputs(reviews: DataFrame) -> tuple[DataFrame, Measured, Measured]:
    """Return the review histories, the product catalogue and the product counts per reviewer.

    Histories keep the earliest review per reviewer and product. ``item`` is a product's popularity
    rank. ``place`` is a review's position in its history, assigned with range partitioning so that
    a very long history is never sorted in a single task.
    """
    first_reviews = materialize(
        filter_attributed_reviews(reviews)
        .groupBy("reviewer_id", "asin")
        .agg(F.min("received_at").alias("received_at"))
    )

    def rank_products() -> Measured:
        counts = first_reviews.groupBy("asin").agg(F.count("*").alias("n_reviewers"))
        return materialize_with_stats(
            number_rows(counts, product_ranking_order()).withColumnRenamed(
                "rank", "item"
            )
        )

    def count_products() -> Measured:
        counts = first_reviews.groupBy("reviewer_id").agg(
            F.count("*").alias("n_products")
        )
        bucket_counts = counts.selectExpr(
            "*", f"ceil(n_products / {_PRODUCTS_PER_STRAND}) AS n_strands"
        )
        return materialize_with_stats(bucket_counts, n_reviews=total("n_products"))

    catalogue, reviewers = run_concurrently(
        reviews.sparkSession, rank_products, count_products
    )
    indexed_reviews = join_lookup(
        first_reviews, catalogue.select("asin", "item"), "asin"
    )
    histories = number_rows(
        indexed_reviews.drop("asin"), ["received_at", "item"], by=["reviewer_id"]
    )
    return (
        materialize(histories.selectExpr("reviewer_id", "item", "rank - 1 AS place")),
        catalogue,
        reviewers,
    )


def _compute_top_item_links(
    histories: DataFrame, n_reviews: int, catalogue: Measured, window_size: int, n: int
) -> DataFrame:
    """Return the top ``n`` links per product as ``item``, ``other``, ``strength``.

    Links from products with few reviewers are down-weighted. Each history is split into buckets
    (``strand``) that overlap by also including the next ``window_size`` reviews.
    """
    first_bucket, own_bucket = (
        f"{position} DIV {_PRODUCTS_PER_STRAND}"
        for position in (f"greatest(place - {window_size}, 0)", "place")
    )
    history_window = Window.partitionBy("reviewer_id", "strand").orderBy("place")
    next_items = F.array(
        *(
            F.lead("item", offset).over(history_window)
            for offset in range(1, window_size + 1)
        )
    )
    pairs = (
        histories.selectExpr(
            "*", f"explode(sequence({first_bucket}, {own_bucket})) AS strand"
        )
        .repartition(
            estimate_task_count(histories.sparkSession, n_reviews, _MIN_PAIRS_PER_TASK),
            "reviewer_id",
            "strand",
        )
        .withColumn("following", next_items)
        .where(f"strand = {own_bucket}")
        .selectExpr("item", "explode(array_compact(following)) AS other")
        .selectExpr("stack(2, item, other, other, item) AS (item, other)")
    )
    bucket_counts = catalogue.frame.selectExpr(
        "item", f"ceil(n_reviewers / {_PRODUCTS_PER_STRAND}) AS n_strands"
    )
    links = _group_pairs(
        pairs, 2 * window_size * n_reviews, bucket_counts, "item", "other"
    ).agg(F.count("*").alias("n_links"))
    return (
        top_rows(links, [F.desc("n_links"), "other"], n, by=["item"])
        .join(catalogue.broadcast_if_small(), "item")
        .selectExpr(
            "item",
            "other",
            f"n_links / (n_reviewers + {_SHRINKAGE_REVIEWERS}) AS strength",
        )
    )


def _group_pairs(
    pairs: DataFrame,
    n_pairs: int,
    bucket_counts: DataFrame,
    key_col: str,
    item_col: str,
) -> GroupedData:
    """Group pairs by ``key_col`` and ``item_col``, using enough partitions to keep each task small.

    Pairs with the same key share a partition, so the task only needs to emit the top results.
    Skewed keys (``n_strands > 1``) are instead salted across that many buckets.
    """
    with_bucket_counts = join_lookup(
        pairs, bucket_counts.where("n_strands > 1"), key_col, "left"
    )
    salted = with_bucket_counts.withColumn(
        "strand", F.pmod(item_col, F.coalesce("n_strands", F.lit(1)))
    )
    n_tasks = estimate_task_count(pairs.sparkSession, n_pairs, _MIN_PAIRS_PER_TASK)
    return salted.repartition(n_tasks, key_col, "strand").groupBy(
        key_col, "strand", item_col
    )


def _get_popular_candidates(reviewers: DataFrame, n_items: int, n: int) -> DataFrame:
    """Return the ``n_products + n`` most popular items per reviewer, which include ``n`` unseen ones if available."""
    max_rank = f"least(n_products + {n}, {n_items})"
    return (
        reviewers.selectExpr("*", "explode(sequence(1, n_strands)) AS first")
        .repartition("reviewer_id", "first")
        .selectExpr(
            "reviewer_id",
            f"explode(sequence(first, {max_rank}, n_strands)) AS item",
            "0D AS strength",
        )
    )
