"""Product rankings by distinct reviewer count.

``reviews`` has ``asin`` and ``reviewer_id``; ``products`` has ``asin`` and ``price``, with any
number of rows per product. IDs are matched exactly, and ties are broken by ascending ``asin``.

To avoid skew, distinct counts shuffle on both product and reviewer. A popular product is spread
across all tasks, and each task contributes one partial count to the final aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.formats import product_line
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import number_rows, top_rows
from termloom.plans.storage import materialize, materialize_with_stats


def filter_attributed_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews where both ``asin`` and ``reviewer_id`` are non-null."""
    return reviews.where("asin IS NOT NULL AND reviewer_id IS NOT NULL")


def distinct_reviewer_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-null (``asin``, ``reviewer_id``) pairs."""
    return filter_attributed_reviews(reviews).select("asin", "reviewer_id").distinct()


def reviewer_counts(reviews: DataFrame) -> DataFrame:
    """Count distinct reviewers per ``asin`` as ``n_reviewers``."""
    return (
        distinct_reviewer_pairs(reviews)
        .groupBy("asin")
        .agg(F.count("*").alias("n_reviewers"))
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Return ``n_reviewers`` and ``n_reviews`` per ``asin``, counting each ``review_id`` once."""
    return (
        filter_attributed_reviews(reviews)
        .groupBy("asin")
        .agg(
            F.count_distinct("reviewer_id").alias("n_reviewers"),
            F.count_distinct("review_id").alias("n_reviews"),
        )
    )


def with_reviewer_counts(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``n_reviewers``, defaulting to 0. Assumes ``df`` has few rows per ``asin``."""
    return df.join(reviewer_counts(reviews), "asin", "left").fillna({"n_reviewers": 0})


def product_ranking_order() -> list[Column]:
    """Return the sort order used by all product rankings."""
    return [F.desc("n_reviewers"), F.asc("asin")]


def price_lists(products: DataFrame) -> DataFrame:
    """Return ``prices`` (one per listing, ascending, nulls last) and ``n_missing`` per ``asin``."""
    return _collect_price_lists(products.where("asin IS NOT NULL"), ["asin"])


def with_prices(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``prices`` by ``asin``, aggregating only the products in ``df``, whose rows must be distinct."""
    listings = join_lookup(products.select("asin", "price"), df, "asin")
    return _collect_price_lists(listings, df.columns).drop("n_missing")


def reviewer_counts_with_prices(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``asin``, ``n_reviewers`` and ``prices`` for products with both reviews and metadata."""
    return (
        reviewer_counts(reviews).join(price_lists(products), "asin").drop("n_missing")
    )


def filter_listed_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose product has metadata. Assumes ``df`` has few rows per ``asin``."""
    return df.join(products.select("asin").distinct(), "asin")


def top_products_from_counts(
    counts: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` listed products, with rank and prices, from precomputed reviewer counts."""
    top_n = top_rows(
        filter_listed_products(counts, products), product_ranking_order(), n
    )
    return with_prices(top_n.select("rank", "asin", "n_reviewers"), products)


def top_products(reviews: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return ``rank``, ``asin``, ``n_reviewers`` and ``prices`` for the ``n`` most reviewed products.

    Products without metadata are excluded regardless of their reviewer count.
    """
    return top_products_from_counts(reviewer_counts(reviews), products, n)


def with_report_line(ranking: DataFrame) -> DataFrame:
    """Add a formatted ``report_line`` for each product."""
    return ranking.withColumn(
        "report_line", product_line("asin", "n_reviewers", "prices")
    )


def rank_catalogue(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the same ranking as :func:`top_products`, without a row limit."""
    ranked = number_rows(
        reviewer_counts_with_prices(reviews, products), product_ranking_order()
    )
    return ranked.select("rank", "asin", "n_reviewers", "prices")


def find_unmatched_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return products excluded from rankings, with ``problem`` set to no_metadata or no_reviews."""
    listing_counts = (
        products.where("asin IS NOT NULL")
        .groupBy("asin")
        .agg(F.count("*").alias("n_listings"))
    )
    return (
        reviewer_counts(reviews)
        .join(listing_counts, "asin", "full")
        .where("n_reviewers IS NULL OR n_listings IS NULL")
        .selectExpr(
            "asin",
            "IF(n_listings IS NULL, 'no_metadata', 'no_reviews') AS problem",
            "coalesce(n_reviewers, 0) AS n_reviewers",
            "coalesce(n_listings, 0) AS n_listings",
        )
    )


def distinct_product_categories(products: DataFrame) -> DataFrame:
    """Return the distinct non-null (``asin``, ``category``) pairs."""
    return products.select("asin", "category").dropna().distinct()


def top_per_category(reviews: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most reviewed products per category, with prices from all their listings."""
    # Use counts as the lookup side: they are unique per product, while a product may have many categories.
    categorized_counts = join_lookup(
        distinct_product_categories(products), reviewer_counts(reviews), "asin"
    )
    top_n = top_rows(categorized_counts, product_ranking_order(), n, by=["category"])
    return with_prices(
        top_n.select("category", "rank", "asin", "n_reviewers"), products
    )


def top_per_month(reviews: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most reviewed listed products per month, with their ``previous_rank``.

    The previous month's rank may be far outside the top ``n``. It is computed by counting the
    products that ranked higher that month, which avoids a full sort of every month.
    """
    monthly_counts = (
        filter_attributed_reviews(reviews)
        .where("review_time IS NOT NULL")
        .groupBy(
            F.trunc(F.to_date("review_time"), "month").alias("month_start"), "asin"
        )
        .agg(F.count_distinct("reviewer_id").alias("n_reviewers"))
    )
    listed_counts = materialize(filter_listed_products(monthly_counts, products))
    top_n = materialize_with_stats(
        top_rows(listed_counts, product_ranking_order(), n, by=["month_start"])
    )

    join_keys = ["month_start", "asin"]
    previous_counts = listed_counts.withColumn(
        "month_start", F.add_months("month_start", 1)
    )
    top_n_previous_counts = join_lookup(
        previous_counts, top_n.select(*join_keys), join_keys, "left_semi"
    )
    other_counts = previous_counts.selectExpr(
        "month_start", "asin AS rival", "n_reviewers AS rival_reviewers"
    )
    previous_ranks = (
        join_lookup(other_counts, top_n_previous_counts, "month_start")
        .where(
            "rival_reviewers > n_reviewers OR (rival_reviewers = n_reviewers AND rival <= asin)"
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_n.frame.join(previous_ranks, join_keys, "left").select(
        "month_start", "rank", "asin", "n_reviewers", "previous_rank"
    )


def reviews_to_documents(reviews: DataFrame) -> DataFrame:
    """Convert reviews to indexing input, where all reviews of a product form one document."""
    texts = reviews.where("asin IS NOT NULL").selectExpr(
        "review_id", "asin AS doc_id", "review_text AS text"
    )
    return texts.distinct()


def _collect_price_lists(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Collect sorted prices per key. Duplicates are shuffled as counts and expanded in the final list."""
    entries_sql = "sort_array(collect_list(struct(price IS NULL AS missing, price, n)))"
    return (
        listings.groupBy(*keys, "price")
        .agg(F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(
            F.expr(
                f"flatten(transform({entries_sql}, e -> array_repeat(e.price, int(e.n)))) AS prices"
            ),
            F.expr("sum(IF(price IS NULL, n, 0)) AS n_missing"),
        )
    )
