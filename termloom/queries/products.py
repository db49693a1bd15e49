"""Queries over products, reviewers and prices."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import brands, coreviews, graph, products
from termloom.operators.incremental import ReviewerCountStore
from termloom.plans.storage import new_scratch_path
from termloom.queries.inputs import tables
from termloom.queries.sql import TYPED_RANKING, TYPED_REVIEWS
from termloom.sources.lines import read_lines
from termloom.sources.reports import write_report
from termloom.sources.tables import read_table

# CTE that builds report from ranking.
PRODUCT_REPORT = """
report AS (
    SELECT rank::INT AS rank, asin, n_reviewers, prices,
           format('<{}> <{}> <[{}]>', asin, n_reviewers, array_to_string(
               list_transform(prices, lambda price: coalesce(price::VARCHAR, '''N/A''')), ', '
           )) AS report_line
    FROM ranking WHERE rank <= 10
)"""


def _read_reviews_and_products(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return tables(spark, sf_dir, "reviews", "products")


def distinct_reviewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct reviewers per product."""
    return products.reviewer_counts(read_table(spark, sf_dir, "reviews"))


DISTINCT_REVIEWERS_SQL = f"WITH {TYPED_RANKING} FROM counts"


def product_reviewer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct reviewers and distinct reviews per product."""
    return products.review_counts(read_table(spark, sf_dir, "reviews"))


PRODUCT_REVIEWER_COUNTS_SQL = f"""WITH {TYPED_REVIEWS}
SELECT asin, count(DISTINCT reviewer_id) AS n_reviewers, count(DISTINCT review_id) AS n_reviews
FROM rated GROUP BY asin"""


def product_price_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect all price entries per product and count the missing values."""
    return products.price_lists(read_table(spark, sf_dir, "products"))


PRODUCT_PRICE_LISTS_SQL = f"WITH {TYPED_RANKING} FROM price_lists"


def join_product_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join reviewer counts with price lists by product."""
    return products.reviewer_counts_with_prices(
        *_read_reviews_and_products(spark, sf_dir)
    )


JOIN_PRODUCT_PRICES_SQL = (
    f"WITH {TYPED_RANKING} SELECT asin, n_reviewers, prices FROM ranking"
)


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products by distinct reviewer count, with their prices."""
    return products.top_products(*_read_reviews_and_products(spark, sf_dir))


TOP_PRODUCTS_SQL = (
    f"WITH {TYPED_RANKING}, {PRODUCT_REPORT} SELECT * EXCLUDE report_line FROM report"
)


def format_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format a report line for each product that has both reviews and metadata."""
    report_lines = products.with_report_line(join_product_prices(spark, sf_dir))
    return report_lines.select("asin", "report_line")


FORMAT_PRODUCTS_SQL = f"""WITH {TYPED_RANKING}
SELECT asin, format('<{{}}> <{{}}> <{{}}>', asin, n_reviewers, replace(prices::VARCHAR, 'NULL', '''N/A'''))
       AS report_line
FROM ranking"""


def sink_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the top 10 products to a text report and read its lines back."""
    report_dir = new_scratch_path(spark, "report")
    write_report(products.with_report_line(top_products(spark, sf_dir)), report_dir)
    return read_lines(spark, report_dir).selectExpr("raw_line AS report_line")


SINK_REPORT_SQL = (
    f"WITH {TYPED_RANKING}, {PRODUCT_REPORT} SELECT report_line FROM report"
)


def product_ranking_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the full catalogue by distinct reviewer count."""
    return products.rank_catalogue(*_read_reviews_and_products(spark, sf_dir))


PRODUCT_RANKING_FULL_SQL = f"WITH {TYPED_RANKING} FROM ranking"


def unmatched_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products excluded from the ranking because they have no metadata or no reviews."""
    return products.find_unmatched_products(*_read_reviews_and_products(spark, sf_dir))


UNMATCHED_PRODUCTS_SQL = f"""WITH {TYPED_RANKING}
SELECT asin, 'no_metadata' AS problem, n_reviewers, 0 AS n_listings
FROM counts ANTI JOIN price_lists USING (asin)
UNION ALL
SELECT asin, 'no_reviews', 0, len(prices) FROM price_lists ANTI JOIN counts USING (asin)"""


def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products per category by distinct reviewer count."""
    return products.top_per_category(*_read_reviews_and_products(spark, sf_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {TYPED_RANKING}
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY n_reviewers DESC, asin))::INT AS rank,
       asin, n_reviewers, prices
FROM (SELECT DISTINCT asin, category FROM listings WHERE category IS NOT NULL)
JOIN counts USING (asin) JOIN price_lists USING (asin)
QUALIFY rank <= 10"""


def top_products_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products per month by distinct reviewer count, with their previous month's rank."""
    return products.top_per_month(*_read_reviews_and_products(spark, sf_dir))


TOP_PRODUCTS_PER_MONTH_SQL = f"""WITH {TYPED_REVIEWS},
monthly AS (
    SELECT date_trunc('month', review_time)::DATE AS month_start, asin,
           count(DISTINCT reviewer_id) AS n_reviewers
    FROM rated SEMI JOIN listings USING (asin) WHERE review_time IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY n_reviewers DESC, asin) AS rank
    FROM monthly
)
SELECT now.month_start, now.rank::INT AS rank, now.asin, now.n_reviewers, was.rank AS previous_rank
FROM ranked now
LEFT JOIN ranked was ON was.asin = now.asin AND was.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.rank <= 10"""


def category_brand_reviewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct reviewers and reviewed products per brand, per category and overall."""
    return brands.brand_rollup(*_read_reviews_and_products(spark, sf_dir))


CATEGORY_BRAND_REVIEWERS_SQL = f"""WITH {TYPED_REVIEWS}
SELECT level, if(level = 'all', '', coalesce(category, '')) AS category,
       if(level = 'brand', coalesce(brand, ''), '') AS brand,
       count(DISTINCT asin) AS n_products, count(DISTINCT reviewer_id) AS n_reviewers
FROM rated JOIN listings USING (asin), unnest(['brand', 'category', 'all']) levels(level)
GROUP BY 1, 2, 3"""


def co_reviewed_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's top 10 co-reviewed products by shared reviewer count."""
    return coreviews.top_co_reviewed_products(read_table(spark, sf_dir, "reviews"))


CO_REVIEWED_PRODUCTS_SQL = f"""WITH {TYPED_RANKING},
pairs AS (SELECT DISTINCT asin, reviewer_id, n_reviewers FROM rated JOIN counts USING (asin)),
shared AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS n_shared,
           count(*) / sqrt(any_value(a.n_reviewers * b.n_reviewers)) AS cosine
    FROM pairs a JOIN pairs b ON a.reviewer_id = b.reviewer_id AND a.asin != b.asin GROUP BY 1, 2
)
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY n_shared DESC, other_asin))::INT AS rank,
       other_asin, n_shared, cosine
FROM shared QUALIFY rank <= 10"""


def reviewer_counts_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge reviews into a stored reviewer count table in quarterly batches and return its history."""
    store = ReviewerCountStore(spark, new_scratch_path(spark, "reviewer-counts"))
    store.merge(read_table(spark, sf_dir, "reviews"))
    return store.history()


REVIEWER_COUNTS_MERGE_SQL = f"""WITH {TYPED_REVIEWS},
firsts AS (
    SELECT asin, date_trunc('quarter', min(received_at))::DATE AS batch_start
    FROM rated GROUP BY asin, reviewer_id
)
SELECT batch_start, asin, count(*) AS new_reviewers,
       (sum(count(*)) OVER (PARTITION BY asin ORDER BY batch_start))::BIGINT AS n_reviewers
FROM firsts GROUP BY batch_start, asin"""


def review_five_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the review graph's 5-core: at least five reviewers per product and five products per reviewer."""
    return graph.compute_k_core(read_table(spark, sf_dir, "reviews"), k=5)


REVIEW_FIVE_CORE_SQL = f"""WITH RECURSIVE {TYPED_REVIEWS},
peeled AS (
    SELECT DISTINCT asin, reviewer_id, 5::BIGINT AS n_reviewers, 5::BIGINT AS n_products, false AS stable
    FROM rated
    UNION ALL
    SELECT *, min(least(n_reviewers, n_products)) OVER () >= 5
    FROM (
        SELECT asin, reviewer_id, count(*) OVER (PARTITION BY asin) AS n_reviewers,
               count(*) OVER (PARTITION BY reviewer_id) AS n_products
        FROM peeled p WHERE NOT p.stable AND least(p.n_reviewers, p.n_products) >= 5
    )
)
SELECT * EXCLUDE stable FROM peeled WHERE stable"""
