"""Queries that parse and validate raw lines from the review and metadata archives."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.products import price_lists
from termloom.operators.records import (
    find_bad_lines,
    get_valid_records,
    parse_metadata,
    parse_reviews,
)
from termloom.plans.parallel import spread
from termloom.plans.storage import new_scratch_path
from termloom.queries.sql import RANKING, RAW_REVIEWS
from termloom.sources.tables import read_table, write_table


def _read_lines(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, table_name))


def project_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the product and reviewer IDs from each valid review record."""
    records = get_valid_records(
        parse_reviews(_read_lines(spark, sf_dir, "review_lines"))
    )
    return records.select("asin", "reviewer_id")


PROJECT_REVIEWS_SQL = f"WITH {RAW_REVIEWS} SELECT asin, reviewer_id FROM rated"


def project_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the product ID and nullable price from each valid metadata record."""
    records = get_valid_records(
        parse_metadata(_read_lines(spark, sf_dir, "metadata_lines"))
    )
    return records.select("asin", "price")


PROJECT_PRICES_SQL = f"WITH {RAW_REVIEWS} SELECT asin, price FROM listings"


def collect_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each product's price list from the raw metadata lines."""
    return price_lists(project_prices(spark, sf_dir))


COLLECT_PRICES_SQL = f"WITH {RAW_REVIEWS}, {RANKING} FROM price_lists"


def bad_records_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write lines that would fail the ranking job to a quarantine table, with their source file and reason."""
    invalid = find_bad_lines(
        _read_lines(spark, sf_dir, "review_lines"),
        _read_lines(spark, sf_dir, "metadata_lines"),
    )
    return write_table(invalid.hint("rebalance"), new_scratch_path(spark, "quarantine"))


BAD_RECORDS_QUARANTINE_SQL = f"""WITH {RAW_REVIEWS}
SELECT dataset, line_id, source_file, raw_line, reason FROM checked WHERE reason IS NOT NULL"""
