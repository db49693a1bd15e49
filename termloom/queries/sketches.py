"""Sketch-based approximate aggregations with low memory use regardless of table size."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import sketches
from termloom.plans.storage import new_scratch_path
from termloom.queries.inputs import corpus_documents, stop_list, tables
from termloom.sources.tables import read_table, write_table


def approx_reviewer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct reviewer count per product."""
    return sketches.estimate_reviewers(read_table(spark, sf_dir, "reviews"))


def approx_reviewers_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each category's distinct reviewers per month, per year and overall from stored monthly sketches."""
    monthly_sketches = sketches.monthly_reviewer_sketches(
        *tables(spark, sf_dir, "reviews", "products")
    )
    return sketches.reviewers_by_period(
        write_table(monthly_sketches, new_scratch_path(spark, "reviewer-sketches"))
    )


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price quantiles for rarely and frequently reviewed products."""
    return sketches.price_quantiles(*tables(spark, sf_dir, "reviews", "products"))


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent terms to identify stop word candidates."""
    return sketches.frequent_terms(
        corpus_documents(spark, sf_dir), stop_list(spark, sf_dir)
    )
