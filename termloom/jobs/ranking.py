"""The product ranking job."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.products import top_products, with_report_line
from termloom.operators.records import validate_metadata, validate_review_ids
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import materialize
from termloom.sources.filesystem import require_path_absent
from termloom.sources.lines import Paths, read_archive
from termloom.sources.reports import write_report
from termloom.sources.tables import write_table


def rank_products(
    spark: SparkSession,
    review_files: Paths,
    metadata_files: Paths,
    output: str,
    *,
    n: int = 10,
    quarantine: str | None = None,
) -> DataFrame:
    """Write the top ``n`` products by distinct reviewer count, with their prices, to ``output``.

    Invalid lines fail the job unless ``quarantine`` specifies a table to write them to. The job also
    fails if ``output`` already exists. Returns ``rank``, ``asin``, ``n_reviewers``, ``prices`` and the
    ``report_line`` that was written.
    """
    require_path_absent(spark, output)
    reviews, metadata = run_concurrently(
        spark,
        lambda: validate_review_ids(read_archive(spark, review_files)),
        lambda: validate_metadata(read_archive(spark, metadata_files)),
    )

    def build_report() -> DataFrame:
        return materialize(
            with_report_line(top_products(reviews.records, metadata.records, n))
        )

    if quarantine is None:
        reviews.require_clean()
        metadata.require_clean()
        report = build_report()
    else:
        rejected_lines = reviews.rejected.unionByName(metadata.rejected).hint(
            "rebalance"
        )
        report, _ = run_concurrently(
            spark, build_report, lambda: write_table(rejected_lines, quarantine)
        )
    write_report(report, output)
    return report
