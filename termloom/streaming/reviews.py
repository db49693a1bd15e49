"""Streaming jobs that incrementally maintain review counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termloom.operators.products import (
    filter_attributed_reviews,
    top_products_from_counts,
    with_report_line,
)
from termloom.operators.records import (
    ValidatedLines,
    get_valid_records,
    parse_reviews,
    get_rejected_lines,
)
from termloom.plans.joins import join_lookup
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import materialize, materialize_with_stats
from termloom.sources.batches import BatchWriter
from termloom.sources.reports import replace_report
from termloom.streaming.job import StreamingJob, deduplicate_stream

_QUARANTINE_COLUMNS = ("dataset", "source_file", "raw_line", "reason")
_DAILY_REVIEWER_KEY = ["review_day", "asin", "reviewer_id"]


class _QuarantineStream(StreamingJob):
    """Quarantines invalid review lines without state or a shuffle. The first batch adds rejected metadata lines."""

    def __init__(self, spark: SparkSession, folder: str, metadata: ValidatedLines):
        super().__init__(spark, folder)
        self._metadata = metadata

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_rejected_lines(
            "reviews", parse_reviews(stream, ids_only=True)
        ).select(*_QUARANTINE_COLUMNS)

    def apply(self, batch_df: DataFrame, batch: BatchWriter) -> None:
        batch.append(
            "lines",
            (
                batch_df
                if self.log.finished
                else batch_df.union(
                    self._metadata.rejected.select(*_QUARANTINE_COLUMNS)
                )
            ),
        )


class TopProductsStream(StreamingJob):
    """Maintains the top ``n`` products by distinct reviewers in ``<folder>/report/report.txt``.

    The stream has ``source_file`` and ``raw_line``. Spark's state store deduplicates (product, reviewer)
    pairs, so each batch counts only new reviewers. Invalid lines never enter the state store:
    a second query over the same stream quarantines them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, metadata: ValidatedLines, n: int = 10
    ):
        super().__init__(spark, folder)
        self._quarantine = _QuarantineStream(spark, f"{folder}/quarantine", metadata)
        self._metadata = metadata
        self._n = n

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return super().start(stream, interval) + self._quarantine.start(
            stream, interval
        )

    def report(self) -> DataFrame:
        """Return the latest report: ``rank``, ``asin``, ``n_reviewers``, ``prices``, ``report_line``."""
        schema = "rank int, asin string, n_reviewers bigint, prices array<double>, report_line string"
        return self.stored("report", schema)

    def quarantine(self) -> DataFrame:
        """Return all quarantined lines so far: ``dataset``, ``source_file``, ``raw_line``, ``reason``."""
        return self._quarantine.stored(
            "lines", ", ".join(f"{name} string" for name in _QUARANTINE_COLUMNS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            get_valid_records(parse_reviews(stream, ids_only=True)).select(
                "asin", "reviewer_id"
            )
        )

    def apply(self, batch_df: DataFrame, batch: BatchWriter) -> None:
        deltas = materialize(
            batch_df.groupBy("asin").agg(F.count("*").alias("n_reviewers"))
        )
        counts = _sum_reviewer_counts(
            self.stored("counts", "asin string, n_reviewers bigint").unionByName(deltas)
        )
        products = self._metadata.records
        run_concurrently(
            self.spark,
            lambda: batch.merge("counts", deltas, _sum_reviewer_counts),
            lambda: batch.replace(
                "report",
                with_report_line(top_products_from_counts(counts, products, self._n)),
            ),
        )

    def publish(self) -> None:
        replace_report(self.report(), f"{self.folder}/report")


class DailyReviewersStream(StreamingJob):
    """Counts distinct reviewers and reviews per product and day from a stream with late and duplicate rows.

    A row is too late if ``received_at`` is more than ``max_delay_hours`` after ``review_time``. Lateness
    is evaluated per row. A watermark would make it depend on other rows, so a replay with different
    batch boundaries would produce different counts.

    Each batch stores count deltas. To compute them, it looks up only its own (day, product, reviewer)
    keys in the stored reviews, which are sorted to allow data skipping by day.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 168):
        super().__init__(spark, folder)
        self._max_delay_hours = max_delay_hours

    def counts(self) -> DataFrame:
        """Return the daily counts: ``review_day``, ``asin``, ``n_reviewers``, ``n_reviews``."""
        schema = "review_day date, asin string, n_reviewers bigint, n_reviews bigint"
        return _sum_daily_counts(self.stored("gains", schema))

    def too_late(self) -> DataFrame:
        """Return the unmodified input rows that were excluded for arriving too late."""
        return self.log.read("too_late")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = f"received_at - review_time > INTERVAL {self._max_delay_hours} HOURS"
        return (
            filter_attributed_reviews(stream)
            .where("review_time IS NOT NULL")
            .selectExpr(
                "to_date(review_time) AS review_day",
                "asin",
                "reviewer_id",
                "review_id",
                f"IF({is_late}, struct(*), NULL) AS late",
            )
        )

    def apply(self, batch_df: DataFrame, batch: BatchWriter) -> None:
        incoming = materialize_with_stats(
            batch_df,
            days=F.expr("collect_set(IF(late IS NULL, string(review_day), NULL))"),
        )
        on_time = incoming.frame.where("late IS NULL").drop("late")
        batch.notes["days"] = sorted(incoming.totals["days"])
        batch_keys = on_time.select(*_DAILY_REVIEWER_KEY).distinct()
        stored_reviews = self._counted_on(set(batch.notes["days"]), like=on_time)
        matched_reviews = materialize(
            join_lookup(stored_reviews, batch_keys, _DAILY_REVIEWER_KEY, "left_semi")
        )
        deduplicated = on_time.distinct().join(
            matched_reviews, on_time.columns, "left_anti"
        )
        new_reviews, _ = run_concurrently(
            self.spark,
            lambda: batch.append(
                "reviews", deduplicated.sortWithinPartitions(*_DAILY_REVIEWER_KEY)
            ),
            lambda: batch.append(
                "too_late", incoming.frame.where("late IS NOT NULL").select("late.*")
            ),
        )
        deltas = (
            new_reviews.withColumn("is_new", F.lit(True))
            .unionByName(matched_reviews.withColumn("is_new", F.lit(False)))
            .groupBy(*_DAILY_REVIEWER_KEY)
            .agg(
                F.expr("int(bool_and(is_new)) AS n_reviewers"),
                F.expr("count_if(is_new) AS n_reviews"),
            )
        )
        batch.merge(
            "gains", _sum_daily_counts(deltas.where("n_reviews > 0")), _sum_daily_counts
        )

    def _counted_on(self, days: set[str], like: DataFrame) -> DataFrame:
        """Read the reviews that earlier batches already counted for the given days."""
        stored_reviews = self.log.read(
            "reviews",
            like,
            noted=lambda metadata: not days.isdisjoint(metadata["days"]),
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
        return stored_reviews.where(f"review_day IN ({date_literals or 'NULL'})")


def _sum_reviewer_counts(gains: DataFrame) -> DataFrame:
    return gains.groupBy("asin").agg(F.sum("n_reviewers").alias("n_reviewers"))


def _sum_daily_counts(gains: DataFrame) -> DataFrame:
    return gains.groupBy("review_day", "asin").agg(
        *(F.sum(name).alias(name) for name in ("n_reviewers", "n_reviews"))
    )
