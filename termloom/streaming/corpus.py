"""Streaming jobs that incrementally maintain a document table and term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import document_id
from termloom.operators.incremental import normalize_changes, latest_changes
from termloom.operators.index import with_idf
from termloom.operators.terms import StopList, count_terms, profile_corpus
from termloom.plans.joins import join_lookup
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import materialize_with_stats
from termloom.sources.batches import BatchLog, BatchWriter
from termloom.sources.corpus import as_documents
from termloom.streaming.job import StreamingJob


class TermStatisticsStream(StreamingJob):
    """Maintains document frequencies over a stream of ``file_path``, ``file_text``.

    Files with the same name count as one document, even across batches. Previously counted terms are
    looked up only for these recurring documents, and only in the batches that contained them.
    """

    def __init__(self, spark: SparkSession, folder: str, stop_words: DataFrame):
        super().__init__(spark, folder)
        self._stop_list = StopList(stop_words)

    @property
    def n_files(self) -> int:
        """The number of files processed so far, including those without terms."""
        return self.log.notes().get("n_files", 0)

    def statistics(self) -> DataFrame:
        """Return the current term statistics: ``term``, ``df``, ``occurrences``, ``idf``."""
        deltas = self.stored("terms", "term string, df bigint, occurrences bigint")
        return with_idf(_sum_term_counts(deltas), self.n_files)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return as_documents(stream)

    def apply(self, batch_df: DataFrame, batch: BatchWriter) -> None:
        batch.notes["number"] = len(self.log.finished)
        batch_col = F.lit(batch.notes["number"]).alias("batch")
        profile, doc_ids = run_concurrently(
            self.spark,
            lambda: profile_corpus(batch_df),
            lambda: batch.append(
                "names", batch_df.select("doc_id", batch_col).distinct()
            ),
        )
        batch.notes["n_files"] = self.n_files + profile.n_texts
        postings = batch.append(
            "postings",
            self._mark_new(count_terms(batch_df, self._stop_list, profile), doc_ids),
        )
        deltas = postings.groupBy("term").agg(
            F.count_if("is_new").alias("df"), F.sum("tf").alias("occurrences")
        )
        batch.merge("terms", deltas, _sum_term_counts)

    def _mark_new(self, postings: DataFrame, doc_ids: DataFrame) -> DataFrame:
        """Add ``is_new``, true if no earlier batch contained the same (``doc_id``, ``term``) pair."""
        if not self.log.finished:
            return postings.withColumn("is_new", F.lit(True))
        seen_docs = join_lookup(self.log.read("names"), doc_ids, "doc_id", "left_semi")
        recurring_docs = materialize_with_stats(
            seen_docs, batches=F.collect_set("batch")
        )
        if not recurring_docs.n_rows:
            return postings.withColumn("is_new", F.lit(True))
        batch_numbers = set(recurring_docs.totals["batches"])
        stored_postings = self.log.read(
            "postings", noted=lambda metadata: metadata["number"] in batch_numbers
        )
        counted_postings = stored_postings.where("is_new").selectExpr(
            "doc_id", "term", "false AS is_new"
        )
        prior_postings = materialize_with_stats(
            join_lookup(counted_postings, recurring_docs, "doc_id", "left_semi")
        )
        flagged_postings = postings.join(
            prior_postings.broadcast_if_small(), ["doc_id", "term"], "left"
        )
        return flagged_postings.fillna({"is_new": True})


class CorpusSyncStream(StreamingJob):
    """Applies a stream of possibly out-of-order upserts and deletes to a stored document table.

    The latest change per path wins regardless of arrival order. Deletes are kept as tombstones so that
    an older write cannot restore the file. Each batch writes only its own changes; the base table
    is written once and never rewritten or shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str, initial_files: DataFrame):
        super().__init__(spark, folder)
        self._base = BatchLog(spark, f"{folder}/base")
        if not self._base.finished:
            with self._base.writing(0) as batch:
                batch.replace("files", initial_files.select("file_path", "file_text"))

    def files(self) -> DataFrame:
        """Return ``file_path``, ``doc_id``, ``file_text`` and the latest ``change_id`` (null if never changed)."""
        files = self._base.read("files").selectExpr("*", "bigint(NULL) AS change_id")
        if self.log.finished:
            changes = self.log.read("changes")
            changed_paths = materialize_with_stats(
                changes.select("file_path")
            ).broadcast_if_small()
            upserts = (
                latest_changes(changes).where("NOT deleted").select(*files.columns)
            )
            files = files.join(changed_paths, "file_path", "left_anti").unionByName(
                upserts
            )
        return files.select(
            "file_path",
            document_id("file_path").alias("doc_id"),
            "file_text",
            "change_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return normalize_changes(stream)

    def apply(self, batch_df: DataFrame, batch: BatchWriter) -> None:
        batch.merge("changes", latest_changes(batch_df), latest_changes)


def _sum_term_counts(gains: DataFrame) -> DataFrame:
    return gains.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("occurrences").alias("occurrences")
    )
