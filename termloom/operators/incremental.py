"""Persisted results that are updated incrementally.

Both stores are backed by a :class:`~termloom.sources.batches.BatchLog`, so merges are atomic
and an interrupted job can safely be rerun.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.functions.text import document_id
from termloom.operators.index import Index, compute_term_statistics
from termloom.operators.products import filter_attributed_reviews
from termloom.operators.terms import StopList, count_terms_per_text
from termloom.plans.frames import literal_frame
from termloom.plans.joins import join_lookup
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import Measured, materialize_with_stats, new_scratch_path
from termloom.sources.batches import BatchLog, BatchWriter
from termloom.sources.tables import write_table

_CHANGE_COLUMNS = ("file_path", "changed_at", "change_id", "deleted")


class ReviewerCountStore:
    """Distinct reviewer counts per product, updated in quarterly batches.

    Each batch writes only new product-reviewer pairs and the updated counts of the affected products.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path)

    def merge(self, reviews: DataFrame, before: date | None = None) -> None:
        """Merge reviews by ``received_at`` quarter, oldest first, up to but excluding the quarter of ``before``.

        The last merged quarter is reprocessed, since it may have been incomplete.
        """
        if self._log.finished:
            reviews = reviews.where(
                F.col("received_at")
                >= F.lit(date.fromisoformat(self._log.notes()["start"]))
            )
        if before is not None:
            reviews = reviews.where(
                F.col("received_at") < F.trunc(F.lit(before), "quarter")
            )
        pair_key = ["asin", "reviewer_id"]
        first_seen = (
            filter_attributed_reviews(reviews)
            .groupBy(*pair_key)
            .agg(F.expr("trunc(to_date(min(received_at)), 'quarter') AS batch_start"))
        )
        new_pairs = first_seen.join(
            self._log.read("pairs", like=first_seen), pair_key, "left_anti"
        )
        pending = write_table(
            new_pairs,
            new_scratch_path(self._log.spark, "pairs"),
            partition_by=["batch_start"],
        )
        for (start,) in sorted(pending.select("batch_start").distinct().collect()):
            self._merge_quarter(start, pending.where(F.col("batch_start") == start))

    def history(self) -> DataFrame:
        """Return quarterly increases as ``batch_start``, ``asin``, ``new_reviewers`` and ``n_reviewers``."""
        return (
            self._upserts()
            .groupBy("batch_start", "asin")
            .agg(
                F.sum("new_reviewers").alias("new_reviewers"),
                F.max("n_reviewers").alias("n_reviewers"),
            )
        )

    def counts(self) -> DataFrame:
        """Return the current ``n_reviewers`` for each ``asin``."""
        return (
            self._upserts()
            .groupBy("asin")
            .agg(F.max("n_reviewers").alias("n_reviewers"))
        )

    def _upserts(self) -> DataFrame:
        schema = (
            "batch_start date, asin string, new_reviewers bigint, n_reviewers bigint"
        )
        return self._log.read("counts", like=literal_frame(self._log.spark, [], schema))

    def _merge_quarter(self, start: date, new_pairs: DataFrame) -> None:
        increments = new_pairs.selectExpr("asin", "1L AS gain", "0L AS stored")
        stored_counts = self._upserts().selectExpr(
            "asin", "0L AS gain", "n_reviewers AS stored"
        )
        upserts = (
            increments.unionByName(stored_counts)
            .groupBy("asin")
            .agg(
                F.expr("sum(gain) AS new_reviewers"),
                F.expr("max(stored) + sum(gain) AS n_reviewers"),
            )
            .where("new_reviewers > 0")
            .select(F.lit(start).alias("batch_start"), "*")
        )
        with self._log.writing(len(self._log.finished)) as batch:
            batch.notes["start"] = start.isoformat()
            run_concurrently(
                self._log.spark,
                lambda: batch.append("pairs", new_pairs),
                lambda: batch.append("counts", upserts),
            )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per ``file_path`` by ``changed_at``, breaking ties by highest ``change_id``."""
    value_cols = [
        name
        for name in changes.columns
        if name not in ("file_path", "changed_at", "change_id")
    ]
    latest = F.max(F.struct("changed_at", "change_id", *value_cols)).alias("winner")
    return changes.groupBy("file_path").agg(latest).select("file_path", "winner.*")


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Replace ``change_kind`` with a boolean ``deleted``, and null or deleted ``file_text`` with an empty string."""
    return changes.selectExpr(
        "file_path",
        "changed_at",
        "change_id",
        "change_kind = 'delete' AS deleted",
        "IF(change_kind = 'delete', '', coalesce(file_text, '')) AS file_text",
    )


class IndexStore:
    """A persisted index kept in sync with its source folder. A refresh reads only the changed texts.

    Postings are stored per file and version, so replacing one of several files that share a name
    preserves the other files' postings for that document. Deletions are kept as tombstones, so a
    late-arriving older write cannot restore a deleted file.

    Most documents consist of one unchanged file and are read directly from the base postings. Merged
    postings for the rest are stored separately, as are the term statistics, so opening computes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path)

    def create(self, files: DataFrame, stop_words: DataFrame) -> None:
        """Index ``file_path``, ``file_text`` rows. Does nothing if the store already contains an index."""
        if self._log.finished:
            return
        spark = self._log.spark
        stop_list, n_files = run_concurrently(
            spark, lambda: StopList(stop_words), files.count
        )
        texts = files.selectExpr("file_path", "file_text AS text")
        term_counts = count_terms_per_text(texts, stop_list, n_files)
        postings = term_counts.selectExpr("*", "bigint(NULL) AS change_id")
        with self._log.writing(0) as batch:
            batch.notes["n_files"] = n_files
            run_concurrently(
                spark,
                lambda: _write_base(batch, postings, files),
                lambda: batch.append("original_files", files.select("file_path")),
                lambda: batch.append("stop_words", stop_words),
            )

    def refresh(self, changes: DataFrame) -> None:
        """Apply upserts and deletes, ignoring changes that are not newer than the stored version."""
        spark = self._log.spark
        incoming = latest_changes(normalize_changes(changes))
        stored_versions = self._file_states(like=incoming).selectExpr(
            "file_path",
            "struct(changed_at, change_id) AS known_version",
            "NOT deleted AS existed",
        )
        new_changes = incoming.join(stored_versions, "file_path", "left").where(
            "known_version IS NULL OR struct(changed_at, change_id) > known_version"
        )
        stop_list, new_changes = run_concurrently(
            spark,
            lambda: StopList(self._log.read("stop_words")),
            lambda: materialize_with_stats(
                new_changes, growth=F.expr("count_if(NOT deleted) - count_if(existed)")
            ),
        )
        if not new_changes.n_rows:
            return
        texts = new_changes.frame.where("NOT deleted").selectExpr(
            "file_path", "change_id", "file_text AS text"
        )
        postings = count_terms_per_text(texts, stop_list, new_changes.n_rows)
        with self._log.writing(len(self._log.finished)) as batch:
            batch.notes["n_files"] = (
                self._log.notes()["n_files"] + new_changes.totals["growth"]
            )
            added_postings, _ = run_concurrently(
                spark,
                lambda: batch.append("postings", postings),
                lambda: batch.append(
                    "changes", new_changes.frame.select(*_CHANGE_COLUMNS)
                ),
            )
            self._merge_documents(
                batch,
                materialize_with_stats(new_changes.frame.select("file_path")),
                added_postings,
            )

    def compact(self) -> None:
        """Rewrite the store without the postings of replaced and deleted files.

        This speeds up reads after many refreshes without changing the contents of the index.
        """
        if not self._log.increments("changes"):
            return
        live_postings = self._live(self._log.read("postings"))
        files = self._file_states(like=self._log.read("changes")).where("NOT deleted")
        with self._log.writing(len(self._log.finished)) as batch:
            batch.notes.update(self._log.notes())
            run_concurrently(
                self._log.spark,
                lambda: _write_base(batch, live_postings, files),
                lambda: batch.replace(
                    "changes", latest_changes(self._log.read("changes"))
                ),
            )

    def open(self) -> Index:
        """Return the current index without rewriting data or recomputing statistics."""
        return Index(
            self._documents(), self._measured("terms"), self._log.notes()["n_files"]
        )

    def _measured(self, table: str) -> Measured:
        return Measured(self._log.read(table), **self._log.notes()[table])

    def _documents(self) -> DataFrame:
        merged = self._log.read("merged")
        base = self._log.read_batch("postings", self._log.increments("postings")[0])
        return _resolve_document_postings(base, merged, self._measured("versions"))

    def _merge_documents(
        self, batch: BatchWriter, changed_files: Measured, added_postings: DataFrame
    ) -> None:
        """Write a new version of each document affected by ``changed_files`` and update the term statistics."""
        version = F.lit(len(self._log.finished)).alias("version")
        affected_docs = materialize_with_stats(
            changed_files.frame.select(_doc_id_from_path(), version).distinct()
        )
        file_postings = join_lookup(
            self._log.read("postings").select("*", _doc_id_from_path()),
            affected_docs,
            "doc_id",
            "left_semi",
        )
        unchanged = join_lookup(
            self._live(file_postings), changed_files, "file_path", "left_anti"
        ).drop("doc_id")
        new_postings = batch.append(
            "merged",
            _merge_file_postings(unchanged.unionByName(added_postings)).select(
                "*", version
            ),
        )

        old_postings = join_lookup(
            self._documents(), affected_docs, "doc_id", "left_semi"
        )
        deltas = new_postings.selectExpr("term", "1", "tf").union(
            old_postings.selectExpr("term", "-1", "-tf")
        )
        sums = (F.sum(name).alias(name) for name in ("df", "occurrences"))
        terms = (
            self._log.read("terms")
            .union(deltas)
            .groupBy("term")
            .agg(*sums)
            .where("df > 0")
        )
        versions = (
            self._log.read("versions").union(affected_docs.frame).groupBy("doc_id")
        )
        run_concurrently(
            self._log.spark,
            lambda: _overwrite_and_measure(
                batch, "terms", terms, n_postings=total("df")
            ),
            lambda: _overwrite_and_measure(
                batch, "versions", versions.agg(F.max("version").alias("version"))
            ),
        )

    def _live(self, postings: DataFrame) -> DataFrame:
        """Filter postings to the current version of each file."""
        if not self._log.increments("changes"):
            return postings
        latest_versions = latest_changes(self._log.read("changes")).selectExpr(
            "file_path", "change_id AS winner"
        )
        versioned = join_lookup(postings, latest_versions, "file_path", "left")
        return versioned.where("change_id <=> winner").drop("winner")

    def _file_states(self, like: DataFrame) -> DataFrame:
        """Return the latest state of each path. Files from the initial load have a null version, which sorts oldest."""
        changes = self._log.read("changes", like=like).select(*_CHANGE_COLUMNS)
        original_files = self._log.read("original_files").withColumn(
            "deleted", F.lit(False)
        )
        return latest_changes(
            changes.unionByName(original_files, allowMissingColumns=True)
        )


def _write_base(batch: BatchWriter, postings: DataFrame, files: DataFrame) -> None:
    """Write a base snapshot from the postings of all ``files``. Only files that share a name need merging."""
    multi_file_docs = (
        files.groupBy(_doc_id_from_path())
        .count()
        .where("count > 1")
        .selectExpr("doc_id", "0 AS version")
    )
    base, versions = run_concurrently(
        files.sparkSession,
        lambda: batch.replace("postings", postings),
        lambda: _overwrite_and_measure(batch, "versions", multi_file_docs),
    )
    file_postings = join_lookup(
        base.select("*", _doc_id_from_path()), versions, "doc_id", "left_semi"
    )
    merged = batch.replace(
        "merged", _merge_file_postings(file_postings).selectExpr("*", "0 AS version")
    )
    terms = compute_term_statistics(_resolve_document_postings(base, merged, versions))
    _overwrite_and_measure(batch, "terms", terms, n_postings=total("df"))


def _resolve_document_postings(
    base: DataFrame, merged: DataFrame, versions: Measured
) -> DataFrame:
    """Return ``doc_id``, ``term``, ``tf`` from each document's current merged version, falling back to ``base``."""
    unmerged = join_lookup(
        base.select(_doc_id_from_path(), "term", "tf"), versions, "doc_id", "left_anti"
    )
    return unmerged.unionByName(
        join_lookup(merged, versions, ["doc_id", "version"], "left_semi").drop(
            "version"
        )
    )


def _overwrite_and_measure(
    batch: BatchWriter, table: str, df: DataFrame, **totals: Column
) -> Measured:
    stored = materialize_with_stats(df, partial(batch.replace, table), **totals)
    batch.notes[table] = {
        "n_rows": stored.n_rows,
        "n_bytes": stored.n_bytes,
        "totals": stored.totals,
    }
    return stored


def _merge_file_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy(_doc_id_from_path(), "term").agg(F.sum("tf").alias("tf"))


def _doc_id_from_path() -> Column:
    return document_id("file_path").alias("doc_id")
