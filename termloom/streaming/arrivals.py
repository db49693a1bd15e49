"""Streaming jobs over newly written documents: query alerts, cluster assignment and online k-means.

The stream has ``change_id``, ``file_path``, ``change_kind``, ``file_text`` and ``changed_at``. Every write
counts as a new document, even if a later change replaces it. Redelivered changes are ignored.
"""

from abc import abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering.model import StoredModel
from termloom.clustering.runs import Run
from termloom.clustering.steps import CentroidsByTerm, explode_assignments
from termloom.functions.common import at_least
from termloom.functions.distances import cost_to_distance
from termloom.operators.index import FrozenStatistics, Index
from termloom.operators.terms import StopList
from termloom.operators.vectors import Vectors
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import materialize_with_stats
from termloom.search.keywords import compute_query_weights
from termloom.search.scoring import cosine_scores
from termloom.sources.batches import BatchWriter
from termloom.streaming.job import StreamingJob

_ASSIGNMENT_SCHEMA = "change_id bigint, file_path string, cluster int, distance double"


class _DocumentVectorStream(StreamingJob):
    """Deduplicates and vectorizes each micro-batch, using ``change_id`` as the document ID."""

    keeps_unknown_terms = False

    def __init__(self, spark: SparkSession, folder: str, statistics: FrozenStatistics):
        super().__init__(spark, folder)
        self._statistics = statistics

    def prepare(self, stream: DataFrame) -> DataFrame:
        writes = stream.where("change_kind != 'delete'")
        epoch_seconds_expr = (
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', changed_at) AS second"
        )
        return writes.selectExpr(
            "change_id AS doc_id", "file_path", epoch_seconds_expr, "file_text AS text"
        )

    def apply(self, batch_df: DataFrame, batch: BatchWriter) -> None:
        new_docs = materialize_with_stats(
            batch_df.distinct(), lowest=F.min("doc_id"), highest=F.max("doc_id")
        )
        batch.notes.update(new_docs.totals)
        if self.log.finished:
            # IDs increase over time, so few earlier batches have an overlapping ID range.
            seen_ids = self.log.read(
                "seen",
                like=batch_df,
                noted=partial(_id_ranges_overlap, new_docs.totals),
            )
            new_docs = materialize_with_stats(
                new_docs.frame.join(seen_ids, "doc_id", "left_anti")
            )
        vectors, _ = run_concurrently(
            self.spark,
            lambda: self._statistics.vectorize(new_docs, self.keeps_unknown_terms),
            lambda: batch.append("seen", new_docs.frame.select("doc_id")),
        )
        self.examine(
            vectors,
            new_docs.select("doc_id", "file_path", "second").broadcast_if_small(),
            batch,
        )

    @abstractmethod
    def examine(self, vectors: Vectors, paths: DataFrame, batch: BatchWriter) -> None:
        """Process a micro-batch's new documents and write the results."""


class QueryAlertStream(_DocumentVectorStream):
    """Emits an alert whenever a new document scores at least ``threshold`` for a saved query."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: Index,
        stop_words: DataFrame,
        queries: DataFrame,
        threshold: float = 0.15,
    ):
        stop_list, self._keywords = run_concurrently(
            spark,
            lambda: StopList(stop_words),
            lambda: materialize_with_stats(compute_query_weights(index, queries)),
        )
        super().__init__(
            spark, folder, FrozenStatistics(index.terms, index.n_files, stop_list)
        )
        self._threshold = threshold

    def alerts(self) -> DataFrame:
        """Return all alerts so far: ``change_id``, ``query_id``, ``file_path``, ``score``."""
        return self.stored(
            "alerts",
            "change_id bigint, query_id bigint, file_path string, score double",
        )

    def examine(self, vectors: Vectors, paths: DataFrame, batch: BatchWriter) -> None:
        matches = cosine_scores(vectors, self._keywords).where(
            at_least("score", self._threshold)
        )
        with_paths = matches.join(paths, "doc_id")
        batch.append(
            "alerts",
            with_paths.selectExpr(
                "doc_id AS change_id", "query_id", "file_path", "score"
            ),
        )


class ClusterAssignmentStream(_DocumentVectorStream):
    """Assigns each new document to the nearest cluster from one run of a stored model."""

    def __init__(self, spark: SparkSession, folder: str, model: StoredModel, run: Run):
        statistics, self._centroids = run_concurrently(
            spark,
            model.statistics,
            lambda: CentroidsByTerm.from_table(model.centroids(run), [run]),
        )
        super().__init__(spark, folder, statistics)

    def assignments(self) -> DataFrame:
        """Return all assignments so far: ``change_id``, ``file_path``, ``cluster``, ``distance``."""
        return self.stored("assignments", _ASSIGNMENT_SCHEMA)

    def examine(self, vectors: Vectors, paths: DataFrame, batch: BatchWriter) -> None:
        batch.append(
            "assignments",
            _format_assignments(
                self._centroids.nearest(vectors), self._centroids.runs, paths
            ),
        )


class OnlineKMeansStream(_DocumentVectorStream):
    """Online k-means with exponential time decay, initialized from a stored model.

    Each centroid is the weighted mean of all documents ever assigned to it. A document's weight halves for
    every ``half_life`` between its ``changed_at`` and the latest event time, so decay is independent of
    micro-batch boundaries. The model's training documents take the event time of the first streamed document.
    Terms outside the training vocabulary can be added to the centroids.
    """

    keeps_unknown_terms = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: StoredModel,
        run: Run,
        half_life: timedelta = timedelta(weeks=1),
    ):
        if half_life <= timedelta(0):
            raise ValueError(f"half_life must be positive, got {half_life}")
        super().__init__(spark, folder, model.statistics())
        self._start = model.centroids(run)
        self._run = run
        self._half_life = half_life.total_seconds()

    def assignments(self) -> DataFrame:
        """Return ``batch``, ``change_id``, ``file_path`` and the ``cluster`` and ``distance`` computed on arrival."""
        return self.stored("assignments", f"batch int, {_ASSIGNMENT_SCHEMA}")

    def centroids(self) -> DataFrame:
        """Return the current centroid table."""
        return (
            self.log.read("centroids")
            if self.log.finished
            else self._start.drop("n_docs")
        )

    def masses(self) -> list[float]:
        """Return the time-decayed document count of each cluster."""
        if self.log.finished:
            return self.log.notes()["masses"]
        sizes = dict(self._start.select("cluster", "n_docs").distinct().collect())
        return [sizes.get(cluster, 0) for cluster in range(self._run.k)]

    def examine(self, vectors: Vectors, paths: DataFrame, batch: BatchWriter) -> None:
        run = self._run
        centroids, masses = run_concurrently(
            self.spark,
            lambda: CentroidsByTerm.from_table(self.centroids(), [run]),
            self.masses,
        )
        nearest = materialize_with_stats(
            centroids.nearest(vectors).join(paths, "doc_id").drop("file_path"),
            earliest=F.min("second"),
            latest=F.max("second"),
        )
        prev_ts = self.log.notes().get("now")
        prev_ts = nearest.totals["earliest"] if prev_ts is None else prev_ts
        batch.notes["now"] = max_ts = max(
            (t for t in (prev_ts, nearest.totals["latest"]) if t is not None),
            default=None,
        )
        decayed_masses = [
            mass * 0.5 ** (((max_ts or 0) - (prev_ts or 0)) / self._half_life)
            for mass in masses
        ]
        decay_expr = (
            f"pow(0.5D, coalesce({max_ts or 0} - second, 0) / {self._half_life}D)"
        )

        def update_centroids() -> None:
            weight_sums = dict(
                nearest.frame.groupBy(f"{run.name}.cluster")
                .agg(F.sum(F.expr(decay_expr)))
                .collect()
            )
            batch_masses = [weight_sums.get(cluster, 0.0) for cluster in range(run.k)]
            batch.notes["masses"] = [
                old + new for old, new in zip(decayed_masses, batch_masses)
            ]
            updated = centroids.averaged_with(
                vectors,
                nearest.frame,
                {run: batch_masses},
                {run: decayed_masses},
                decay_expr,
            )
            batch.replace("centroids", updated.table())

        assignments = _format_assignments(nearest.frame, [run], paths).select(
            F.lit(len(self.log.finished)).alias("batch"), "*"
        )
        run_concurrently(
            self.spark,
            update_centroids,
            lambda: batch.append("assignments", assignments),
        )


def _id_ranges_overlap(one: Mapping, other: Mapping) -> bool:
    if one["lowest"] is None or other["lowest"] is None:
        return False
    return one["lowest"] <= other["highest"] and other["lowest"] <= one["highest"]


def _format_assignments(
    nearest: DataFrame, runs: list[Run], paths: DataFrame
) -> DataFrame:
    with_paths = (
        explode_assignments(nearest, runs)
        .join(paths, "doc_id")
        .withColumnRenamed("doc_id", "change_id")
    )
    return with_paths.select(
        "change_id", "file_path", "cluster", cost_to_distance().alias("distance")
    )
