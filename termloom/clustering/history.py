"""Cluster assignment history for each document across passes and runs.

A parameter sweep produces hundreds of snapshots of one corpus. They are stored in one array per
document, so that ids are written and sorted only once per group of passes.
"""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.runs import RUN_KEY_COLUMNS, Centroids
from termloom.plans.frames import literal_frame, union_all
from termloom.plans.storage import Measured, materialize
from termloom.settings import get_training_pass_limit

_MAX_PASSES_PER_GROUP = 16
_SNAPSHOT_KEY_SCHEMA = "snapshot int, metric string, k int, iteration int"


class Snapshot(NamedTuple):
    """Key identifying one pass of one run."""

    metric: str
    k: int
    iteration: int


@dataclass(frozen=True)
class History:
    """Materialized cluster assignments for a sequence of snapshots.

    Each row of ``labels`` has a ``doc_id`` and its ``clusters`` for the ``snapshots`` starting at index ``first``.
    """

    snapshots: Sequence[Snapshot]
    labels: DataFrame
    n_documents: int

    def rows(self) -> DataFrame:
        """Return the history in long format: ``metric``, ``k``, ``iteration``, ``doc_id``, ``cluster``."""
        exploded_df = self.labels.selectExpr(
            "doc_id", "first", "posexplode(clusters) AS (place, cluster)"
        )
        indexed_df = exploded_df.selectExpr(
            "first + place AS snapshot", "doc_id", "cluster"
        )
        return self.named(indexed_df).select(
            *RUN_KEY_COLUMNS, "iteration", "doc_id", "cluster"
        )

    def followed_by(self, other: "History") -> "History":
        """Concatenate this history with another over the same documents."""
        shifted_df = other.labels.withColumn(
            "first", F.col("first") + len(self.snapshots)
        )
        return History(
            [*self.snapshots, *other.snapshots],
            self.labels.union(shifted_df),
            self.n_documents,
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the ``snapshot`` index column with ``metric``, ``k`` and ``iteration``."""
        lookup_rows = (
            (index, *snapshot) for index, snapshot in enumerate(self.snapshots)
        )
        lookup_df = literal_frame(df.sparkSession, lookup_rows, _SNAPSHOT_KEY_SCHEMA)
        # Safe to broadcast: one row per run and pass.
        return df.join(F.broadcast(lookup_df), "snapshot").drop("snapshot")


class HistoryRecorder:
    """Materializes passes in groups, sized so that each group's centroids fit in a task's memory."""

    def __init__(self, documents: Measured):
        self._n_documents = documents.n_rows
        self._limit = get_training_pass_limit(documents.frame.sparkSession)
        self._snapshots: list[Snapshot] = []
        self._stored: list[DataFrame] = []
        self._pending: list[tuple[int, Centroids]] = []

    def add(self, iteration: int, centroids: Centroids) -> None:
        """Record the pass that assigned the documents to ``centroids``."""
        n_bytes = sum(
            ChainMap(
                centroids.footprint,
                *(pending.footprint for _, pending in self._pending),
            ).values()
        )
        if self._pending and (
            n_bytes > self._limit or len(self._pending) == _MAX_PASSES_PER_GROUP
        ):
            self._store_pending()
        self._pending.append((iteration, centroids))

    def finish(self) -> History:
        """Flush pending passes and return the history. At least one pass must have been added."""
        self._store_pending()
        return History(self._snapshots, union_all(self._stored), self._n_documents)

    def _store_pending(self) -> None:
        earliest, *later = (centroids for _, centroids in self._pending)
        labels_df = earliest.labels(later).selectExpr(
            "*", f"{len(self._snapshots)} AS first"
        )
        self._stored.append(materialize(labels_df))
        for iteration, centroids in self._pending:
            self._snapshots += [
                Snapshot(run.metric, run.k, iteration) for run in centroids.runs
            ]
            centroids.release()
        self._pending = []
