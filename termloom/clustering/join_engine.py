"""k-means with centroids in a distributed table, for vocabularies too large to broadcast.

The vectors are written once, bucketed by document. Each pass broadcasts the centroid rows for frequent
terms and shuffles each document's assignment to its bucket. As a result, only the entries of rare terms
are reshuffled, and only one row per cluster is collected to the driver.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.runs import Run, Seeds, PassStats
from termloom.clustering.seeds import seed_centroids
from termloom.clustering.steps import CentroidsByTerm, explode_assignments
from termloom.operators.vectors import BucketedVectors, Vectors
from termloom.plans.storage import Measured, materialize, materialize_with_stats


@dataclass(frozen=True)
class JoinEngine:
    """An :class:`~termloom.clustering.runs.Engine` over vectors in long format."""

    vectors: Vectors

    @classmethod
    def prepare(cls, vectors: Vectors) -> "JoinEngine":
        """Bucket and persist the vectors for reuse across passes."""
        return cls(BucketedVectors.store(vectors))

    def seed(self, seeds: Seeds) -> "TableCentroids":
        return self.load(seed_centroids(self.vectors, seeds), list(seeds))

    def load(self, table: DataFrame, runs: Sequence[Run]) -> "TableCentroids":
        return TableCentroids(self.vectors, CentroidsByTerm.from_table(table, runs))

    def subset(self, members: Measured) -> "JoinEngine":
        documents_df = self.vectors.documents.frame.join(
            members.broadcast_if_small(), "doc_id", "left_semi"
        )
        return JoinEngine.prepare(
            Vectors(
                self.vectors.join_documents(members),
                self.vectors.terms,
                materialize_with_stats(documents_df),
            )
        )


class TableCentroids:
    """:class:`~termloom.clustering.runs.Centroids` stored in a table, with materialized assignments."""

    def __init__(
        self,
        vectors: Vectors,
        centroids: CentroidsByTerm,
        nearest_df: DataFrame | None = None,
    ):
        self.runs = centroids.runs
        self.footprint = {}
        self._vectors = vectors
        self._centroids = centroids
        self._stored_nearest = nearest_df

    def only(self, runs: Sequence[Run]) -> "TableCentroids":
        return TableCentroids(
            self._vectors, self._centroids.only(runs), self._stored_nearest
        )

    def under(self, metric: str) -> "TableCentroids":
        run_mapping = {run: Run(metric, run.k) for run in self.runs}
        renamed_columns = (
            F.col(old.name).alias(new.name) for old, new in run_mapping.items()
        )
        by_term_df = self._centroids.by_term.select("term", *renamed_columns)
        squared_norms = {
            new: self._centroids.squares[old] for old, new in run_mapping.items()
        }
        return TableCentroids(self._vectors, CentroidsByTerm(by_term_df, squared_norms))

    def step(
        self, previous: "TableCentroids | None"
    ) -> tuple[dict[Run, PassStats], "TableCentroids"]:
        self._stored_nearest, stats = self._centroids.assign(
            self._vectors, previous and previous._nearest()
        )
        if not any(run_stats.n_changed for run_stats in stats.values()):
            return stats, self
        updated = self._centroids.updated(self._vectors, self._stored_nearest, stats)
        return stats, TableCentroids(self._vectors, updated)

    def resident(self) -> AbstractContextManager:
        return nullcontext()

    def retire(self) -> None:
        """No-op: table-backed centroids are not held in memory."""

    def release(self) -> None:
        """No-op: table-backed centroids are not broadcast ahead of a job."""

    def forget_plans(self) -> None:
        """No-op: query plans over tables retain no resources."""

    def assignments(self) -> DataFrame:
        return explode_assignments(self._nearest(), self.runs)

    def labels(self, later: Sequence["TableCentroids"]) -> DataFrame:
        clusters = F.array(*(f"{run.name}.cluster" for run in self.runs))
        labels_df = self._nearest().select("doc_id", clusters.alias("clusters"))
        if not later:
            return labels_df
        later_labels_df = (
            later[0].labels(later[1:]).withColumnRenamed("clusters", "rest")
        )
        return labels_df.join(later_labels_df, "doc_id").selectExpr(
            "doc_id", "concat(clusters, rest) AS clusters"
        )

    def costs(self) -> DataFrame:
        return self._centroids.costs(self._vectors)

    def table(self) -> DataFrame:
        return self._centroids.table()

    def _nearest(self) -> DataFrame:
        if self._stored_nearest is None:
            self._stored_nearest = materialize(self._centroids.nearest(self._vectors))
        return self._stored_nearest
