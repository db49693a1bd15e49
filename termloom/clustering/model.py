"""Persistence for a trained clustering model and everything needed to assign new documents to its clusters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termloom.clustering.kmeans import Clustering
from termloom.clustering.runs import Run, is_in_runs
from termloom.operators.index import FrozenStatistics, Index
from termloom.operators.terms import StopList
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import materialize_with_stats
from termloom.sources.batches import BatchLog


@dataclass(frozen=True)
class StoredModel:
    """A model directory containing each run's centroids and the term statistics and stop list used in training."""

    spark: SparkSession
    folder: str

    def save(
        self, clustering: Clustering, index: Index, stop_words_df: DataFrame
    ) -> "StoredModel":
        """Write the model atomically. Fails if the directory already contains a model."""
        with BatchLog(self.spark, self.folder).writing(0) as batch:
            batch.notes.update(
                n_files=index.n_files,
                runs=[[run.metric, run.k] for run in clustering.runs],
            )
            run_concurrently(
                self.spark,
                lambda: batch.replace("centroids", clustering.centroids()),
                lambda: batch.replace("terms", index.terms.frame),
                lambda: batch.replace("stop_words", stop_words_df),
            )
        return self

    def centroids(self, run: Run | None = None) -> DataFrame:
        """Load ``metric``, ``k``, ``cluster``, ``term``, ``weight``, ``n_docs`` for ``run`` (default: all runs)."""
        log = BatchLog(self.spark, self.folder)
        centroids_df = log.read("centroids")
        if run is None:
            return centroids_df
        if [run.metric, run.k] not in log.notes()["runs"]:
            raise ValueError(f"the model in {self.folder} has no {run}")
        return centroids_df.where(is_in_runs([run]))

    def statistics(self) -> FrozenStatistics:
        """Load the statistics used to weight the training documents."""
        log = BatchLog(self.spark, self.folder)
        terms, stop_list = run_concurrently(
            self.spark,
            lambda: materialize_with_stats(log.read("terms")),
            lambda: StopList(log.read("stop_words")),
        )
        return FrozenStatistics(terms, log.notes()["n_files"], stop_list)
