"""K-means variants: resumable, bisecting and fine-grained (large k)."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.kmeans import (
    MAX_PASSES,
    Clustering,
    run_until_converged,
    passes,
    prepare_engine,
)
from termloom.clustering.runs import Centroids, Engine, Run
from termloom.clustering.seeds import choose_seeds, sample_distinct_seeds
from termloom.functions.distances import COSINE, EUCLIDEAN, zero_if_negligible
from termloom.operators.vectors import Vectors
from termloom.plans.frames import union_all
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import Measured, materialize, materialize_with_stats
from termloom.sources.batches import BatchLog


def resumable_kmeans(
    vectors: Vectors,
    runs: Sequence[Run],
    checkpoint_dir: str,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Run k-means, checkpointing each pass to ``checkpoint_dir`` and resuming from the latest checkpoint.

    Returns the saved history: ``metric``, ``k``, ``iteration``, ``doc_id``, ``cluster``.
    ``max_passes`` limits the total across all attempts, and finished runs are skipped.
    """
    log = BatchLog(vectors.spark, checkpoint_dir)
    run_keys = [[run.metric, run.k] for run in runs]
    if log.notes().get("runs", run_keys) != run_keys:
        raise ValueError(f"{checkpoint_dir} holds other runs: {log.notes()['runs']}")
    active_runs = [Run(*run_key) for run_key in log.notes().get("moving", run_keys)]
    n_completed = len(log.finished)
    if active_runs and n_completed < max_passes:
        engine, seeds = run_concurrently(
            vectors.spark,
            lambda: prepare_engine(vectors, active_runs),
            lambda: (
                choose_seeds(vectors.documents, active_runs)
                if n_completed < 2
                else None
            ),
        )

        def get_input_centroids(iteration: int) -> Centroids:
            if iteration == 0:
                return engine.seed(seeds)
            return engine.load(log.read_batch("centroids", iteration - 1), active_runs)

        previous_centroids = (
            get_input_centroids(n_completed - 1) if n_completed else None
        )
        for current_pass in passes(
            get_input_centroids(n_completed),
            range(n_completed, max_passes),
            previous_centroids,
        ):
            with log.writing(current_pass.iteration) as batch:
                batch.notes.update(
                    runs=run_keys,
                    moving=[[run.metric, run.k] for run in current_pass.moving],
                )
                run_concurrently(
                    vectors.spark,
                    partial(batch.append, "history", current_pass.snapshot()),
                    partial(batch.replace, "centroids", current_pass.updated.table()),
                )
            current_pass.used.forget_plans()
            current_pass.updated.forget_plans()
            current_pass.updated.only(
                [run for run in current_pass.tallies if run not in current_pass.moving]
            ).release()
        current_pass.used.release()
        current_pass.updated.release()
    return log.read("history")


def bisecting_kmeans(
    vectors: Vectors, depth: int = 3, metric: str = COSINE
) -> DataFrame:
    """Build a browsable cluster hierarchy, returning ``doc_id`` and its root-to-leaf ``branch``, such as ``010``.

    Clusters of three or more documents are recursively bisected with k-means, up to ``depth`` levels.
    Clusters at the same level are split concurrently.
    """
    spark, runs = vectors.spark, [Run(metric, 2)]

    def split(
        engine_factory: Callable[[], Engine], members: Measured, branch: str
    ) -> DataFrame:
        if len(branch) == depth or members.n_rows < 3:
            return members.frame.select("doc_id", F.lit(branch).alias("branch"))
        engine, seeds = run_concurrently(
            spark, engine_factory, lambda: choose_seeds(members, runs)
        )
        assignments_df = _materialize_clusters(
            run_until_converged(members, engine.seed(seeds))
        )
        if len(branch) + 1 == depth:
            return assignments_df.select(
                "doc_id", F.concat(F.lit(branch), "cluster").alias("branch")
            )
        return union_all(
            run_concurrently(
                spark,
                *(
                    partial(split_child, engine, assignments_df, branch, i)
                    for i in (0, 1)
                ),
            )
        )

    def split_child(
        engine: Engine, assignments_df: DataFrame, branch: str, cluster: int
    ) -> DataFrame:
        members = materialize_with_stats(
            assignments_df.where(F.col("cluster") == cluster).select("doc_id")
        )
        return split(partial(engine.subset, members), members, f"{branch}{cluster}")

    return split(partial(prepare_engine, vectors, runs), vectors.documents, "")


def fit_fine_clusters(vectors: Vectors, k: int = 50, n_passes: int = 6) -> DataFrame:
    """Fit up to ``k`` clusters in a few passes, returning ``doc_id``, ``cluster``, ``squared_distance``.

    The distance is to the unweighted mean of the assigned cluster. Training starts with the cosine
    metric, which ignores centroid norms. With Euclidean distance, large clusters, whose centroids have
    small norms, would absorb neighboring clusters before those had stabilized.
    """
    spark = vectors.spark
    engine, seed_ids = run_concurrently(
        spark,
        lambda: prepare_engine(vectors, [Run(COSINE, k)]),
        lambda: sample_distinct_seeds(vectors.raw, k),
    )
    if not seed_ids:
        return vectors.documents.frame.selectExpr(
            "doc_id", "0 AS cluster", "0D AS squared_distance"
        )
    seed_ids = seed_ids * 2 if len(seed_ids) == 1 else seed_ids
    (last_cosine_pass,) = run_until_converged(
        vectors.documents, engine.seed({Run(COSINE, len(seed_ids)): seed_ids}), n_passes
    ).last_passes
    last_cosine_pass.used.release()
    euclidean_clustering = run_until_converged(
        vectors.documents, last_cosine_pass.updated.under(EUCLIDEAN), max_passes=1
    )
    distance = zero_if_negligible(F.expr("costs[cluster]")).alias("squared_distance")
    return euclidean_clustering.costs_to_means().select("doc_id", "cluster", distance)


def _materialize_clusters(clustering: Clustering) -> DataFrame:
    """Materialize ``doc_id`` and ``cluster`` for a single run, then release its centroids."""
    assignments_df = materialize(clustering.assignments().select("doc_id", "cluster"))
    (last_pass,) = clustering.last_passes
    last_pass.used.forget_plans()
    last_pass.used.release()
    return assignments_df
