"""Lloyd's algorithm for any number of simultaneous runs.

All engines follow the same rules:

* Initialization: with M documents sorted by id, the k starting at index M // k are the initial centroids.
* Assignment: each pass assigns every document to its nearest centroid. Costs are compared to nine
  decimal places, and ties are broken by the lowest cluster id.
* Update: each centroid becomes the unweighted mean of its members. An empty cluster keeps its centroid.
* Convergence: a run stops once a pass reassigns no documents. The first pass counts all as reassigned.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.broadcast_engine import BroadcastEngine
from termloom.clustering.history import History, HistoryRecorder
from termloom.clustering.join_engine import JoinEngine
from termloom.clustering.means import BYTES_PER_WEIGHT
from termloom.clustering.runs import RUN_KEY_COLUMNS, Centroids, Engine, Run, PassStats
from termloom.clustering.seeds import choose_seeds
from termloom.functions.common import total
from termloom.functions.distances import zero_if_negligible, cost_to_distance
from termloom.operators.packed import can_broadcast_model
from termloom.operators.vectors import Vectors
from termloom.plans.frames import literal_frame, union_all
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import Measured
from termloom.settings import get_model_limit, get_training_pass_limit

MAX_PASSES = 100


@dataclass(frozen=True)
class Pass:
    """One pass of the active runs, with the centroids it ``used`` and the ``updated`` centroids it produced."""

    iteration: int
    used: Centroids
    updated: Centroids
    tallies: Mapping[Run, PassStats]

    @property
    def moving(self) -> list[Run]:
        """The unconverged runs, in which at least one document was reassigned."""
        return [run for run, run_stats in self.tallies.items() if run_stats.n_changed]

    def only(self, runs: Sequence[Run]) -> "Pass":
        """Return this pass restricted to ``runs``."""
        stats = {run: self.tallies[run] for run in runs}
        return Pass(
            self.iteration, self.used.only(runs), self.updated.only(runs), stats
        )

    def retire(self) -> None:
        """Free the memory that is only needed for further passes."""
        self.used.retire()
        self.updated.retire()

    def snapshot(self) -> DataFrame:
        """Return this pass's assignments: ``metric``, ``k``, ``iteration``, ``doc_id``, ``cluster``."""
        iteration = F.lit(self.iteration).alias("iteration")
        return self.used.assignments().select(
            *RUN_KEY_COLUMNS, iteration, "doc_id", "cluster"
        )


@dataclass(frozen=True)
class Clustering:
    """The result of k-means runs over ``documents``. ``recorded`` holds the per-pass history, if requested."""

    documents: Measured
    last_passes: Sequence[Pass]
    tallies: Sequence[Mapping[Run, PassStats]]
    recorded: History | None

    @property
    def runs(self) -> list[Run]:
        """The runs that were executed."""
        return list(self.tallies[0])

    @property
    def history(self) -> DataFrame:
        """The assignments of every pass: ``metric``, ``k``, ``iteration``, ``doc_id``, ``cluster``."""
        return self.all_passes().rows()

    def all_passes(self) -> History:
        """Return the history of every pass of every run."""
        if self.recorded is None:
            raise ValueError("the clustering was made without keep_history")
        return self.recorded

    def final_passes(self) -> History:
        """Return a history containing only the last pass of each run."""
        recorder = HistoryRecorder(self.documents)
        for last_pass in self.last_passes:
            recorder.add(last_pass.iteration, last_pass.used)
        return recorder.finish()

    def beside(self, other: "Clustering") -> "Clustering":
        """Merge this result with that of other runs over the same documents."""
        stats = [
            left | right
            for left, right in zip_longest(self.tallies, other.tallies, fillvalue={})
        ]
        history = self.recorded and self.recorded.followed_by(other.all_passes())
        return Clustering(
            self.documents, [*self.last_passes, *other.last_passes], stats, history
        )

    def run_table(self) -> DataFrame:
        """Return one row per run: ``metric``, ``k``."""
        rows = [(run.metric, run.k) for run in self.runs]
        return self._table(rows, "metric string, k int")

    def assignments(self) -> DataFrame:
        """Return the final assignments with their distances and convergence status.

        Columns: ``metric``, ``k``, ``doc_id``, ``cluster``, ``distance``, ``passes``, ``converged``.
        """
        distance = cost_to_distance().alias("distance")
        assignments_df = union_all(
            last_pass.used.assignments().selectExpr(
                "*",
                f"{last_pass.iteration + 1} AS passes",
                f"{not last_pass.moving} AS converged",
            )
            for last_pass in self.last_passes
        )
        return assignments_df.select(
            *RUN_KEY_COLUMNS, "doc_id", "cluster", distance, "passes", "converged"
        )

    def clusters(self) -> DataFrame:
        """Return the final cluster labels: ``metric``, ``k``, ``doc_id``, ``cluster``, ``passes``.

        Unlike :meth:`assignments`, this needs only one scan even if the runs finished in different passes.
        """
        return (
            self.final_passes()
            .rows()
            .selectExpr(
                *RUN_KEY_COLUMNS, "doc_id", "cluster", "iteration + 1 AS passes"
            )
        )

    def centroids(self) -> DataFrame:
        """Return the final centroids: ``metric``, ``k``, ``cluster``, ``term``, ``weight``, ``n_docs``."""
        centroids_df = union_all(
            last_pass.updated.table() for last_pass in self.last_passes
        )
        # Safe to broadcast: one row per cluster.
        return centroids_df.join(
            F.broadcast(self.sizes()), [*RUN_KEY_COLUMNS, "cluster"]
        )

    def sizes(self) -> DataFrame:
        """Return cluster sizes, including empty clusters: ``metric``, ``k``, ``cluster``, ``n_docs``."""
        rows = [
            (run.metric, run.k, cluster, size)
            for last_pass in self.last_passes
            for run, run_stats in last_pass.tallies.items()
            for cluster, size in enumerate(run_stats.sizes)
        ]
        return self._table(rows, "metric string, k int, cluster int, n_docs bigint")

    def costs_to_means(self) -> DataFrame:
        """Return each document's assigned cluster and its costs to all final centroids.

        Columns: ``metric``, ``k``, ``doc_id``, ``cluster``, ``costs``.
        """
        costs_df = union_all(
            last_pass.updated.costs() for last_pass in self.last_passes
        )
        return (
            self.clusters().drop("passes").join(costs_df, [*RUN_KEY_COLUMNS, "doc_id"])
        )

    def trace(self) -> DataFrame:
        """Return one row per run and pass, with ``iteration``, ``n_changed``, ``n_empty`` and the total ``cost``."""
        rows = [
            (
                run.metric,
                run.k,
                iteration,
                run_stats.n_changed,
                run_stats.sizes.count(0),
                run_stats.cost,
            )
            for iteration, stats in enumerate(self.tallies)
            for run, run_stats in stats.items()
        ]
        schema = "metric string, k int, iteration int, n_changed bigint, n_empty int, cost double"
        return self._table(rows, schema).withColumn(
            "cost", zero_if_negligible(F.col("cost"))
        )

    def _table(self, rows: list[tuple], schema: str) -> DataFrame:
        return literal_frame(self.documents.frame.sparkSession, rows, schema)


def kmeans(
    vectors: Vectors,
    runs: Sequence[Run],
    max_passes: int = MAX_PASSES,
    keep_history: bool = False,
) -> Clustering:
    """Cluster ``vectors`` once per run. The runs share every scan and drop out as they converge.

    If the runs' centroids can be broadcast individually but not all together, the runs are split into groups
    that fit and the groups execute sequentially. A few extra scans cost far less than joining the centroids.
    """
    groups = _group_runs(vectors, runs)
    engine, seeds = run_concurrently(
        vectors.spark,
        lambda: prepare_engine(vectors, groups[0]),
        lambda: choose_seeds(vectors.documents, runs),
    )
    results = []
    for group in groups:
        if results:
            for last_pass in results[-1].last_passes:
                last_pass.retire()
        initial_centroids = engine.seed({run: seeds[run] for run in group})
        results.append(
            run_until_converged(
                vectors.documents, initial_centroids, max_passes, keep_history
            )
        )
    return reduce(Clustering.beside, results)


def prepare_engine(vectors: Vectors, runs: Sequence[Run]) -> Engine:
    """Prepare the broadcast engine if vocabulary statistics show the centroids fit, otherwise the join engine."""
    return (
        BroadcastEngine if _centroids_fit_in_memory(vectors, runs) else JoinEngine
    ).prepare(vectors)


def passes(
    centroids: Centroids, iterations: range, previous: Centroids | None = None
) -> Iterator[Pass]:
    """Yield passes until every run has converged or ``iterations`` is exhausted."""
    with centroids.resident():
        for iteration in iterations:
            stats, updated = centroids.step(previous)
            current_pass = Pass(iteration, centroids, updated, stats)
            yield current_pass
            if not current_pass.moving:
                return
            previous, centroids = centroids, updated.only(current_pass.moving)


def run_until_converged(
    documents: Measured,
    initial_centroids: Centroids,
    max_passes: int = MAX_PASSES,
    keep_history: bool = False,
) -> Clustering:
    """Iterate from ``initial_centroids`` until every run converges or ``max_passes`` is reached."""
    if max_passes < 1:
        raise ValueError(f"max_passes must be at least 1, got {max_passes}")
    last_passes = []
    stats_by_pass = []
    recorder = HistoryRecorder(documents)
    for current_pass in passes(initial_centroids, range(max_passes)):
        stats_by_pass.append(current_pass.tallies)
        is_final = not current_pass.moving or current_pass.iteration == max_passes - 1
        converged_runs = [
            run for run in current_pass.tallies if run not in current_pass.moving
        ]
        runs_at_limit = current_pass.moving if is_final else []
        last_passes += [
            current_pass.only(runs) for runs in (converged_runs, runs_at_limit) if runs
        ]
        if keep_history:
            recorder.add(current_pass.iteration, current_pass.used)
    return Clustering(
        documents,
        last_passes,
        stats_by_pass,
        recorder.finish() if keep_history else None,
    )


def _centroids_fit_in_memory(vectors: Vectors, runs: Sequence[Run]) -> bool:
    if can_broadcast_model(
        vectors.spark, vectors.terms.n_rows, sum(run.k for run in runs)
    ):
        return True
    return sum(_estimate_centroid_bytes(vectors, runs)) <= get_model_limit(
        vectors.spark
    )


def _estimate_centroid_bytes(vectors: Vectors, runs: Sequence[Run]) -> list[int]:
    """Return an upper bound on each run's centroid size in bytes.

    The number of clusters containing a term cannot exceed its document frequency.
    """
    n_weights = vectors.terms.frame.agg(
        *(total(F.least("df", F.lit(run.k))) for run in runs)
    ).first()
    return [n * BYTES_PER_WEIGHT for n in n_weights]


def _group_runs(vectors: Vectors, runs: Sequence[Run]) -> list[list[Run]]:
    """Split runs into groups whose centroids fit in memory. If any run needs a join, all runs share that join."""
    limit = get_training_pass_limit(vectors.spark)
    n_cells = vectors.terms.n_rows * sum(run.k for run in runs)
    if n_cells * BYTES_PER_WEIGHT <= limit or not _centroids_fit_in_memory(
        vectors, [max(runs, key=lambda run: run.k)]
    ):
        return [list(runs)]
    groups, group_bytes = [], 0
    for run, n_bytes in zip(runs, _estimate_centroid_bytes(vectors, runs)):
        if not groups or group_bytes + n_bytes > limit:
            groups.append([])
            group_bytes = 0
        groups[-1].append(run)
        group_bytes += n_bytes
    return groups
