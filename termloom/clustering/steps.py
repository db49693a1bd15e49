"""K-means steps implemented as joins and aggregations, for a vocabulary of any size.

All runs share each scan. Centroids have one row per term and assignments one row per document, each
with a column per run, so a join yields one row per vector entry regardless of the number of clusters.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.clustering.runs import RUN_KEY_COLUMNS, Run, PassStats, is_in_runs
from termloom.functions.common import round_for_comparison, total
from termloom.functions.distances import (
    COSINE,
    cosine_distance,
    zero_if_negligible,
    euclidean_distance,
    squared_distance,
)
from termloom.functions.weights import normalize_weight
from termloom.operators.vectors import Vectors
from termloom.plans.storage import Measured, materialize_with_stats

PerCluster = Mapping[Run, Sequence[float]]

_DOCUMENT_COLUMNS = ("doc_id", "norm", "divisor")


@dataclass(frozen=True)
class CentroidsByTerm:
    """Materialized centroids and their squared norms (``squares``), for computing distances to any vectors."""

    by_term: Measured
    squares: PerCluster

    @classmethod
    def from_table(cls, centroids_df: DataFrame, runs: Sequence[Run]) -> Self:
        """Pivot rows of ``metric``, ``k``, ``cluster``, ``term``, ``weight`` into one row per term."""

        def build_weight_sql(run: Run, cluster: int) -> str:
            return f"sum(IF(cluster = {cluster} AND k = {run.k} AND metric = '{run.metric}', weight, 0))"

        return cls._store(
            centroids_df.where(is_in_runs(runs))
            .groupBy("term")
            .agg(*_build_run_arrays(runs, build_weight_sql)),
            runs,
        )

    @classmethod
    def _store(cls, by_term_df: DataFrame, runs: Sequence[Run]) -> Self:
        squared_norms = _build_run_arrays(
            runs, lambda run, i: f"coalesce(sum({run.name}[{i}] * {run.name}[{i}]), 0)"
        )
        materialized = materialize_with_stats(
            by_term_df, **{run.name: expr for run, expr in zip(runs, squared_norms)}
        )
        return cls(
            materialized, {run: list(materialized.totals[run.name]) for run in runs}
        )

    @property
    def runs(self) -> list[Run]:
        """The runs these centroids belong to."""
        return list(self.squares)

    def only(self, runs: Sequence[Run]) -> Self:
        """Return these centroids restricted to ``runs``."""
        by_term = self.by_term.select("term", *(run.name for run in runs))
        return CentroidsByTerm(by_term, {run: self.squares[run] for run in runs})

    def table(self) -> DataFrame:
        """Return ``metric``, ``k``, ``cluster``, ``term``, ``weight`` for every nonzero weight."""
        return (
            _unpivot_runs(self.by_term.frame, self.runs, "term", "weights")
            .selectExpr("*", "posexplode(weights) AS (cluster, weight)")
            .where("weight != 0")
            .select(*RUN_KEY_COLUMNS, "cluster", "term", "weight")
        )

    def distances(self, vectors: Vectors) -> DataFrame:
        """Return ``cosine_distance`` and ``euclidean_distance`` with one row per run, document and cluster."""

        def build_distance_struct(_: Run, *sums: Column) -> Column:
            return F.struct(
                zero_if_negligible(cosine_distance(*sums)).alias("cosine_distance"),
                zero_if_negligible(euclidean_distance(*sums)).alias(
                    "euclidean_distance"
                ),
            )

        return (
            _unpivot_runs(
                self._compare(vectors, build_distance_struct),
                self.runs,
                "doc_id",
                "outcomes",
            )
            .selectExpr(
                *RUN_KEY_COLUMNS,
                "doc_id",
                "posexplode(outcomes) AS (cluster, distances)",
            )
            .select(*RUN_KEY_COLUMNS, "doc_id", "cluster", "distances.*")
        )

    def costs(self, vectors: Vectors) -> DataFrame:
        """Return one row per run and document, with a ``costs`` array indexed by cluster."""
        return _unpivot_runs(
            self._compare(vectors, _cost), self.runs, "doc_id", "costs"
        )

    def nearest(
        self, vectors: Vectors, documents_df: DataFrame | None = None
    ) -> DataFrame:
        """Add a struct per run with the nearest ``cluster`` and its ``cost`` to ``documents_df`` (default: all)."""

        def find_nearest_cluster(run: Run) -> Column:
            candidates = F.transform(
                run.name,
                lambda cost, cluster: F.struct(
                    round_for_comparison(cost), cluster, cost
                ),
            )
            return F.array_min(candidates).cast(
                "struct<key double, cluster int, cost double>"
            )

        return self._compare(vectors, _cost, documents_df).withColumns(
            {run.name: find_nearest_cluster(run) for run in self.runs}
        )

    def assign(
        self, vectors: Vectors, previous_df: DataFrame | None = None
    ) -> tuple[DataFrame, dict[Run, PassStats]]:
        """Materialize :meth:`nearest` and its stats in one job. Without ``previous_df``, all rows count as changed."""
        previous_clusters = (
            f"{-1 if previous_df is None else f'{run.name}.cluster'} AS {run.name}_before"
            for run in self.runs
        )
        documents_df = (
            vectors.documents.frame if previous_df is None else previous_df
        ).selectExpr(*_DOCUMENT_COLUMNS, *previous_clusters)
        aggregates = {}
        for run, sizes in zip(
            self.runs,
            _build_run_arrays(
                self.runs, lambda run, i: f"count_if({run.name}.cluster = {i})"
            ),
        ):
            aggregates[f"{run.name}_sizes"] = sizes
            aggregates[f"{run.name}_n_changed"] = F.expr(
                f"count_if({run.name}.cluster != {run.name}_before)"
            )
            aggregates[f"{run.name}_cost"] = total(f"{run.name}.cost")
        materialized = materialize_with_stats(
            self.nearest(vectors, documents_df), **aggregates
        )
        return materialized.frame, {
            run: PassStats(
                *(
                    materialized.totals[f"{run.name}_{field.name}"]
                    for field in fields(PassStats)
                )
            )
            for run in self.runs
        }

    def updated(
        self,
        vectors: Vectors,
        assignments_df: DataFrame,
        stats_by_run: Mapping[Run, PassStats],
    ) -> Self:
        """Compute each cluster's unweighted mean, treating missing terms as 0. Empty clusters keep their centroids."""
        sizes = {run: stats.sizes for run, stats in stats_by_run.items()}
        return self.averaged_with(
            vectors, assignments_df, sizes, {run: [0] * run.k for run in self.runs}
        )

    def averaged_with(
        self,
        vectors: Vectors,
        assignments_df: DataFrame,
        sizes: PerCluster,
        prior_weights: PerCluster,
        member_weight_sql: str = "1",
    ) -> Self:
        """Average each cluster's members with its current centroid, which is weighted by ``prior_weights``.

        Each member is weighted by ``member_weight_sql``, which must sum to ``sizes`` within each cluster.
        """

        def build_contribution_sql(run: Run, i: int) -> str:
            return f"sum(IF({run.name} = {i}, weight * scale, 0)) / {prior_weights[run][i] + sizes[run][i] or 1}D"

        def get_prior_fraction(run: Run, i: int) -> float:
            return (
                prior_weights[run][i] / (prior_weights[run][i] + sizes[run][i])
                if sizes[run][i]
                else 1
            )

        scale = normalize_weight(F.expr(member_weight_sql), F.col("divisor")).alias(
            "scale"
        )
        clusters_df = assignments_df.select(
            "doc_id",
            scale,
            *(F.col(run.name).cluster.alias(run.name) for run in self.runs),
        )
        means_df = (
            vectors.join_documents(clusters_df)
            .groupBy("term")
            .agg(*_build_run_arrays(self.runs, build_contribution_sql))
        )
        if any(get_prior_fraction(run, i) for run in self.runs for i in range(run.k)):
            prior_contributions = _build_run_arrays(
                self.runs,
                lambda run, i: f"{run.name}[{i}] * {get_prior_fraction(run, i)}D",
            )
            contributions_df = means_df.unionByName(
                self.by_term.frame.select("term", *prior_contributions)
            )
            means_df = contributions_df.groupBy("term").agg(
                *_build_run_arrays(self.runs, lambda run, i: f"sum({run.name}[{i}])")
            )
        return self._store(means_df, self.runs)

    def _compare(
        self,
        vectors: Vectors,
        distance_fn: Callable[..., Column],
        documents_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add an array per run with ``distance_fn(run, dot, squared_norm, centroid_squared_norm)`` for each cluster.

        ``documents_df`` is unioned into the aggregation input. This avoids a join and preserves documents
        that share no terms with any centroid.
        """
        documents_df = (
            vectors.documents.frame.select(*_DOCUMENT_COLUMNS)
            if documents_df is None
            else documents_df
        )
        passthrough_columns = (
            F.max(name).alias(name) for name in documents_df.columns if name != "doc_id"
        )
        sums = _build_run_arrays(
            self.runs, lambda run, i: f"coalesce(sum(weight * {run.name}[{i}]), 0)"
        )
        combined_df = vectors.join_terms(self.by_term).unionByName(
            documents_df, allowMissingColumns=True
        )
        divisor = F.col("divisor")
        squared_norm = F.pow(normalize_weight(F.col("norm"), divisor), 2)

        def build_distance_array(run: Run) -> Column:
            def compute_distance(
                raw_dot: Column, centroid_squared_norm: Column
            ) -> Column:
                return distance_fn(
                    run,
                    normalize_weight(raw_dot, divisor),
                    squared_norm,
                    centroid_squared_norm,
                )

            return F.zip_with(
                run.name, F.lit(self.squares[run]), compute_distance
            ).alias(run.name)

        return (
            combined_df.groupBy("doc_id")
            .agg(*passthrough_columns, *sums)
            .select(*documents_df.columns, *map(build_distance_array, self.runs))
        )


def explode_assignments(assignments_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Unpivot assignments to ``metric``, ``k``, ``doc_id``, ``cluster``, ``cost``, one row per run and document."""
    unpivoted_df = _unpivot_runs(assignments_df, runs, "doc_id", "choice")
    return unpivoted_df.select(
        *RUN_KEY_COLUMNS, "doc_id", "choice.cluster", "choice.cost"
    )


def _cost(run: Run, *sums: Column) -> Column:
    return cosine_distance(*sums) if run.metric == COSINE else squared_distance(*sums)


def _build_run_arrays(
    runs: Sequence[Run], element_fn: Callable[[Run, int], str]
) -> list[Column]:
    """Build an array column per run from the SQL expression ``element_fn(run, cluster)`` for each cluster."""
    element_lists = (
        ", ".join(element_fn(run, cluster) for cluster in range(run.k)) for run in runs
    )
    return [
        F.expr(f"array({elements}) AS {run.name}")
        for run, elements in zip(runs, element_lists)
    ]


def _unpivot_runs(
    df: DataFrame, runs: Sequence[Run], key_column: str, value_column: str
) -> DataFrame:
    struct_exprs = (
        f"struct('{run.metric}' AS metric, {run.k} AS k, {run.name} AS {value_column})"
        for run in runs
    )
    return df.selectExpr(key_column, f"inline(array({', '.join(struct_exprs)}))")
