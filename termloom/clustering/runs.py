"""K-means run configuration and the interfaces shared by both execution engines.

Every table identifies a run by the columns ``metric`` and ``k``. A ``cost`` is the quantity that a
run minimizes: the cosine distance or the squared Euclidean distance.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any, Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.distances import METRICS
from termloom.plans.storage import Measured

RUN_KEY_COLUMNS = ("metric", "k")


@dataclass(frozen=True, order=True)
class Run:
    """Configuration for one k-means run: a distance ``metric`` and the number of clusters ``k``."""

    metric: str
    k: int

    def __post_init__(self):
        if self.metric not in METRICS:
            raise ValueError(f"unknown metric {self.metric!r}; choose from {METRICS}")
        if self.k < 2:
            raise ValueError(f"k must be at least 2, got {self.k}")

    @property
    def name(self) -> str:
        """The column name for this run."""
        return f"{self.metric}_k{self.k}"


Seeds = Mapping[Run, Sequence[Any]]


def build_run_grid(
    k_values: Iterable[int] = range(2, 9), metrics: Sequence[str] = METRICS
) -> list[Run]:
    """Return a run for every combination of ``k`` and metric."""
    runs = sorted({Run(metric, k) for k in k_values for metric in metrics})
    if not runs:
        raise ValueError("a sweep needs at least one k and one metric")
    return runs


def is_in_runs(runs: Iterable[Run]) -> Column:
    """Return a predicate matching rows that belong to any of ``runs``."""
    predicates = [f"(metric = '{run.metric}' AND k = {run.k})" for run in runs]
    return F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class PassStats:
    """Cluster sizes, reassignment count and total cost for one pass of a run."""

    sizes: Sequence[int]
    n_changed: int
    cost: float


class Centroids(Protocol):
    """A snapshot of the centroids for a set of runs, bound to the documents being clustered.

    ``footprint`` gives the bytes a task needs for them, keyed by component. Passes may share components.
    """

    runs: Sequence[Run]
    footprint: Mapping[Hashable, int]

    def only(self, runs: Sequence[Run]) -> Self:
        """Return these centroids restricted to ``runs``."""

    def under(self, metric: str) -> Self:
        """Reuse these centroids to initialize runs with another metric. Each run must have a distinct ``k``."""

    def step(self, previous: Self | None) -> tuple[dict[Run, PassStats], Self]:
        """Assign every document, count reassignments since ``previous``, and compute the new means."""

    def resident(self) -> AbstractContextManager:
        """Return a context manager that keeps the documents cached across steps."""

    def retire(self) -> None:
        """Free the memory needed by :meth:`only` and :meth:`step`. The result DataFrames remain available."""

    def release(self) -> None:
        """Release the broadcasts used by :meth:`step` and :meth:`labels`. They are recreated on demand."""

    def forget_plans(self) -> None:
        """Mark these centroids as safe to release. DataFrames already derived from them must not be evaluated again."""

    def assignments(self) -> DataFrame:
        """Return ``metric``, ``k``, ``doc_id``, the nearest ``cluster`` and its ``cost``."""

    def labels(self, later_centroids: Sequence[Self]) -> DataFrame:
        """Return ``doc_id`` and its nearest ``clusters``, one per run, for ``self`` and then ``later_centroids``.

        The result must be materialized before any of these centroids are released.
        """

    def costs(self) -> DataFrame:
        """Return ``metric``, ``k``, ``doc_id`` and a ``costs`` array indexed by cluster."""

    def table(self) -> DataFrame:
        """Return ``metric``, ``k``, ``cluster``, ``term``, ``weight`` for every nonzero weight."""


class Engine(Protocol):
    """A k-means execution engine holding documents prepared for repeated passes."""

    def seed(self, seeds: Seeds) -> Centroids:
        """Initialize centroids from the vectors of the seed documents."""

    def load(self, centroids_df: DataFrame, runs: Sequence[Run]) -> Centroids:
        """Load centroids from the output of :meth:`Centroids.table`."""

    def subset(self, members: Measured) -> Self:
        """Return an engine restricted to the documents in ``members``."""
