"""Topic modelling with probabilistic latent semantic analysis (PLSA), a soft counterpart of k-means.

A topic is a distribution over terms and a document is a mixture of topics. Both are stored as
DataFrames and fitted over the full vocabulary by expectation maximisation (EM). The model uses
TF-IDF weights rather than counts, so common words do not dominate every topic and long documents
do not outweigh short ones.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.kmeans import run_until_converged, prepare_engine
from termloom.clustering.runs import Run
from termloom.clustering.seeds import sample_distinct_seeds
from termloom.functions.common import round_for_comparison
from termloom.functions.distances import COSINE
from termloom.operators.blocks import BlockedVectors
from termloom.operators.factors import elementwise, gram
from termloom.operators.packed import SparseBlock
from termloom.operators.vectors import Vectors
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_rows
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import (
    Measured,
    materialize,
    materialize_with_stats,
    store_step,
)

_INITIAL_CLUSTERS_PER_TOPIC = 4
_INIT_PASSES = 3
_TERM_SMOOTHING = 1e-4
_SHARE_SMOOTHING = 1e-3


@dataclass(frozen=True)
class TopicModel:
    """A PLSA model. ``terms`` and ``documents`` hold their per-topic weights in a ``factor`` column."""

    vectors: Vectors
    n_topics: int
    terms: Measured
    documents: Measured

    @classmethod
    def fit(
        cls, vectors: Vectors, n_topics: int = 10, n_passes: int = 8
    ) -> "TopicModel":
        """Fit the model to non-negative vectors, initialising the topics from k-means clusters."""
        uniform_mixtures = vectors.documents.frame.select(
            "doc_id", elementwise(n_topics, lambda _: "1D")
        )
        model = cls(
            vectors,
            n_topics,
            _materialize_term_weights(_initialize_topics(vectors, n_topics), n_topics),
            materialize_with_stats(uniform_mixtures),
        )
        blocks = BlockedVectors.store(vectors, n_topics)
        for _ in range(n_passes):
            model = model._refined(blocks)
        return model

    def mixtures(self) -> DataFrame:
        """Return ``doc_id``, ``topic``, ``share``. Shares sum to 1 and are uniform for a zero-weight document."""
        with_totals = self.documents.frame.selectExpr(
            "*", "aggregate(factor, 0D, (sum, x) -> sum + x) AS total"
        )
        topic_weights = with_totals.selectExpr(
            "doc_id", "total", "posexplode(factor) AS (topic, part)"
        )
        return topic_weights.selectExpr("doc_id", "topic", "part / total AS share")

    def top_terms(self, n: int = 5) -> DataFrame:
        """Return each ``topic`` with its ``n`` most probable terms as ``top_terms``."""
        term_weights = self.terms.frame.selectExpr(
            "term", "posexplode(factor) AS (topic, weight)"
        )
        ranked_terms = top_rows(
            term_weights,
            [round_for_comparison("weight").desc(), "term"],
            n,
            by=["topic"],
        )
        return ranked_terms.groupBy("topic").agg(
            F.expr("sort_array(collect_list(struct(rank, term))).term AS top_terms")
        )

    def _refined(self, blocks: BlockedVectors) -> "TopicModel":
        """Run one EM iteration: compute each entry's expected topic counts and sum them by term and by document."""
        n = self.n_topics
        totals = [total or 1 for total in self.terms.totals["weights"]]
        counts = blocks.apply(
            partial(_compute_expected_counts, np.array(totals)),
            self.terms.frame,
            self.documents.frame,
        )
        if blocks.long:
            counts = counts.unionByName(self._parts_by_entry(blocks.long, totals))
        smoothing = f"IF(term IS NULL, {_SHARE_SMOOTHING}D, {_TERM_SMOOTHING}D)"
        sums = counts.groupBy("term", "doc_id").agg(
            elementwise(n, lambda i: f"sum(factor[{i}]) + {smoothing}")
        )
        topic_totals = F.array(
            *(F.expr(f"sum(IF(term IS NULL, 0, factor[{i}]))") for i in range(n))
        )
        factors = materialize_with_stats(sums, store_step, weights=topic_totals)
        terms, documents = (
            factors.frame.select(key, "factor").dropna(subset=key)
            for key in ("term", "doc_id")
        )
        return replace(
            self,
            terms=replace(self.terms, frame=terms, totals=factors.totals),
            documents=replace(self.documents, frame=documents),
        )

    def _parts_by_entry(self, vectors: Vectors, totals: list[float]) -> DataFrame:
        """Join-based equivalent of :func:`_compute_expected_counts` that handles documents of any length."""
        n = self.n_topics
        shares = self.documents.select("doc_id", F.col("factor").alias("shares"))
        joined = join_lookup(
            join_lookup(vectors.entries, shares, "doc_id"), self.terms, "term"
        )
        unnormalized_posterior = elementwise(
            n, lambda i: f"shares[{i}] * factor[{i}] / {totals[i]}D"
        )
        scale = f"weight / ({' + '.join(f'factor[{i}]' for i in range(n))}) AS scale"
        with_scale = joined.select(
            "term", "doc_id", "weight", unnormalized_posterior
        ).selectExpr("*", scale)
        counts = with_scale.select(
            "term", "doc_id", elementwise(n, lambda i: f"scale * factor[{i}]")
        )
        return counts.selectExpr(
            "stack(2, term, NULL, NULL, doc_id) AS (term, doc_id)", "factor"
        )


def _compute_expected_counts(
    totals: np.ndarray, block: SparseBlock, terms: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = (terms / totals).T.take(block.places, axis=1)
    counts *= block.spread(shares.T)
    counts *= block.weights / counts.sum(axis=0)
    return (
        np.stack([block.term_sums(topic_counts) for topic_counts in counts], axis=1),
        block.row_sums(counts).T,
    )


def _materialize_term_weights(term_factors: DataFrame, n_topics: int) -> Measured:
    smoothed = elementwise(
        n_topics,
        lambda i: f"coalesce(sum(weight * factor[{i}]), 0) + {_TERM_SMOOTHING}D",
    )
    totals = F.array(*(F.sum(F.col("factor")[i]) for i in range(n_topics)))
    return materialize_with_stats(
        term_factors.groupBy("term").agg(smoothed), weights=totals
    )


def _initialize_topics(vectors: Vectors, n_topics: int) -> DataFrame:
    """Initialise term weights from merged k-means clusters. Over-clustering helps small topics get a cluster."""
    n_clusters = _INITIAL_CLUSTERS_PER_TOPIC * n_topics
    all_terms = vectors.terms.frame.selectExpr(
        "term", "0D AS weight", "CAST(NULL AS ARRAY<DOUBLE>) AS factor"
    )
    engine, seed_ids = run_concurrently(
        vectors.spark,
        lambda: prepare_engine(vectors, [Run(COSINE, n_clusters)]),
        lambda: sample_distinct_seeds(vectors.raw, n_clusters),
    )
    if len(seed_ids) < 2:
        return all_terms
    centroids = run_until_converged(
        vectors.documents,
        engine.seed({Run(COSINE, len(seed_ids)): seed_ids}),
        _INIT_PASSES,
    ).centroids()
    sums = elementwise(
        len(seed_ids), lambda i: f"sum(IF(cluster = {i}, weight * n_docs, 0))"
    )
    cluster_weights = materialize(centroids.groupBy("term").agg(sums))
    groups = _merge_initial_clusters(gram(cluster_weights, len(seed_ids)), n_topics)
    merged = elementwise(
        n_topics,
        lambda i: " + ".join(["0D", *(f"factor[{cluster}]" for cluster in groups[i])]),
    )
    return all_terms.union(cluster_weights.select("term", F.lit(1.0), merged))


def _merge_initial_clusters(gram_matrix: np.ndarray, n_topics: int) -> list[list[int]]:
    """Greedily merge the cluster pair that loses the least total cosine similarity until ``n_topics`` remain."""
    membership = np.eye(len(gram_matrix))
    while len(membership) > n_topics:
        dot_products = membership @ gram_matrix @ membership.T
        squared_norms = np.diag(dot_products)
        norms = np.sqrt(squared_norms)
        losses = np.add.outer(norms, norms) - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * dot_products
        )
        np.fill_diagonal(losses, np.inf)
        target, source = sorted(
            np.unravel_index(losses.round(9).argmin(), losses.shape)
        )
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    return [np.flatnonzero(group).tolist() for group in membership] + [[]] * (
        n_topics - len(membership)
    )
