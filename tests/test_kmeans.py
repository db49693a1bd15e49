import math
import os
import tracemalloc
import weakref
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from termloom.clustering import broadcast_engine, variants
from termloom.clustering.broadcast_engine import BroadcastEngine
from termloom.clustering.join_engine import JoinEngine
from termloom.clustering.kmeans import kmeans, prepare_engine
from termloom.clustering.means import Means
from termloom.clustering.runs import Run
from termloom.clustering.sums import Sums, read_sum_chunks
from termloom.functions.distances import COSINE, EUCLIDEAN
from termloom.operators.vectors import BucketedVectors, Vectors
from termloom.settings import MODEL_LIMIT
from termloom.sources.batches import BatchLog, BatchWriter
from tests import brute_force
from tests.support import (
    NO_COALESCE_CONF,
    STOP_WORDS,
    configured,
    make_index,
    get_physical_plan,
    rows,
    make_topic_texts,
    make_vectors,
)

TEXTS = make_topic_texts(45)
VECTORS = brute_force.unit_vectors(TEXTS, STOP_WORDS)
RUNS = [Run(COSINE, 2), Run(COSINE, 5), Run(EUCLIDEAN, 3)]
COLLINEAR_POINTS = [[1], [2], [3], [10], [11], [12]]


@pytest.fixture(scope="module")
def vectors(spark):
    return make_index(spark, TEXTS).vectors()


@pytest.fixture(params=["broadcast", "join"])
def either_engine(request, spark):
    with configured(spark, {MODEL_LIMIT: "0"} if request.param == "join" else {}):
        yield


def format_assignment_history(history) -> list[str]:
    """Return one string of cluster IDs per iteration of a single run, ordered by document ID."""
    by_iteration = {}
    for iteration, _, cluster in rows(history, "iteration", "doc_id", "cluster"):
        by_iteration[iteration] = by_iteration.get(iteration, "") + str(cluster)
    return list(by_iteration.values())


def expected_silhouette(local_vectors, run) -> float:
    history, _ = brute_force.kmeans(local_vectors, run.metric, run.k)
    return brute_force.silhouette(local_vectors, history[-1], run.metric)


def assert_matches_brute_force(vectors):
    clustering = kmeans(vectors, RUNS, keep_history=True)
    expected_history, expected_centroids = [], []
    for run in RUNS:
        history, centroids = brute_force.kmeans(VECTORS, run.metric, run.k)
        for iteration, assignments in enumerate(history):
            expected_history += [
                (run.metric, run.k, iteration, *row)
                for row in sorted(assignments.items())
            ]
        expected_centroids += [
            (run.metric, run.k, cluster, term, pytest.approx(weight))
            for cluster, centroid in enumerate(centroids)
            for term, weight in sorted(centroid.items())
            if weight
        ]
    assert rows(clustering.history) == expected_history
    assert rows(clustering.centroids().drop("n_docs")) == expected_centroids
    assert rows(clustering.clusters()) == rows(
        clustering.assignments().drop("distance", "converged")
    )
    assert rows(clustering.trace(), "metric", "k", "iteration") == sorted(
        {row[:3] for row in expected_history}
    )


def test_history_and_centroids_match_brute_force(vectors, any_size):
    assert_matches_brute_force(vectors)


def test_partial_sums_from_many_tasks_are_aggregated_in_a_shuffle(spark, vectors):
    model_bytes = vectors.terms.n_rows * sum(run.k for run in RUNS) * 8
    with configured(spark, NO_COALESCE_CONF | {MODEL_LIMIT: str(model_bytes)}):
        assert_matches_brute_force(vectors)


def test_runs_jointly_exceeding_model_limit_are_batched_without_join_engine(
    spark, vectors, monkeypatch
):
    monkeypatch.delattr(JoinEngine, "prepare")
    with configured(spark, {MODEL_LIMIT: str(vectors.terms.n_rows * 7 * 8)}):
        assert_matches_brute_force(vectors)


def test_engine_is_selected_by_model_size(spark, vectors):
    with configured(spark, {MODEL_LIMIT: str(vectors.terms.n_rows * 2 * 8)}):
        assert isinstance(prepare_engine(vectors, [Run(COSINE, 2)]), BroadcastEngine)
        assert isinstance(prepare_engine(vectors, [Run(COSINE, 3)]), JoinEngine)


def test_entries_use_bucketed_scan_even_when_documents_are_split(vectors, monkeypatch):
    monkeypatch.setattr("termloom.operators.vectors.MAX_TERMS_PER_PART", 50)
    bucketed = BucketedVectors.store(vectors)
    assert (
        bucketed.buckets.where("doc_id = 'long'").select("part").distinct().count() > 1
    )
    entries = bucketed.entries_of(vectors.documents.frame.select("doc_id"))
    assert "Bucketed: true" in get_physical_plan(entries)
    assert rows(entries) == rows(vectors.entries)


def test_run_converges_on_first_iteration_without_reassignments(spark):
    clustering = kmeans(
        make_vectors(spark, COLLINEAR_POINTS), [Run(EUCLIDEAN, 2)], keep_history=True
    )
    assert format_assignment_history(clustering.history) == [
        "000011",
        "000111",
        "000111",
    ]
    trace = rows(clustering.trace(), "iteration", "n_changed", "cost")
    assert trace == [(0, 6, 195), (1, 1, 16.75), (2, 0, 4)]
    assert set(rows(clustering.assignments(), "passes", "converged")) == {(3, True)}


def test_run_stopped_at_max_passes_reports_not_converged(spark):
    clustering = kmeans(
        make_vectors(spark, COLLINEAR_POINTS), [Run(EUCLIDEAN, 2)], max_passes=2
    )
    first_assignment = clustering.assignments().where("doc_id = 0")
    assert rows(first_assignment, "distance", "passes", "converged") == [(3, 2, False)]
    assert rows(clustering.centroids(), "weight") == [(2,), (11,)]


def test_ties_go_to_lowest_cluster_id_and_empty_cluster_keeps_centroid(
    spark, either_engine
):
    clustering = kmeans(
        make_vectors(spark, [[1], [2], [5], [5]]),
        [Run(EUCLIDEAN, 2)],
        keep_history=True,
    )
    assert format_assignment_history(clustering.history) == ["0000", "0011", "0011"]
    assert rows(clustering.trace(), "iteration", "n_changed", "n_empty") == [
        (0, 4, 1),
        (1, 2, 0),
        (2, 0, 0),
    ]


def test_cosine_and_euclidean_assignments_can_differ(spark):
    points = make_vectors(spark, [[1], [10, 1], [0, 1], [1, 10], [2, 1], [8, 9]])
    clustering = kmeans(points, [Run(COSINE, 2), Run(EUCLIDEAN, 2)], keep_history=True)
    assert (
        format_assignment_history(clustering.history.where(f"metric = '{COSINE}'"))
        == ["110011"] * 2
    )
    assert (
        format_assignment_history(clustering.history.where(f"metric = '{EUCLIDEAN}'"))
        == ["111010"] * 2
    )


def test_invalid_vectors_are_dropped(spark):
    vectors = make_vectors(
        spark, [None, [], [1, None], [math.nan], [-math.inf, 1], [0, 0], [-1]]
    )
    assert rows(vectors.documents.frame, "doc_id") == [(5,), (6,)]


def test_rejects_invalid_metric_or_k(spark):
    with pytest.raises(ValueError, match="unknown metric"):
        Run("Manhattan", 2)
    with pytest.raises(ValueError, match="at least 2"):
        Run(COSINE, 1)
    with pytest.raises(ValueError, match="more than 6"):
        kmeans(make_vectors(spark, COLLINEAR_POINTS), [Run(COSINE, 6)])


def test_interrupted_run_resumes_from_last_committed_iteration(
    spark, tmp_path, monkeypatch, either_engine
):
    def failing_replace(*_):
        raise InterruptedError

    points = make_vectors(spark, COLLINEAR_POINTS)
    runs = [Run(EUCLIDEAN, 2)]
    checkpoint_dir = str(tmp_path)
    variants.resumable_kmeans(points, runs, checkpoint_dir, max_passes=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchWriter, "replace", failing_replace)
        variants.resumable_kmeans(points, runs, checkpoint_dir)
    assert BatchLog(spark, checkpoint_dir).finished == [0, 1]

    assert format_assignment_history(
        variants.resumable_kmeans(points, runs, checkpoint_dir)
    ) == ["000011", "000111", "000111"]
    written_paths = sorted(tmp_path.rglob("*"))
    variants.resumable_kmeans(points, runs, checkpoint_dir)
    assert sorted(tmp_path.rglob("*")) == written_paths
    with pytest.raises(ValueError, match="other runs"):
        variants.resumable_kmeans(points, [Run(COSINE, 2)], checkpoint_dir)


def test_bisecting_kmeans_matches_brute_force(vectors):
    assert dict(variants.bisecting_kmeans(vectors).collect()) == brute_force.bisect(
        VECTORS, 3
    )


def test_bisecting_kmeans_skips_small_clusters_and_allows_empty_branches(
    spark, either_engine
):
    branches = variants.bisecting_kmeans(
        make_vectors(spark, [[0, 1], [1, 0], [1, 0], [0, 1], [1, 0]]), depth=2
    )
    assert [branch for _, branch in rows(branches)] == ["1", "00", "00", "1", "00"]


def test_fine_cluster_cost_reduction_is_comparable_to_full_kmeans(vectors):
    def compute_squared_distances(assignments):
        groups = brute_force.groups(assignments).items()
        centroids = {
            c: brute_force.mean([VECTORS[d] for d in members]) for c, members in groups
        }
        return {
            d: brute_force.cost(EUCLIDEAN, VECTORS[d], centroids[c])
            for d, c in assignments.items()
        }

    def compute_cost_reduction(assignments):
        baseline = compute_squared_distances(dict.fromkeys(VECTORS, 0))
        return sum(baseline.values()) - sum(
            compute_squared_distances(assignments).values()
        )

    actual = variants.fit_fine_clusters(vectors, k=10).collect()
    assignments = {row.doc_id: row.cluster for row in actual}
    assert {row.doc_id: row.squared_distance for row in actual} == pytest.approx(
        compute_squared_distances(assignments)
    )
    assert (
        assignments.keys() == VECTORS.keys()
        and assignments["copy0"] == assignments["d000"]
    )
    assert compute_cost_reduction(assignments) >= 0.75 * compute_cost_reduction(
        brute_force.kmeans(VECTORS, EUCLIDEAN, 10)[0][-1]
    )


@pytest.mark.parametrize("points", [[], [[1, 0]], [[1, 0], [1, 0], [0, 2]]])
def test_fine_clustering_handles_fewer_documents_than_clusters(spark, points):
    actual = variants.fit_fine_clusters(make_vectors(spark, points), k=50)
    assert rows(actual, "doc_id", "squared_distance") == [
        (i, 0) for i in range(len(points))
    ]


def make_rare_term_vectors(spark) -> Vectors:
    """Build vectors for 60 documents, each with 2 shared terms and 100 terms unique to it."""
    term_expr = "IF(id % 102 < 2, -1 - id % 102 * 7 - id DIV 102 % 7, id) AS term"
    entries = spark.range(60 * 102).selectExpr(
        "id DIV 102 AS doc_id", term_expr, "1 + id % 5 AS weight"
    )
    return Vectors.from_entries(entries, normalize=True)


def test_centroid_broadcasts_are_sparse(spark, monkeypatch):
    sizes = []
    original_broadcast = SparkContext.broadcast

    def record_broadcast_size(sc, value):
        broadcast = original_broadcast(sc, value)
        sizes.append(os.path.getsize(broadcast._path))
        return broadcast

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast_size)
    points = make_rare_term_vectors(spark)
    kmeans(points, [Run(COSINE, 8)], max_passes=2)
    assert 0 < max(sizes) < 16 * points.terms.n_rows


def test_keep_history_releases_all_broadcasts(spark, monkeypatch):
    broadcasts = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: broadcasts.append(original_broadcast(*args)) or broadcasts[-1],
    )
    clustering = kmeans(
        make_vectors(spark, COLLINEAR_POINTS), [Run(EUCLIDEAN, 2)], keep_history=True
    )
    assert broadcasts and not any(
        os.path.exists(broadcast._path) for broadcast in broadcasts
    )
    assert format_assignment_history(clustering.history) == [
        "000011",
        "000111",
        "000111",
    ]


def test_iteration_without_reassignments_returns_no_sums(vectors, monkeypatch):
    cell_counts = []
    original_add_up = broadcast_engine.MatrixCentroids._add_up

    def record_cell_count(*args):
        result = original_add_up(*args)
        cell_counts.append(sum(map(len, result.get(0, []))))
        return result

    monkeypatch.setattr(broadcast_engine.MatrixCentroids, "_add_up", record_cell_count)
    kmeans(vectors, [Run(COSINE, 5)])
    assert cell_counts[0] > 0 and cell_counts[-1] == 0


def test_large_k_with_rare_terms_uses_broadcast_engine(spark):
    points = make_rare_term_vectors(spark)
    with configured(spark, {MODEL_LIMIT: str(points.terms.n_rows * 16)}):
        assert isinstance(prepare_engine(points, [Run(COSINE, 50)]), BroadcastEngine)


@pytest.fixture
def sent(monkeypatch):
    """Record each Python broadcast's size in bytes, keyed by its temp file, which exists until it is released."""
    sizes = {}
    original_broadcast = SparkContext.broadcast

    def record_broadcast_size(sc, value):
        broadcast = original_broadcast(sc, value)
        sizes[broadcast._path] = os.path.getsize(broadcast._path)
        return broadcast

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast_size)
    return sizes


def test_completed_run_batches_release_their_broadcasts(spark, vectors, sent):
    with configured(spark, {MODEL_LIMIT: str(vectors.terms.n_rows * 7 * 8)}):
        clustering = kmeans(vectors, RUNS)
    earlier_runs = replace(clustering, last_passes=clustering.last_passes[:-1])
    clustering.last_passes[-1].used.release()
    assert (
        len(earlier_runs.last_passes) == 2
        and sent
        and not any(map(os.path.exists, sent))
    )

    expected = [
        (run.metric, run.k, *row)
        for run in RUNS[:2]
        for row in sorted(brute_force.kmeans(VECTORS, run.metric, run.k)[0][-1].items())
    ]
    assert (
        rows(earlier_runs.assignments(), "metric", "k", "doc_id", "cluster") == expected
    )
    assert (
        rows(earlier_runs.costs_to_means(), "metric", "k", "doc_id", "cluster")
        == expected
    )
    assert not any(map(os.path.exists, sent))


def test_small_centroid_update_broadcasts_only_the_delta(spark, sent):
    cluster_sizes = np.array([5, 5])
    sums = Sums.of(np.arange(2000), np.ones(2000), 1)
    initial = Means.given(spark, Sums.of([], []), 2).updated(
        [sums], cluster_sizes, adjusts=False
    )
    updated = initial.updated(
        [Sums.of([0, 1], [-1, 1], [-1, 1])], cluster_sizes, adjusts=True
    )
    assert initial.share().weights(np.arange(2)).tolist() == [[0.2, 0.2], [0.2, 0.2]]
    assert updated.share().weights(np.arange(2)).tolist() == [[0, 0.4], [0.2, 0.2]]
    base_bytes, delta_bytes = sent.values()
    assert delta_bytes < base_bytes / 20


@pytest.mark.parametrize("max_passes", [2, 100])
def test_resumable_kmeans_releases_all_broadcasts(spark, sent, tmp_path, max_passes):
    history = variants.resumable_kmeans(
        make_vectors(spark, COLLINEAR_POINTS),
        [Run(EUCLIDEAN, 2)],
        str(tmp_path),
        max_passes,
    )
    assert sent and not any(map(os.path.exists, sent))
    assert (
        format_assignment_history(history)
        == ["000011", "000111", "000111"][:max_passes]
    )


def test_bisecting_kmeans_releases_all_broadcasts(spark, sent):
    tree = variants.bisecting_kmeans(
        make_vectors(spark, COLLINEAR_POINTS), depth=2, metric=EUCLIDEAN
    )
    assert sent and not any(map(os.path.exists, sent))
    assert [branch for _, branch in rows(tree)] == ["00", "00", "01", "10", "10", "11"]


def test_sums_serialization_is_compact_and_lossless():
    rng = np.random.default_rng(0)
    sums = Sums.of(
        rng.integers(1 << 20, size=300_000),
        rng.normal(size=300_000),
        rng.choice([-1, 1], 300_000),
    )
    batches = list(sums.batches(3))
    assert len(batches) > 1 and sum(batch.nbytes for batch in batches) < 9 * len(sums)
    deserialized = Sums.total(
        [chunk for part, _, chunk in read_sum_chunks(batches) if part == 3]
    )
    for name in ("keys", "values", "counts"):
        assert np.array_equal(getattr(deserialized, name), getattr(sums, name))


def test_driver_keeps_only_latest_centroids_at_full_size(spark):
    run = Run(EUCLIDEAN, 2)
    engine = BroadcastEngine.prepare(make_vectors(spark, COLLINEAR_POINTS))
    initial = engine.seed({run: [3, 4]})
    _, updated = initial.step(None)
    sums_refs = [weakref.ref(layer.sums) for layer in updated.footprint]
    updated.step(initial)
    assert sums_refs and not any(ref() for ref in sums_refs)
    updated.release()
    assert rows(updated.table(), "cluster", "weight") == [(0, 4), (1, 11.5)]


@pytest.mark.parametrize("every", [1, 100])
def test_update_peak_memory_is_below_one_copy_of_centroid_values(spark, every):
    n_cells = 4_000_000
    cluster_sizes = np.array([5, 5])
    sums = Sums(
        np.arange(n_cells) * 3, np.arange(n_cells) % 7 + 1.0, np.ones(n_cells, np.int32)
    )
    initial = Means.given(spark, Sums.of([], []), 2).updated(
        [sums], cluster_sizes, adjusts=False
    )
    tracemalloc.start()
    try:
        updated = initial.updated([sums[::every]], cluster_sizes, adjusts=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * n_cells

    expected = np.zeros(3 * n_cells)
    expected[sums.keys] = sums.values / 5
    expected[sums.keys[::every]] *= 2
    broadcast_centroids = updated.share()
    assert np.array_equal(
        broadcast_centroids.weights(np.arange(len(expected) // 2)).ravel(), expected
    )
    assert broadcast_centroids.squares == pytest.approx(
        np.square(expected).reshape(-1, 2).sum(axis=0)
    )
    updated.release()
