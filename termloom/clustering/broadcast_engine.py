"""k-means with centroids broadcast as sparse tables, used when their measured size fits in memory.

Each pass scans the stored vectors once without shuffling them: each task assigns its documents for
all runs and returns the cluster sum deltas caused by reassigned documents. Centroids are densified
only for the terms of one block of documents at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.means import BYTES_PER_WEIGHT, Means, BroadcastMeans
from termloom.clustering.runs import RUN_KEY_COLUMNS, Run, Seeds, PassStats, is_in_runs
from termloom.clustering.sums import CHUNK_SCHEMA, CompressedSums, Sums, read_sum_chunks
from termloom.functions.common import COMPARISON_SCALE
from termloom.functions.distances import COSINE
from termloom.operators.packed import (
    SparseBlock,
    PackedVectors,
    to_list_array,
    iter_sparse_blocks,
)
from termloom.operators.vectors import Vectors
from termloom.plans.frames import get_sql_type
from termloom.plans.storage import Measured, store_columns
from termloom.settings import get_training_pass_limit

_CELLS_PER_FLUSH = 1 << 20
_STATS_PARTITION = -1
_MAX_UNIT_SQUARED_NORM = 1 + 1e-6


@dataclass(frozen=True)
class BroadcastEngine:
    """An :class:`~termloom.clustering.runs.Engine` over vectors packed with their full vocabulary."""

    packed: PackedVectors

    @classmethod
    def prepare(cls, vectors: Vectors) -> "BroadcastEngine":
        """Pack the vectors. The caller must check that their centroids fit in memory."""
        return cls(PackedVectors.pack(vectors, vectors.terms))

    def seed(self, seeds: Seeds) -> "MatrixCentroids":
        seed_ids = [doc_id for doc_ids in seeds.values() for doc_id in doc_ids]
        seed_rows = self.packed.rows.where(
            F.col("doc_id").isin(sorted(set(seed_ids)))
        ).collect()
        rows_by_id = {row.doc_id: row for row in seed_rows}

        def build_initial_sums(run: Run) -> Sums:
            run_rows = [rows_by_id[doc_id] for doc_id in seeds[run]]
            keys = np.concatenate(
                [
                    np.multiply(row.columns, run.k) + cluster
                    for cluster, row in enumerate(run_rows)
                ]
            )
            return Sums.of(
                keys,
                np.concatenate(
                    [np.divide(row.weights, row.divisor or 1) for row in run_rows]
                ),
            )

        return self._given({run: build_initial_sums(run) for run in seeds})

    def load(self, table: DataFrame, runs: Sequence[Run]) -> "MatrixCentroids":
        indexed_df = _encode_slots(table, runs).join(
            self.packed.vocabulary.broadcast_if_small(), "term"
        )
        columns, slots, weights = map(
            np.asarray, indexed_df.select("column", "slot", "weight").toArrow()
        )
        sums = {}
        for run, slot_range in _get_slot_ranges(runs).items():
            in_run = (slots >= slot_range.start) & (slots < slot_range.stop)
            sums[run] = Sums.of(
                columns[in_run] * np.int64(run.k) + slots[in_run] - slot_range.start,
                weights[in_run],
            )
        return self._given(sums)

    def subset(self, members: Measured) -> "BroadcastEngine":
        return BroadcastEngine(self.packed.subset(members))

    def _given(self, sums: Mapping[Run, Sums]) -> "MatrixCentroids":
        means = {
            run: Means.given(self.packed.spark, run_sums, run.k)
            for run, run_sums in sums.items()
        }
        return MatrixCentroids(self.packed, means)


class MatrixCentroids:
    """:class:`~termloom.clustering.runs.Centroids` stored as one sparse term-by-cluster matrix per run.

    Centroids can be updated incrementally (``adjustable``) if their sums come from a pass over vectors with norm
    at most 1. Subtracting a much larger vector would leave rounding error behind, so other sums are recomputed.
    """

    def __init__(
        self,
        packed: PackedVectors,
        means: Mapping[Run, Means],
        adjustable: bool = False,
    ):
        self.runs = list(means)
        self.footprint = {
            layer: layer.n_bytes
            for run_means in means.values()
            for layer in run_means.layers
        }
        self._packed = packed
        self._means = means
        self._adjustable = adjustable
        self._is_retired = False

    def only(self, runs: Sequence[Run]) -> "MatrixCentroids":
        return MatrixCentroids(
            self._packed, {run: self._means[run] for run in runs}, self._adjustable
        )

    def under(self, metric: str) -> "MatrixCentroids":
        return MatrixCentroids(
            self._packed,
            {Run(metric, run.k): run_means for run, run_means in self._means.items()},
        )

    def step(
        self, previous: "MatrixCentroids | None"
    ) -> tuple[dict[Run, PassStats], "MatrixCentroids"]:
        adjusts = self._adjustable and previous is not None
        previous_shared = previous and previous.only(self.runs)._share()
        sums_by_part = self._add_up(
            partial(_compute_centroid_deltas, self._share(), previous_shared, adjusts)
        )
        if previous:
            previous.release()
        stat_sums = Sums.total(
            [part.expanded() for part in sums_by_part.pop(_STATS_PARTITION, [])]
        )
        flat_stats = np.bincount(
            stat_sums.keys, stat_sums.values, 4 * sum(run.k for run in self.runs)
        )
        sizes, changes, costs, n_large_norm = flat_stats.reshape(4, -1)
        stats, means = {}, {}
        for part, (run, slots) in enumerate(_get_slot_ranges(self.runs).items()):
            stats[run] = PassStats(
                sizes[slots].astype(int).tolist(),
                int(changes[slots].sum()),
                costs[slots].sum(),
            )
            means[run] = self._means[run].updated(
                sums_by_part.pop(part, []), sizes[slots], adjusts
            )
        return stats, MatrixCentroids(
            self._packed, means, adjustable=not n_large_norm.any()
        )

    def resident(self) -> AbstractContextManager:
        return self._packed.resident()

    def retire(self) -> None:
        """Spill the centroids to the shared directory. They are then broadcast only while a result is written."""
        self._is_retired = True
        for run_means in self._means.values():
            run_means.shelve()

    def release(self) -> None:
        for run_means in self._means.values():
            run_means.release()

    def forget_plans(self) -> None:
        for run_means in self._means.values():
            run_means.is_in_a_plan = False

    def assignments(self) -> DataFrame:
        return self._rows(_emit_assignment_rows, "cluster int, cost double")

    def labels(self, later: Sequence["MatrixCentroids"]) -> DataFrame:
        shared = [centroids._share() for centroids in (self, *later)]
        return self._packed.transform(
            partial(_emit_label_rows, shared), "clusters array<int>"
        )

    def costs(self) -> DataFrame:
        return self._rows(_emit_cost_rows, "costs array<double>")

    def table(self) -> DataFrame:
        terms_df = self._packed.spread_vocabulary
        schema = f"slot int, term {get_sql_type(terms_df, 'term')}, weight double"
        weights_df = self._result(
            lambda shared: terms_df.mapInArrow(partial(_emit_term_rows, shared), schema)
        )
        return _decode_slots(weights_df, self.runs)

    def _add_up(self, map_func) -> dict[int, list[CompressedSums]]:
        """Collect the tasks' sums by part, pre-aggregating with a shuffle if they might exceed the memory limit."""
        chunks_df = self._packed.unlabelled.mapInArrow(map_func, CHUNK_SCHEMA)
        max_cells = self._packed.most_cells(
            sum(run.k for run in self.runs), len(self.runs)
        )
        if max_cells * BYTES_PER_WEIGHT > get_training_pass_limit(self._packed.spark):
            sorted_df = chunks_df.repartition("part", "piece").sortWithinPartitions(
                "part", "piece"
            )
            chunks_df = sorted_df.mapInArrow(_merge_sum_chunks, CHUNK_SCHEMA)
        return {
            part: [sums]
            for part, sums in CompressedSums.read(
                chunks_df.toArrow().to_batches()
            ).items()
        }

    def _rows(self, kernel, schema: str) -> DataFrame:
        full_schema = f"metric string, k int, {schema}"
        return self._result(
            lambda shared: self._packed.transform(partial(kernel, shared), full_schema)
        )

    def _result(
        self, build_plan: Callable[["_SharedCentroids"], DataFrame]
    ) -> DataFrame:
        """Build a DataFrame from the centroids. If retired, materialize it eagerly so broadcasts do not accumulate."""
        if self._is_retired:
            materialized_df = store_columns(build_plan(self._share()))
            self.release()
            return materialized_df
        for run_means in self._means.values():
            run_means.is_in_a_plan = True
        return build_plan(self._share())

    def _share(self) -> "_SharedCentroids":
        return _SharedCentroids(
            _get_slot_ranges(self.runs),
            {run: means.share() for run, means in self._means.items()},
        )


@dataclass(frozen=True)
class _SharedCentroids:
    """Executor-side view of the broadcast centroids."""

    slots: dict[Run, range]
    means: dict[Run, BroadcastMeans]

    def costs(self, block: SparseBlock) -> Iterator[tuple[Run, np.ndarray]]:
        """Yield the document-by-cluster cost matrix for each run."""
        for run, means in self.means.items():
            dots = block.times(means.weights(block.terms))
            squared_norms = means.squares
            if run.metric == COSINE:
                norm_products = np.outer(np.sqrt(block.squares), np.sqrt(squared_norms))
                yield run, 1 - np.divide(
                    dots,
                    norm_products,
                    out=np.zeros_like(dots),
                    where=norm_products > 0,
                )
            else:
                yield run, np.maximum(
                    np.add.outer(block.squares, squared_norms) - 2 * dots, 0
                )

    def nearest(
        self, block: SparseBlock
    ) -> Iterator[tuple[Run, np.ndarray, np.ndarray]]:
        """Yield every document's nearest cluster and its cost for each run."""
        for run, costs in self.costs(block):
            clusters = np.rint(costs * COMPARISON_SCALE).argmin(axis=1)
            yield run, clusters, costs[np.arange(len(costs)), clusters]


def _compute_centroid_deltas(
    current: _SharedCentroids,
    previous: _SharedCentroids | None,
    adjusts: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial cluster sums (deltas if ``adjusts`` is set), followed by the pass statistics.

    Previous assignments are recomputed from the previous centroids, so a pass persists nothing.
    """
    stats = np.zeros((4, sum(run.k for run in current.slots)))
    buffers = [[] for _ in current.slots]

    def flush_buffers() -> Iterator[pa.RecordBatch]:
        for part, buffer in enumerate(buffers):
            yield from Sums.total(buffer).batches(part)
            buffer.clear()

    for block in iter_sparse_blocks(batches):
        previous_clusters = (
            {run: clusters for run, clusters, _ in previous.nearest(block)}
            if previous
            else {}
        )
        for buffer, (run, clusters, costs) in zip(buffers, current.nearest(block)):
            changed = clusters != previous_clusters.get(run, -1)
            stat_weights = (
                None,
                changed,
                costs,
                block.squares > _MAX_UNIT_SQUARED_NORM,
            )
            stats[:, current.slots[run]] += [
                np.bincount(clusters, weights, run.k) for weights in stat_weights
            ]
            if adjusts:
                buffer.append(
                    _sum_block_by_cluster(
                        block,
                        run.k,
                        changed,
                        [(clusters, 1), (previous_clusters[run], -1)],
                    )
                )
            else:
                buffer.append(
                    _sum_block_by_cluster(
                        block, run.k, np.ones_like(changed), [(clusters, 1)]
                    )
                )
        if sum(len(sums) for buffer in buffers for sums in buffer) > _CELLS_PER_FLUSH:
            yield from flush_buffers()
    yield from flush_buffers()
    yield from Sums.of(np.arange(stats.size), stats.ravel()).batches(_STATS_PARTITION)


def _sum_block_by_cluster(
    block: SparseBlock,
    k: int,
    mask: np.ndarray,
    updates: Sequence[tuple[np.ndarray, int]],
) -> Sums:
    """Sum the rows selected by ``mask`` per cluster. An update with a sign of -1 subtracts them instead."""
    entries = block.spread(mask)
    n_cells = len(block.terms) * k
    term_offsets = block.places[entries] * k
    weights = block.weights[entries]
    values = np.zeros(n_cells)
    counts = np.zeros(n_cells, np.int32)
    for clusters, sign in updates:
        cells = term_offsets + np.repeat(clusters[mask], block.lengths[mask])
        np.add.at(values, cells, sign * weights)
        np.add.at(counts, cells, np.int32(sign))
    nonzero = np.flatnonzero((counts != 0) | (values != 0))
    return Sums(
        block.terms[nonzero // k] * k + nonzero % k, values[nonzero], counts[nonzero]
    )


def _merge_sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (part, _), chunks in groupby(read_sum_chunks(batches), key=itemgetter(0, 1)):
        buffer = []
        for *_, sums in chunks:
            buffer.append(sums)
            if sum(map(len, buffer)) > _CELLS_PER_FLUSH:
                buffer = [Sums.total(buffer)]
        yield from Sums.total(buffer).batches(part)


def _emit_term_rows(
    centroids: _SharedCentroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run, slots in centroids.slots.items():
            weights = centroids.means[run].weights(batch["column"].to_numpy())
            term_indices, clusters = weights.nonzero()
            columns = {
                "slot": (slots.start + clusters).astype(np.int32),
                "term": batch["term"].take(term_indices),
            }
            yield pa.record_batch(columns | {"weight": weights[term_indices, clusters]})


def _emit_assignment_rows(
    centroids: _SharedCentroids, block: SparseBlock
) -> Iterator[dict]:
    for run, clusters, costs in centroids.nearest(block):
        yield _build_key_columns(block, run) | {
            "cluster": clusters.astype(np.int32),
            "cost": costs,
        }


def _emit_label_rows(
    passes: Sequence[_SharedCentroids], block: SparseBlock
) -> Iterator[dict]:
    labels = [
        clusters for centroids in passes for _, clusters, _ in centroids.nearest(block)
    ]
    yield {
        "doc_id": block.batch["doc_id"],
        "clusters": to_list_array(np.stack(labels, axis=1, dtype=np.int32)),
    }


def _emit_cost_rows(centroids: _SharedCentroids, block: SparseBlock) -> Iterator[dict]:
    for run, costs in centroids.costs(block):
        yield _build_key_columns(block, run) | {"costs": to_list_array(costs)}


def _build_key_columns(block: SparseBlock, run: Run) -> dict:
    n_rows = len(block.batch)
    return {
        "doc_id": block.batch["doc_id"],
        "metric": pa.repeat(run.metric, n_rows),
        "k": np.full(n_rows, run.k, np.int32),
    }


def _get_slot_ranges(runs: Sequence[Run]) -> dict[Run, range]:
    """Return each run's index range within the concatenated clusters of all runs."""
    ends = accumulate(run.k for run in runs)
    return {run: range(end - run.k, end) for run, end in zip(runs, ends)}


def _decode_slots(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Replace ``slot``, the cluster index across all runs, with ``metric``, ``k`` and ``cluster``."""
    structs_sql = ", ".join(
        f"struct('{run.metric}' AS metric, {run.k} AS k, {cluster} AS cluster)"
        for run in runs
        for cluster in range(run.k)
    )
    other_columns = [name for name in df.columns if name != "slot"]
    return df.selectExpr(f"array({structs_sql})[slot] AS named", *other_columns).select(
        "named.*", *other_columns
    )


def _encode_slots(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Apply the inverse of :func:`_decode_slots`, dropping rows that do not belong to ``runs``."""
    when_clauses = " ".join(
        f"WHEN k = {run.k} AND metric = '{run.metric}' THEN {slots.start}"
        for run, slots in _get_slot_ranges(runs).items()
    )
    encoded_df = df.where(is_in_runs(runs)).selectExpr(
        "*", f"CASE {when_clauses} END + cluster AS slot"
    )
    return encoded_df.drop(*RUN_KEY_COLUMNS, "cluster")
