"""Driver-side and broadcast representations of a single run's centroids.

Near convergence, each pass changes only a few (term, cluster) cells. Centroids are therefore stored as a base layer
shared across passes, plus a patch of the cells changed since. The driver keeps the layers compressed and processes
one key range at a time. A finished run's layers can be spilled to shared storage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from termloom.clustering.sums import CHUNK_SCHEMA, CompressedSums, Sums
from termloom.plans.storage import store_columns

BYTES_PER_WEIGHT = 12

_MAX_PATCH_RATIO = 0.25


class BroadcastLayer:
    """A layer of cluster sums with a reference-counted broadcast, kept alive while any centroids use it."""

    def __init__(self, spark: SparkSession, cells: CompressedSums):
        self.spark = spark
        self.n_bytes = len(cells) * BYTES_PER_WEIGHT
        self._cells: CompressedSums | None = cells
        self._stored: DataFrame | None = None
        self._shared: Broadcast | None = None
        self._users: set[object] = set()

    @property
    def cells(self) -> CompressedSums:
        """The compressed sums, reloaded on every access once spilled to storage."""
        if self._cells is not None:
            return self._cells
        return CompressedSums.read(self._stored.toArrow().to_batches())[0]

    @property
    def sums(self) -> Sums:
        """A decompressed copy of the sums."""
        return self.cells.expanded()

    def share(self, owner: object) -> Broadcast:
        """Return a broadcast of the keys and values, valid until ``owner`` releases it."""
        if self._shared is None:
            self._shared = self.spark.sparkContext.broadcast(
                self.cells.keys_and_values()
            )
        self._users.add(owner)
        return self._shared

    def release(self, owner: object) -> None:
        """Drop the reference held by ``owner`` and destroy the broadcast if no references remain."""
        self._users.discard(owner)
        if self._shared is not None and not self._users:
            self._shared.destroy()
            self._shared = None

    def shelve(self) -> None:
        """Spill the sums from memory to shared storage."""
        if self._cells:
            chunks_df = self.spark.createDataFrame(
                pa.Table.from_batches(self._cells.batches(0)), CHUNK_SCHEMA
            )
            self._stored, self._cells = store_columns(chunks_df), None


@dataclass(frozen=True)
class BroadcastMeans:
    """Broadcast ``layers`` of sums, with per-cluster divisors and squared norms. Later layers override earlier ones."""

    layers: Sequence[Broadcast]
    divisors: np.ndarray
    squares: np.ndarray

    def weights(self, term_indices: np.ndarray) -> np.ndarray:
        """Return a dense weight matrix with one row per requested term and one column per cluster."""
        k = len(self.divisors)
        dense = np.zeros((len(term_indices), k))
        first_keys = term_indices * np.int64(k)
        for keys, values in (layer.value for layer in self.layers):
            bounds = (
                np.minimum(bound, np.iinfo(keys.dtype).max).astype(keys.dtype)
                for bound in (first_keys, first_keys + k)
            )
            starts, ends = map(keys.searchsorted, bounds)
            row_indices = np.repeat(np.arange(len(term_indices)), ends - starts)
            cell_indices = (
                np.arange(len(row_indices))
                + (ends - np.cumsum(ends - starts))[row_indices]
            )
            dense[row_indices, keys[cell_indices] - first_keys[row_indices]] = values[
                cell_indices
            ]
        dense /= self.divisors
        return dense


class Means:
    """Centroids represented as each cluster's sums divided by its divisor. Missing cells are treated as 0."""

    def __init__(
        self,
        layers: Sequence[BroadcastLayer],
        sizes: np.ndarray,
        divisors: np.ndarray,
        squared_norms: np.ndarray,
    ):
        self.layers = layers
        self.is_in_a_plan = False
        self._has_members = sizes > 0
        self._divisors = divisors
        self._squares = squared_norms

    @classmethod
    def given(cls, spark: SparkSession, weights: Sums, k: int) -> "Means":
        """Create centroids from explicit weights, with no documents assigned yet."""
        return cls(
            [BroadcastLayer(spark, weights.compressed())],
            np.zeros(k),
            np.ones(k),
            _compute_squared_norms(weights, np.ones(k)),
        )

    def updated(
        self, updates: Sequence[Sums | CompressedSums], sizes: np.ndarray, adjusts: bool
    ) -> "Means":
        """Compute the next means from full cluster sums, or deltas if ``adjusts``. Empty clusters keep their means."""
        divisors = np.where(sizes > 0, sizes, self._divisors)
        updates, squared_norms = [part.compressed() for part in updates], np.zeros(
            len(sizes)
        )
        layer_sums = [layer.cells for layer in self.layers]
        if (
            adjusts
            and np.array_equal(sizes > 0, self._has_members)
            and _should_patch(layer_sums, updates)
        ):
            reused_layers, chunks = self.layers[:1], _build_patch(layer_sums, updates)
        else:
            reused_layers, chunks = [], _rebuild_base(
                layer_sums, updates, sizes, adjusts
            )

        def iter_chunks_accumulating_norms() -> Iterator[Sums]:
            for chunk, effective_cells in chunks:
                for part in effective_cells:
                    squared_norms[:] += _compute_squared_norms(part, divisors)
                yield chunk

        layer = BroadcastLayer(
            self.layers[0].spark, CompressedSums.of(iter_chunks_accumulating_norms())
        )
        return Means(
            self.layers if reused_layers and not updates else [*reused_layers, layer],
            sizes,
            divisors,
            squared_norms,
        )

    def share(self) -> BroadcastMeans:
        """Broadcast the centroids for use in tasks. The result is valid until :meth:`release`."""
        return BroadcastMeans(
            [layer.share(self) for layer in self.layers], self._divisors, self._squares
        )

    def release(self) -> None:
        """Release the broadcasts, unless a DataFrame that may still be evaluated references them."""
        if not self.is_in_a_plan:
            for layer in self.layers:
                layer.release(self)

    def shelve(self) -> None:
        """Release unused broadcasts and spill all layers to shared storage."""
        self.release()
        for layer in self.layers:
            layer.shelve()


def _should_patch(
    layers: Sequence[CompressedSums], deltas: Sequence[CompressedSums]
) -> bool:
    """Return whether a patch including ``deltas`` is much smaller to broadcast than a new base layer."""
    base, *patches = layers
    remaining_capacity = _MAX_PATCH_RATIO * len(base)
    for chunks in _align_by_key_range([*patches, *deltas]):
        remaining_capacity -= len(Sums.total(chunks))
        if remaining_capacity < 0:
            return False
    return True


def _build_patch(
    layers: Sequence[CompressedSums], deltas: Sequence[CompressedSums]
) -> Iterator[tuple[Sums, list[Sums]]]:
    """For each key range, yield the patch with ``deltas`` applied and the resulting effective cells."""
    for base, *changes in _align_by_key_range([*layers, *deltas]):
        unpatched_cells = base[base.places_of(Sums.total(changes).keys)]
        for patch in changes[: len(layers) - 1]:
            unpatched_cells = unpatched_cells.without(patch.keys)
        patch = Sums.total([unpatched_cells, *changes])
        patch.values[patch.counts == 0] = 0
        yield patch, _get_effective_cells(base, patch)


def _rebuild_base(
    layers: Sequence[CompressedSums],
    updates: Sequence[CompressedSums],
    sizes: np.ndarray,
    adjusts: bool,
) -> Iterator[tuple[Sums, list[Sums]]]:
    """For each key range, yield a new base chunk and its effective cells, which are the whole chunk."""
    required_layers = layers if adjusts or not sizes.all() else []
    for chunks in _align_by_key_range([*required_layers, *updates]):
        existing, incoming = (
            _get_effective_cells(*chunks[: len(required_layers)])
            if required_layers
            else []
        ), chunks[len(required_layers) :]
        sums = Sums.total(
            [*(part[part.counts > 0] for part in existing), *incoming]
            if adjusts
            else incoming
        )
        sums = sums[sums.counts > 0]
        if not sizes.all():
            empty_cluster_sums = (
                part[sizes[part.keys % len(sizes)] == 0] for part in existing
            )
            sums = Sums.total(
                [
                    sums,
                    *(Sums.of(part.keys, part.values) for part in empty_cluster_sums),
                ]
            )
        yield sums, [sums]


def _align_by_key_range(parts: Sequence[CompressedSums]) -> Iterator[list[Sums]]:
    """For each key range in ascending order, yield the corresponding chunk from each of ``parts``."""
    for chunk_id in sorted({chunk_id for part in parts for chunk_id in part.numbers}):
        yield [part.piece(chunk_id) for part in parts]


def _get_effective_cells(base: Sums, patch: Sums | None = None) -> list[Sums]:
    """Return the cells that result from applying ``patch`` to ``base``, as parts with disjoint keys."""
    return (
        [base] if patch is None else [base.without(patch.keys), patch[patch.counts > 0]]
    )


def _compute_squared_norms(sums: Sums, divisors: np.ndarray) -> np.ndarray:
    clusters = sums.keys % len(divisors)
    return np.bincount(
        clusters, np.square(sums.values / divisors[clusters]), len(divisors)
    )
