"""Sparse vectors packed one per row, for iterative model training.

Each iteration broadcasts the model, multiplies it with each Arrow batch in NumPy, and sums the
per-task results. The vectors are never shuffled after packing. This requires a bounded vocabulary
size, which limits both the model size and the maximum row length.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.common import total
from termloom.operators.vectors import Vectors
from termloom.plans.frames import get_sql_type
from termloom.plans.parallel import estimate_task_count
from termloom.plans.storage import Measured, materialize, materialize_with_stats
from termloom.settings import get_model_limit

_CELL_BYTES = 8
_ENTRIES_PER_BLOCK = 1 << 19
_ENTRIES_PER_STACK = 4096
_MIN_TERMS_PER_TASK = 10_000


class SparseBlock:
    """An Arrow batch as a compressed sparse row (CSR) matrix. Rows must be non-empty."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.lengths = batch["columns"].value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.columns = batch["columns"].flatten().to_numpy().astype(np.intp)
        divisors = self.spread(batch["divisor"].to_numpy())
        self.weights = batch["weights"].flatten().to_numpy() / np.where(
            divisors > 0, divisors, 1
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row."""
        return np.repeat(row_values, self.lengths, axis=-1)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        return np.add.reduceat(entry_values, self.starts, axis=-1)

    def term_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by term, in the order of :attr:`terms`."""
        return np.bincount(self.places, entry_values, len(self.terms))

    @cached_property
    def squares(self) -> np.ndarray:
        """The squared L2 norm of each row."""
        return self.row_sums(self.weights * self.weights)

    @cached_property
    def terms(self) -> np.ndarray:
        """The distinct column indices, in ascending order."""
        return np.sort(self._numbered.dictionary.to_numpy())

    @cached_property
    def places(self) -> np.ndarray:
        """The index of each entry's column in :attr:`terms`."""
        ranks = np.empty(len(self.terms), np.intp)
        ranks[np.argsort(self._numbered.dictionary.to_numpy())] = np.arange(len(ranks))
        return ranks[self._numbered.indices.to_numpy()]

    @cached_property
    def _numbered(self) -> pa.DictionaryArray:
        return pa.array(self.columns).dictionary_encode()

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this block by a dense matrix with one row per term in :attr:`terms`."""
        product = np.empty((len(self.lengths), dense.shape[1]))
        for rows, columns, weights in self._stacks:
            product[rows] = (weights @ dense.take(columns, axis=0))[:, 0]
        return product

    @cached_property
    def _stacks(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Equal-length rows grouped into cache-sized stacks, each needing one matrix multiplication."""
        order = np.argsort(self.lengths)
        lengths = self.lengths[order]
        split_points = (
            np.flatnonzero(
                np.diff(lengths) | np.diff(np.cumsum(lengths) // _ENTRIES_PER_STACK)
            )
            + 1
        )
        stacks = []
        for rows in np.split(order, split_points):
            entry_indices = self.starts[rows, np.newaxis] + np.arange(
                self.lengths[rows[0]]
            )
            stacks.append(
                (
                    rows,
                    self.places[entry_indices],
                    self.weights[entry_indices][:, np.newaxis],
                )
            )
        return stacks


def iter_sparse_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[SparseBlock]:
    """Yield blocks with a bounded number of entries. Rows that exceed the limit are not split."""
    for batch in batches:
        block_ids = (
            np.cumsum(batch["columns"].value_lengths().to_numpy()) // _ENTRIES_PER_BLOCK
        )
        bounds = [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
        yield from (
            SparseBlock(batch.slice(start, end - start))
            for start, end in pairwise(bounds)
        )


def can_broadcast_model(spark: SparkSession, n_terms: int, width: int) -> bool:
    """Return whether a model with ``width`` values per term can be held in memory and broadcast."""
    return n_terms * width * _CELL_BYTES <= get_model_limit(spark)


@dataclass(frozen=True)
class PackedVectors:
    """Materialized sparse vectors, as ``rows`` of ``doc_id``, ``columns``, ``weights`` and ``divisor``.

    ``vocabulary`` maps each ``term`` to its ``column`` index.
    """

    rows: DataFrame
    vocabulary: Measured
    n_entries: int

    @classmethod
    def pack(cls, vectors: Vectors, terms: Measured) -> "PackedVectors":
        """Pack the vector entries for ``terms``. The caller must ensure that ``terms`` fits in one task."""
        sorted_terms = (
            terms.frame.select("term").coalesce(1).sortWithinPartitions("term")
        )
        indexed_terms = sorted_terms.selectExpr(
            "term", "int(monotonically_increasing_id()) AS column"
        )
        vocabulary = (
            replace(terms, frame=indexed_terms)
            if terms.is_small
            else materialize_with_stats(indexed_terms)
        )
        rows = (
            vectors.join_terms(vocabulary)
            .groupBy("doc_id")
            .agg(F.expr("collect_list(struct(column, weight)) AS entries"))
            .join(
                vectors.documents.select("doc_id", "divisor").broadcast_if_small(),
                "doc_id",
            )
            .selectExpr(
                "doc_id",
                "entries.column AS columns",
                "entries.weight AS weights",
                "divisor",
            )
        )
        return cls._store(rows, vocabulary)

    @classmethod
    def _store(cls, rows: DataFrame, vocabulary: Measured) -> "PackedVectors":
        materialized = materialize_with_stats(rows, n_entries=total(F.size("columns")))
        return cls(materialized.frame, vocabulary, materialized.totals["n_entries"])

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``rows`` belongs to."""
        return self.rows.sparkSession

    @property
    def n_columns(self) -> int:
        """The size of the vocabulary."""
        return self.vocabulary.n_rows

    def subset(self, documents: Measured) -> "PackedVectors":
        """Return the vectors of the given documents, keeping the same vocabulary."""
        rows = self.rows.join(documents.broadcast_if_small(), "doc_id", "left_semi")
        return self._store(rows.hint("rebalance", "doc_id"), self.vocabulary)

    def transform(
        self, kernel: Callable[[SparseBlock], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block. It must yield dicts of ``doc_id`` and the ``schema`` columns."""
        full_schema = f"doc_id {get_sql_type(self.rows, 'doc_id')}, {schema}"
        return self.rows.mapInArrow(partial(_transform_blocks, kernel), full_schema)

    @contextmanager
    def resident(self) -> Iterator[None]:
        """Persist :attr:`unlabelled` on the executors for repeated passes, and unpersist it on exit.

        Partitions lost with an executor are reloaded from shared storage.
        """
        self.unlabelled.persist()
        try:
            yield
        finally:
            self.unlabelled.unpersist()

    def most_cells(self, total_width: int, n_models: int) -> int:
        """Return an upper bound on the model cells updated by row reassignments across all tasks."""
        return min(
            self.n_columns * total_width * self._n_partitions,
            2 * self.n_entries * n_models,
        )

    @cached_property
    def spread_vocabulary(self) -> DataFrame:
        """The vocabulary, repartitioned for parallel processing."""
        n_tasks = estimate_task_count(self.spark, self.n_columns, _MIN_TERMS_PER_TASK)
        return materialize(self.vocabulary.frame.repartition(n_tasks))

    @cached_property
    def unlabelled(self) -> DataFrame:
        """The rows without the ``doc_id`` column."""
        return self.rows.drop("doc_id")

    @cached_property
    def _n_partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _transform_blocks(
    kernel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_sparse_blocks(batches):
        yield from map(pa.record_batch, kernel(block))
