"""Sparse per-cluster vector sums that store only the populated (term, cluster) cells.

Most terms are rare and occur in only one or two clusters, so this is far smaller than a dense row per term.
Sums are additive, so a pass only needs to send deltas for the documents that changed cluster.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_SCHEMA = (
    "part int, piece bigint, n_cells int, gaps binary, values binary, counts binary"
)

_CODEC = "zstd"
_KEYS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Sums:
    """Parallel arrays of sorted ``keys`` (``term_index * k + cluster``), summed ``values`` and entry ``counts``."""

    keys: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        keys: Sequence[int],
        values: Sequence[float],
        counts: Sequence[int] | int = 0,
    ) -> "Sums":
        """Sum unsorted entries by key."""
        keys = np.asarray(keys, np.int64)
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        values = np.add.reduceat(np.asarray(values, np.float64)[order], group_starts)
        counts = np.add.reduceat(
            np.broadcast_to(counts, keys.shape)[order], group_starts, dtype=np.int32
        )
        return cls(keys[order[group_starts]], values, counts)

    @classmethod
    def total(cls, parts: Sequence["Sums"]) -> "Sums":
        """Merge partial sums, one key range at a time to limit the memory used for sorting."""
        chunks_by_id: dict[int, list[Sums]] = {}
        for part in parts:
            for chunk_id, chunk in part.pieces():
                chunks_by_id.setdefault(chunk_id, []).append(chunk)
        merged = (
            chunks[0] if len(chunks) == 1 else cls.of(*_concatenate_sums(chunks))
            for _, chunks in sorted(chunks_by_id.items())
        )
        return cls(*_concatenate_sums([cls.of([], []), *merged]))

    def __len__(self) -> int:
        return len(self.keys)

    def __getitem__(self, indexer: np.ndarray | slice) -> "Sums":
        return Sums(self.keys[indexer], self.values[indexer], self.counts[indexer])

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of ``keys``, skipping any that are missing."""
        indices = self.keys.searchsorted(keys)
        in_bounds = indices < len(self)
        return indices[in_bounds][self.keys[indices[in_bounds]] == keys[in_bounds]]

    def without(self, keys: np.ndarray) -> "Sums":
        """Return a copy with ``keys`` removed."""
        mask = np.ones(len(self), bool)
        mask[self.places_of(keys)] = False
        return self[mask]

    def pieces(self) -> Iterator[tuple[int, "Sums"]]:
        """Yield ``(chunk_id, chunk)`` for each non-empty key range."""
        start = 0
        while start < len(self):
            chunk_id = int(self.keys[start]) // _KEYS_PER_CHUNK
            end = np.searchsorted(self.keys, (chunk_id + 1) * _KEYS_PER_CHUNK)
            yield chunk_id, self[start:end]
            start = end

    def compressed(self) -> "CompressedSums":
        """Return a compressed copy of these sums."""
        return CompressedSums.of([self])

    def batches(self, part_id: int) -> Iterator[pa.RecordBatch]:
        """Serialize to losslessly compressed :data:`CHUNK_SCHEMA` batches. ``part_id`` identifies these sums."""
        return self.compressed().batches(part_id)


class _Row(NamedTuple):
    """The compressed cells of one key range, with the keys delta-encoded in ``gaps``."""

    piece: int
    n_cells: int
    gaps: bytes | pa.Buffer
    values: bytes | pa.Buffer
    counts: bytes | pa.Buffer

    @classmethod
    def of(cls, chunk_id: int, sums: Sums) -> "_Row":
        key_deltas = np.diff(sums.keys, prepend=chunk_id * _KEYS_PER_CHUNK).astype(
            np.int32
        )
        return cls(
            chunk_id,
            len(sums),
            *map(_compress_array, (key_deltas, sums.values, sums.counts))
        )

    def expanded(self) -> Sums:
        keys = np.cumsum(
            _decompress_array(self.gaps, self.n_cells, np.dtype(np.int32)),
            dtype=np.int64,
        )
        keys += self.piece * _KEYS_PER_CHUNK
        values = _decompress_array(self.values, self.n_cells, np.dtype(np.float64))
        return Sums(
            keys,
            values,
            _decompress_array(self.counts, self.n_cells, np.dtype(np.int32)),
        )


class CompressedSums:
    """Sums that are decompressed one chunk at a time. Rows with the same chunk id are summed on read."""

    def __init__(self, rows: Iterable[_Row]):
        self._rows: dict[int, list[_Row]] = {}
        for row in rows:
            self._rows.setdefault(row.piece, []).append(row)

    @classmethod
    def of(cls, parts: Iterable[Sums]) -> "CompressedSums":
        """Stream through ``parts``, compressing each one before consuming the next."""
        return cls(
            _Row.of(chunk_id, chunk)
            for part in parts
            for chunk_id, chunk in part.pieces()
        )

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> dict[int, "CompressedSums"]:
        """Read :data:`CHUNK_SCHEMA` batches into compressed sums keyed by the ``part`` column."""
        rows_by_part: dict[int, list[_Row]] = {}
        for part_id, row in _read_rows(batches):
            rows_by_part.setdefault(part_id, []).append(row)
        return {part_id: cls(rows) for part_id, rows in rows_by_part.items()}

    def __len__(self) -> int:
        return sum(row.n_cells for rows in self._rows.values() for row in rows)

    @property
    def numbers(self) -> list[int]:
        """The ids of the non-empty chunks, in ascending order."""
        return sorted(self._rows)

    def piece(self, chunk_id: int) -> Sums:
        """Decompress a single chunk."""
        parts = [row.expanded() for row in self._rows.get(chunk_id, [])]
        return parts[0] if len(parts) == 1 else Sums.total(parts)

    def expanded(self) -> Sums:
        """Decompress and merge all chunks."""
        return Sums.total([self.piece(chunk_id) for chunk_id in self.numbers])

    def keys_and_values(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys and values without counts, filling preallocated arrays to limit peak memory."""
        fits_int32 = (max(self._rows, default=0) + 1) * _KEYS_PER_CHUNK < 1 << 31
        keys = np.empty(len(self), np.int32 if fits_int32 else np.int64)
        values = np.empty(len(self))
        end = 0
        for chunk in map(self.piece, self.numbers):
            start, end = end, end + len(chunk)
            keys[start:end], values[start:end] = chunk.keys, chunk.values
        return keys[:end], values[:end]

    def compressed(self) -> "CompressedSums":
        """Return ``self``, which is already compressed."""
        return self

    def batches(self, part_id: int) -> Iterator[pa.RecordBatch]:
        """Yield :data:`CHUNK_SCHEMA` batches with the ``part`` column set to ``part_id``."""
        for row in (row for rows in self._rows.values() for row in rows):
            columns = [
                pa.array([part_id], pa.int32()),
                [row.piece],
                pa.array([row.n_cells], pa.int32()),
            ]
            columns += [[bytes(data)] for data in (row.gaps, row.values, row.counts)]
            yield pa.record_batch(columns, ["part", *_Row._fields])


def read_sum_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, Sums]]:
    """Yield the part id, chunk id and decompressed sums for each row produced by :meth:`Sums.batches`."""
    return (
        (part_id, row.piece, row.expanded()) for part_id, row in _read_rows(batches)
    )


def _read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, _Row]]:
    for batch in batches:
        for part_id, chunk_id, n_cells, *arrays in zip(*batch.columns):
            yield part_id.as_py(), _Row(
                chunk_id.as_py(),
                n_cells.as_py(),
                *(array.as_buffer() for array in arrays)
            )


def _compress_array(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. High-order bytes vary little, so grouping them improves compression."""
    byte_planes = (
        np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T
    )
    return pa.compress(byte_planes.tobytes(), _CODEC, asbytes=True)


def _decompress_array(
    data: bytes | pa.Buffer, n_elements: int, dtype: np.dtype
) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data, n_elements * dtype.itemsize, _CODEC, asbytes=True), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(dtype.itemsize, n_elements), axis=1)
        .view(dtype)
        .ravel()
    )


def _concatenate_sums(parts: Sequence[Sums]) -> list[np.ndarray]:
    return [
        np.concatenate([getattr(part, name) for part in parts])
        for name in ("keys", "values", "counts")
    ]
