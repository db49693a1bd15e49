"""NumPy and Arrow helpers for operators that process text in Python workers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from termloom.llm.columns import coalesce_empty

N_CODE_POINTS = 0x110000
# Odd multipliers: 2**64 divided by the golden ratio, and the two SplitMix64 finaliser constants.
BASE = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def encode_utf8(text: Column | str) -> Column:
    """Cast text to binary so that Python workers can read it even if it is invalid UTF-8. Nulls become empty."""
    return coalesce_empty(text).cast("binary")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode the output of :func:`encode_utf8`, replacing invalid byte sequences."""
    return [raw.decode(errors="replace") for raw in texts.to_pylist()]


def iter_chunk_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Slice ``texts`` into chunks of about ``n_bytes`` to limit task memory, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // n_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by the integer ``key`` into batches of about ``n_rows``, keeping each key in one batch."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys, start = buffer[key].to_numpy(), 0
        while start + n_rows < len(keys) and keys[start + n_rows - 1] != keys[-1]:
            end = int(np.searchsorted(keys, keys[start + n_rows - 1], "right"))
            yield buffer[start:end]
            start = end
        buffer = buffer[start:]
    if buffer:
        yield buffer


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a string, for building lookup tables."""
    return np.arange(N_CODE_POINTS, dtype=np.uint32).view("U1")


def sizes_to_bounds(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_segment_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive segment sizes, return each element's segment index and position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_bounds(sizes)[segment_ids],
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


class RollingHash:
    """Computes the polynomial hash of any span of a sequence from two prefix sums."""

    def __init__(self):
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, symbols: np.ndarray) -> None:
        """Compute the prefix sums for a new sequence, replacing the previous one."""
        n = len(symbols)
        if n > len(self._powers):
            self._powers = np.cumprod(np.full(2 * n, BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(2 * n, pow(BASE, -1, 1 << 64), np.uint64)
            ) * np.uint64(BASE)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * self._powers[:n], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each span. It depends only on the span's symbols, not on its offset."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
