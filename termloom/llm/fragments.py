"""Split byte strings into overlapping fragments so that identical windows hash to the same bucket.

A window's *anchor* is the minimum hash of its fixed-length substrings (winnowing; Schleimer, Wilkerson
and Aiken, 2003). It depends only on the window's bytes, and adjacent windows usually share it. A
*fragment* is a run of windows with the same anchor, so every window belongs to exactly one fragment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.arrays import (
    RollingHash,
    sizes_to_bounds,
    iter_chunk_slices,
    get_segment_positions,
)

_CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class FragmentSplitter:
    """Split strings into fragments using a sliding window of ``window`` bytes."""

    def __init__(self, window: int, anchor_bytes: int):
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._reach = window - anchor_bytes + 1
        self._rolling = RollingHash()

    def __call__(self, strings: pa.Array) -> dict[str, np.ndarray]:
        """Return each fragment's ``string`` index, ``offset``, ``length``, ``anchor`` and ``content`` hash.

        A fragment is ``periodic`` if its anchor recurs within it. Only then can it contain duplicate windows.
        """
        results = [self._cut(b"", np.zeros(1, np.int64))]
        for chunk in iter_chunk_slices(strings, _CHUNK_BYTES):
            for first_row, offset, data, bounds in self._stretches(strings, chunk):
                result = self._cut(data, bounds)
                results.append(
                    result
                    | {
                        "string": result["string"] + first_row,
                        "offset": result["offset"] + offset,
                    }
                )
        return {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }

    def _stretches(
        self, strings: pa.Array, chunk: slice
    ) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
        """Yield a chunk's strings as one buffer, splitting an oversized last string into overlapping segments."""
        *leading, last = strings[chunk].to_pylist()
        max_bytes = _CHUNK_BYTES + self._window - 1
        sizes = np.minimum(pc.binary_length(strings[chunk]).to_numpy(), max_bytes)
        yield chunk.start, 0, b"".join([*leading, last[:max_bytes]]), sizes_to_bounds(
            sizes
        )
        for offset in range(_CHUNK_BYTES, len(last) - self._window + 1, _CHUNK_BYTES):
            segment = last[offset : offset + max_bytes]
            yield chunk.stop - 1, offset, segment, sizes_to_bounds([len(segment)])

    def _cut(self, data: bytes, bounds: np.ndarray) -> dict[str, np.ndarray]:
        data = data.ljust(self._window)
        self._rolling.load(np.frombuffer(data, np.uint8))
        hashes = self._rolling.between(
            slice(len(data) - self._anchor_bytes + 1), slice(self._anchor_bytes, None)
        )
        anchor_pos = _sliding_argmin(hashes, self._reach)

        pos_changes = np.flatnonzero(anchor_pos[1:] != anchor_pos[:-1]) + 1
        hash_changes = pos_changes[
            hashes[anchor_pos[pos_changes]] != hashes[anchor_pos[pos_changes - 1]]
        ]
        past_last_window = np.maximum(bounds[1:] - self._window + 1, bounds[:-1])
        run_bounds = np.unique(np.concatenate([hash_changes, bounds, past_last_window]))
        string_idx = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
        n_windows = np.diff(run_bounds) * (
            run_bounds[:-1] < past_last_window[string_idx]
        )

        # A run can only exceed the span of a single anchor occurrence in periodic text.
        run_idx, part_idx = get_segment_positions(-(-n_windows // self._reach))
        first = run_bounds[run_idx] + part_idx * self._reach
        last = np.minimum(first + self._reach, run_bounds[run_idx + 1]) - 1
        length = last - first + self._window
        return {
            "string": string_idx[run_idx],
            "offset": first - bounds[string_idx[run_idx]],
            "length": length.astype(np.int32),
            "anchor": hashes[anchor_pos[first]].view(np.int64),
            "content": self._rolling.between(first, first + length).view(np.int64)
            + length,
            "periodic": anchor_pos[first] != anchor_pos[last],
        }


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``window_size`` hashes."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)
