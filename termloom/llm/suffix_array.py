"""Find maximal repeats in a set of short byte strings using an enhanced suffix array
(Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).

Suffixes that share a prefix form an interval of the suffix array. These longest common prefix (LCP) intervals
nest into a tree that can be traversed in one pass with a stack. An interval's prefix is always right-maximal.
It is a maximal repeat if it is also left-maximal, that is, if the bytes preceding its suffixes differ.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termloom.llm.arrays import sizes_to_bounds, get_segment_positions


class Repeats(NamedTuple):
    """Flattened occurrences of repeats. Repeat ``i`` occupies the slice ``bounds[i]:bounds[i + 1]``."""

    lengths: np.ndarray
    bounds: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def maximal_repeats(
    strings: Sequence[bytes],
    has_duplicates: np.ndarray,
    min_length: int,
    has_no_repeats: np.ndarray | bool = False,
) -> Repeats:
    """Find maximal repeats of at least ``min_length`` bytes. All ``strings`` must be at least that long.

    ``has_duplicates`` flags strings that represent several identical copies, whose occurrences are listed once.
    String boundaries act as unique sentinel bytes. ``has_no_repeats`` flags strings known to share no substring
    of ``min_length`` bytes with another string or with themselves; only their first suffix is indexed.
    """
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    width = int(sizes.max())
    padded = np.frombuffer(
        b"".join(s.ljust(2 * width, b"\0") for s in strings), np.uint8
    ).reshape(len(strings), -1)

    n_suffixes = np.where(has_no_repeats, 1, sizes - min_length + 1)
    # Index only the first suffix of a duplicate: the others have the same preceding byte as in the original.
    string_idx, offset = get_segment_positions(n_suffixes + has_duplicates)
    is_duplicate = offset == n_suffixes[string_idx]
    offset[is_duplicate] = 0
    order, lcp = _build_suffix_array(
        sliding_window_view(padded, width, 1)[string_idx, offset],
        sizes[string_idx] - offset,
    )
    string_idx = string_idx[order]
    offset = offset[order]
    is_duplicate = is_duplicate[order]

    prev_bytes = padded[string_idx, offset - 1]
    prev_byte_differs = (
        (prev_bytes[1:] != prev_bytes[:-1]) | (offset[1:] == 0) | (offset[:-1] == 0)
    )
    cumulative_diffs = sizes_to_bounds(prev_byte_differs)
    # Prune subtrees whose suffixes all have the same preceding byte, since they contain no maximal repeats.
    meets_min_length = lcp >= min_length
    subtree_ids = np.cumsum(~meets_min_length)
    is_candidate = meets_min_length & (
        np.bincount(subtree_ids, prev_byte_differs & meets_min_length)[subtree_ids] > 0
    )
    intervals = np.array(
        list(iter_lcp_intervals(lcp * is_candidate)), np.int64
    ).reshape(-1, 3)
    lengths, first, last = intervals[
        cumulative_diffs[intervals[:, 2]] > cumulative_diffs[intervals[:, 1]]
    ].T

    repeat_idx, rank = get_segment_positions(last - first + 1)
    suffix_idx = first[repeat_idx] + rank
    repeat_idx = repeat_idx[~is_duplicate[suffix_idx]]
    suffix_idx = suffix_idx[~is_duplicate[suffix_idx]]
    return Repeats(
        lengths,
        sizes_to_bounds(np.bincount(repeat_idx, minlength=len(lengths))),
        string_idx[suffix_idx],
        offset[suffix_idx],
    )


def iter_lcp_intervals(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length and first and last suffix index of each non-root internal node, in post-order.

    ``lcp[i]`` is the length of the longest common prefix of sorted suffixes ``i`` and ``i + 1``.
    """
    lcp = np.append(lcp, 0)
    change_points = np.flatnonzero(np.diff(lcp, prepend=0))
    stack = [(0, 0)]
    for position, length in zip(change_points.tolist(), lcp[change_points].tolist()):
        first = position
        while length < stack[-1][0]:
            interval_lcp, first = stack.pop()
            yield interval_lcp, first, position
        if length > stack[-1][0]:
            stack.append((length, first))


def _build_suffix_array(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array. Suffix lengths break ties between real zero bytes and padding."""
    keys = np.hstack([suffixes, lengths.astype(">u4").view(np.uint8).reshape(-1, 4)])
    order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel())
    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    return order, np.minimum(
        mismatches.argmax(1), np.minimum(lengths[1:], lengths[:-1])
    )
