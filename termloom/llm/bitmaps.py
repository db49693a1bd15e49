"""Run-length encoded bitmaps.

A bitmap is stored as the lengths of alternating runs of set and clear bits, starting with a possibly empty
run of set bits. Each length is a varint: seven bits per byte, least significant first, with the continuation
bit set on all but the last byte. For example, a bitmap that keeps all of 1,000 lines takes two bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise


def compress(n_bits: int, cleared: Iterable[int]) -> bytes:
    """Encode a bitmap of ``n_bits`` with all bits set except the ``cleared`` positions, which must be ascending."""
    run_bounds = [0]
    for position in cleared:
        if len(run_bounds) > 1 and position <= run_bounds[-1]:
            run_bounds[-1] = position + 1
        else:
            run_bounds += position, position + 1
    if run_bounds[-1] < n_bits:
        run_bounds.append(n_bits)

    encoded = bytearray()
    for start, end in pairwise(run_bounds):
        length = end - start
        while length >= 0x80:
            encoded.append(length & 0x7F | 0x80)
            length >>= 7
        encoded.append(length)
    return bytes(encoded)


def iter_set_bit_runs(bitmap: bytes) -> Iterator[slice]:
    """Yield a slice for each run of set bits, in order."""
    start = length = shift = 0
    is_set = True
    for byte in bitmap:
        length |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            if is_set and length:
                yield slice(start, start + length)
            start = start + length
            length = 0
            shift = 0
            is_set = not is_set
