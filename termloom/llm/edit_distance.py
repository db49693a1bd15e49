"""Bit-parallel approximate matching (Myers, "A fast bit-vector algorithm ...", 1999)."""

from collections.abc import Hashable, Sequence


def find_closest_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_distance: int
) -> tuple[int, int, int] | None:
    """Return the edit distance, start and end of the span of ``text`` closest to ``pattern``.

    Ties are broken by earliest end, then by shortest span. Returns None if no span is within ``max_distance``.
    """
    distance, end = _find_best_match_end(pattern, text)
    if distance > max_distance:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[max(end - len(pattern) - distance, 0) : end][::-1]
    )
    return distance, end - length, end


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance and the earliest end offset that achieves it.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos, vertical_neg = all_rows_mask, 0
    distance = min_distance = len(pattern)
    best_end = 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_mask:
            distance += 1
        elif horizontal_neg & last_row_mask:
            distance -= 1
            if distance < min_distance:
                min_distance, best_end = distance, end
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & all_rows_mask
        vertical_pos = (
            horizontal_neg << 1 | ~(horizontal_pos << 1 | diagonal_zero)
        ) & all_rows_mask
    return min_distance, best_end
