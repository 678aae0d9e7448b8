"""Exact edit distance between a pattern and its best-matching substring of a text."""

from collections import defaultdict
from collections.abc import Hashable, Sequence


def substring_distance(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`.

    Each column of the dynamic programming matrix is stored as two bit masks, marking the cells
    with a vertical delta of +1 and -1 (Myers, "A fast bit-vector algorithm for approximate string
    matching", 1999).
    """
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = (full_mask + 1) >> 1
    vert_pos, vert_neg = full_mask, 0
    best = distance = len(pattern)
    for symbol in text:
        match_or_neg = match_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        if (best := min(best, distance)) == 0:
            break
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return best
