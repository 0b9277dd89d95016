"""Edit distances by bit-parallel dynamic programming (Myers, JACM 1999), over sequences of any hashable symbols."""

from collections.abc import Hashable, Iterable, Sequence
from itertools import accumulate, chain, repeat

Symbols = Sequence[Hashable]

# Number of edit matrix rows per bit vector. Bounds an alignment's memory usage regardless of input length.
_STRIP_ROWS = 1024


def find_best_substring_match(pattern: Symbols, text: Symbols) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring of the text, and where the first best match ends."""
    distances = list(
        accumulate(_last_row_deltas(pattern, text, repeat(0)), initial=len(pattern))
    )
    min_distance = min(distances)
    return min_distance, distances.index(min_distance)


def is_within_edit_distance(source: Symbols, target: Symbols, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``.

    Narrow bands are tried first because they are sufficient for near-duplicates.
    """
    band = min(max_edits, _STRIP_ROWS // 4)
    while banded_edit_distance(source, target, band) > max_edits:
        if band == max_edits:
            return False
        band = min(max_edits, 4 * band)
    return True


def banded_edit_distance(source: Symbols, target: Symbols, band: int) -> int:
    """Return the exact edit distance if it is at most ``band``, and an upper bound otherwise.

    The matrix is computed in strips of rows, each restricted to within ``band`` columns of the diagonal.
    """
    if abs(len(source) - len(target)) > band or not source:
        return max(len(source), len(target))
    left, left_distance, deltas = 0, 0, []
    for top in range(0, len(source), _STRIP_ROWS):
        strip = source[top : top + _STRIP_ROWS]
        shift = max(0, top - band) - left
        left = left + shift
        left_distance = left_distance + sum(deltas[:shift]) + len(strip)
        deltas = _last_row_deltas(
            strip,
            target[left : top + len(strip) + band],
            chain(deltas[shift:], repeat(1)),
        )
    return left_distance + sum(deltas)


def _last_row_deltas(
    rows: Symbols, columns: Symbols, first_row_deltas: Iterable[int]
) -> list[int]:
    """Compute the horizontal deltas in the last row of an edit matrix, given those in its first row."""
    symbol_masks = {}
    for position, symbol in enumerate(rows):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    height = len(rows)
    all_ones = (1 << height) - 1
    vert_pos, vert_neg, deltas = all_ones, 0, []
    for symbol, delta in zip(columns, first_row_deltas):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg | (delta < 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        ) & all_ones
        horiz_pos = (vert_neg | all_ones ^ (diag_zero | vert_pos)) << 1 | (delta > 0)
        horiz_neg = (vert_pos & diag_zero) << 1 | (delta < 0)
        deltas.append((horiz_pos >> height) - (horiz_neg >> height))
        vert_pos = (horiz_neg | all_ones ^ (diag_zero | horiz_pos)) & all_ones
        vert_neg = horiz_pos & diag_zero
    return deltas
