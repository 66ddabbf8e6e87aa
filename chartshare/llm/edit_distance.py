"""Bounded edit distance of many pairs of strings at once.

The dynamic programme of two strings within ``limit`` edits stays in a band of
``2 * limit + 1`` diagonals.  Each pair keeps its band in one 64-bit word: the bits say
where neighbouring cells differ by plus or minus one, so a whole column of the band takes
a few bit operations (Myers 1999; Hyyrö 2003).  NumPy applies them to all pairs together.
"""

from __future__ import annotations

import numpy as np

#: One edit fewer than half the bits of a word.
MAX_LIMIT = 30


def within_edits(
    data: np.ndarray, start_a: np.ndarray, length_a: np.ndarray, start_b: np.ndarray, length_b: np.ndarray, limit: int
) -> np.ndarray:
    """Whether the strings ``data[start:start + length]`` of each pair differ by at most ``limit`` edits.

    An edit inserts, deletes or replaces one element of ``data``, which holds bytes or code points.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 0 and {MAX_LIMIT}")
    # Bit k of a pair's word is the cell in row i - limit + k of column i.
    width = 2 * limit + 1
    one, full = np.uint64(1), np.uint64((1 << width) - 1)
    order = np.argsort(-length_b, kind="stable")
    a, la, b, lb = start_a[order], length_a[order], start_b[order], length_b[order]
    n = len(order)
    # Column 0 holds 0, 1, 2, ... from row 0 down; rows above the first do not exist and stay equal.
    up = np.full(n, (1 << width) - (1 << (limit + 1)), dtype=np.uint64) & full
    down = np.zeros(n, dtype=np.uint64)
    # The distance at the lowest diagonal of the band.
    lowest = np.full(n, limit, dtype=np.int64)
    last = max(len(data) - 1, 0)
    for i in range(1, int(lb[0]) + 1 if n else 0):
        m = int(np.searchsorted(-lb, -i, side="right"))
        letter = data[b[:m] + i - 1]
        equal = np.zeros(m, dtype=np.uint64)
        for k in range(width):
            row = i - limit + k
            if row >= 1:
                same = (data[np.minimum(a[:m] + row - 1, last)] == letter) & (row <= la[:m])
                equal |= same.astype(np.uint64) << np.uint64(k)
        # In this column's frame the previous column lies one bit lower.
        plus, minus = up[:m] >> one, down[:m] >> one
        zero = ((((equal & plus) + plus) ^ plus) | equal | minus) & full
        right_plus = minus | (~(zero | plus) & full)
        right_minus = zero & plus
        lowest[:m] += ((zero >> np.uint64(width - 1)) & one) == 0
        plus, minus = (right_plus << one), (right_minus << one)
        up[:m] = (minus | ~(zero | plus)) & full
        down[:m] = zero & plus & full
    # Climb from the lowest diagonal to the row in which string a ends.
    distance = lowest
    for k in range(width - 1, 0, -1):
        above = lb - limit + k > la
        step = ((up >> np.uint64(k)) & one).astype(np.int64) - ((down >> np.uint64(k)) & one).astype(np.int64)
        distance = np.where(above, distance - step, distance)
    out = np.empty(n, dtype=bool)
    out[order] = (distance <= limit) & (np.abs(la - lb) <= limit)
    return out
