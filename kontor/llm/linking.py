"""Links inside one tile of compared items."""

from __future__ import annotations

import numpy as np


def forest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links (a, b) that join whatever ``linked`` joins.

    ``linked`` says which of the items ``rows`` is linked to which of ``columns``. A search from item to item
    takes the first link that reaches each one, so a tile returns no more links than it has items.
    """
    out_a, out_b = [], []
    row_left, column_left = linked.any(axis=1), linked.any(axis=0)
    while row_left.any():
        start = int(np.argmax(row_left))
        row_left[start] = False
        ahead = np.array([start])
        while len(ahead):
            block = linked[np.ix_(ahead, np.flatnonzero(column_left))]
            hit = block.any(axis=0)
            reached = np.flatnonzero(column_left)[hit]
            out_a.append(rows[ahead[block[:, hit].argmax(axis=0)]])
            out_b.append(columns[reached])
            column_left[reached] = False
            if not len(reached):
                break
            block = linked[np.ix_(np.flatnonzero(row_left), reached)]
            hit = block.any(axis=1)
            ahead = np.flatnonzero(row_left)[hit]
            out_a.append(rows[ahead])
            out_b.append(columns[reached[block[hit].argmax(axis=1)]])
            row_left[ahead] = False
    if not out_a:
        return rows[:0], columns[:0]
    return np.concatenate(out_a), np.concatenate(out_b)
