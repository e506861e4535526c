"""Banded edit distance (Ukkonen, "Algorithms for Approximate String Matching", 1985)."""

import numpy as np

_COMPARISONS_PER_BATCH = 1 << 20


def banded_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two arrays, or None if it exceeds ``max_edits``.

    For each edit count, only the furthest-reaching point on each diagonal is stored, and diagonals that can
    no longer reach the end are pruned. Memory is proportional to the band width. For similar arrays, run time
    is roughly their length plus the square of their distance. Array values must be non-negative.
    """
    num_rows, num_cols = len(left), len(right)
    target_diagonal = num_cols - num_rows
    if abs(target_diagonal) > max_edits:
        return None
    left = np.append(left.astype(np.int64), -1)
    right = np.append(right.astype(np.int64), -2)

    center = max_edits + 1
    furthest_rows = np.full(2 * max_edits + 3, -2)
    furthest_rows[center] = -1
    for edits in range(max_edits + 1):
        low = max(-edits, -num_rows, target_diagonal - (max_edits - edits))
        high = min(edits, num_cols, target_diagonal + (max_edits - edits))
        diagonals = np.arange(low, high + 1)
        band = furthest_rows[center + low - 1 : center + high + 2]
        rows = np.maximum(band[:-2], np.maximum(band[1:-1], band[2:]) + 1)
        rows = np.minimum(rows, np.minimum(num_rows, num_cols - diagonals))
        band[1:-1] = _extend_diagonals(left, right, rows, diagonals)
        if furthest_rows[center + target_diagonal] == num_rows:
            return edits
    return None


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance along each diagonal to the first mismatch, comparing exponentially larger windows."""
    active = np.flatnonzero(left[rows] == right[rows + diagonals])
    window_size = 32
    while len(active):
        window_size = max(
            1, min(4 * window_size, _COMPARISONS_PER_BATCH // len(active))
        )
        indices = rows[active, None] + np.arange(window_size)
        mismatches = left.take(indices, mode="clip") != right.take(
            indices + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        rows[active] += np.where(has_mismatch, mismatches.argmax(axis=1), window_size)
        active = active[~has_mismatch]
    return rows
