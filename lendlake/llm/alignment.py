"""Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its half-open word range `[start, end)` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment between the item and the passage."""
    score, item_end, end = _find_best_cell(item, passage)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum, keeping one matrix row in memory."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # The gap penalty is linear, so a running maximum handles all horizontal gaps in one pass.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        column_index = int(row.argmax())
        if row[column_index] > best[0]:
            best = (int(row[column_index]), row_index, column_index)
    return best
