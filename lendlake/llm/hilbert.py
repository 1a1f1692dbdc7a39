"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, with coordinates from 0 to 2**bits - 1.

    Cells with consecutive indices are adjacent, so an index range covers a compact region.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("dimensions times bits may be 63 at most")
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(in_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask

    gray_code = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray_code = gray_code << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
