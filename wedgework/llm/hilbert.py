"""Compute indices along a Hilbert curve, a space-filling curve that steps between adjacent cells.

See Skilling, "Programming the Hilbert Curve" (2004).
"""

from __future__ import annotations

import numpy as np


def hilbert_indices(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index as big-endian bytes. Coordinates must be below ``2 ** bits``."""
    axes = np.array(coordinates.T, np.uint16, order="C")
    for level in reversed(range(1, bits)):
        low_bits_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            # If this axis's bit is set, invert the first axis's low bits; otherwise swap low bits.
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code.astype(np.uint8)).T, axis=1)
