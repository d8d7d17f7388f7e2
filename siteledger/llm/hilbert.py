"""N-dimensional Hilbert curve encoding, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of grid coordinates (below 2 ** `bits`, at most 256) as bytes that sort in Hilbert order.

    Consecutive cells on the curve are adjacent in the grid, so a contiguous key range has a small bounding box.
    """
    axes = np.array(coordinates.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8(2**level - 1)
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the Hilbert index.
    gray_code = np.hstack([axes.T >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)
