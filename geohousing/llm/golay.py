"""The perfect binary Golay code (23, 12) on arrays of 23-bit numbers.

Every 23-bit number lies within three bits of exactly one codeword, so the codeword's
12 information bits name a ball of numbers that differ in few bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS, CHECK_BITS = 23, 11
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the code's generator polynomial
GENERATOR = 0b110001110101


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 information bits, and the error pattern of each remainder."""
    def remainder(x: int) -> int:
        for bit in range(BITS - 1, CHECK_BITS - 1, -1):
            if x >> bit & 1:
                x ^= GENERATOR << (bit - CHECK_BITS)
        return x

    high = np.array([remainder(i << CHECK_BITS) for i in range(1 << 12)], dtype=np.int64)
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(BITS), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return high, errors


def codeword_index(values: np.ndarray) -> np.ndarray:
    """Information bits (0 to 4095) of the codeword nearest to each value."""
    high, errors = _tables()
    syndrome = high[values >> CHECK_BITS] ^ (values & ((1 << CHECK_BITS) - 1))
    return (values ^ errors[syndrome]) >> CHECK_BITS


def nearby_indices(values: np.ndarray, width: int) -> np.ndarray:
    """Codeword indices of each value and of all values one bit away in its lowest
    ``width`` bits: one row per value, repeats replaced by -1.

    Two values that differ in one bit each find the other's own index here; two that
    differ in two bits have an index in common.
    """
    flips = np.concatenate([[0], 1 << np.arange(width, dtype=np.int64)])
    found = np.sort(codeword_index(values[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found
