"""Vectorised polynomial hashes of substrings, for shingles and byte windows.

Every byte value has a fixed random 64-bit weight. The running sum of ``weight * BASE**position``
gives the hash of any substring by one subtraction and one multiplication, because BASE is odd
and so has an inverse modulo 2**64. Equal substrings have equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_WEIGHTS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.int64).view(np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse up to exponent ``n``, grown on demand."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 2 * len(_powers), 1 << 16)
        steps = np.full(size, BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def running(data: np.ndarray) -> np.ndarray:
    """Running sums over ``data`` (uint8); entry ``i`` covers the first ``i`` bytes."""
    powers, _ = _tables(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_WEIGHTS[data] * powers[: len(data)], out=out[1:])
    return out


def spans(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``[start, end)`` of the text that ``sums`` was made from."""
    _, inverses = _tables(len(sums))
    return mix((sums[end] - sums[start]) * inverses[start])


def windows(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all substrings of ``width`` bytes, by start."""
    n = len(sums) - width
    if n <= 0:
        return np.empty(0, np.uint64)
    _, inverses = _tables(len(sums))
    return mix((sums[width:] - sums[:-width]) * inverses[:n])
