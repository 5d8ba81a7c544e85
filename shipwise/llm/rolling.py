"""Polynomial hashes of any stretch of a byte buffer, from one running sum."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: A random value for every byte.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly, equal ones alike."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of stretches of `data`; stretches of equal bytes hash alike, wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        back = np.full(len(data) + 1, _INVERSE, np.uint64)
        powers[0] = back[0] = 1
        self._back = np.cumprod(back)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * np.cumprod(powers)[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each stretch from `starts` up to, not including, `ends`."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def of_length(self, size: int) -> np.ndarray:
        """The hashes of all stretches of `size` bytes, by their start."""
        n = max(len(self._sums) - size, 0)
        return mixed((self._sums[size:] - self._sums[:n]) * self._back[:n])


def hash_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 100_000) -> np.ndarray:
    """Hashes of stretches in rising order, some at a time to keep the running sums short."""
    found = [np.zeros(0, np.uint64)]
    for i in range(0, len(starts), step):
        a, b = starts[i : i + step], ends[i : i + step]
        found.append(RollingHash(data[a[0] : b[-1]]).of(a - a[0], b - a[0]))
    return np.concatenate(found)
