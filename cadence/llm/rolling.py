"""Running Karp-Rabin hashes of all runs of a sequence at once."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
_known: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; kept, as every text needs them."""
    if len(_known.get(base, ())) < n:
        powers = np.full(max(n, 1 << 16), base, np.uint64)
        powers[0] = 1
        _known[base] = np.multiply.accumulate(powers)
    return _known[base][:n]


def run_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """64-bit hashes of all runs of ``n`` numbers from -1 on; equal runs have equal hashes anywhere."""
    if len(values) < n:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(2)) * _powers(FACTOR, len(values)), out=sums[1:])
    # The inverse powers bring every run to the same place.
    h = (sums[n:] - sums[:-n]) * _powers(pow(FACTOR, -1, 1 << 64), len(values) - n + 1)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
