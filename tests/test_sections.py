"""Song sections against every possible cut of short songs."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from cadence.operators.sections import section_starts, song_sections


def cost(timbre: np.ndarray, starts: tuple[int, ...]) -> float:
    def spread(rows: np.ndarray) -> float:
        return ((rows - rows.mean(axis=0)) ** 2).sum()

    each = spread(timbre) / len(timbre) * math.log(len(timbre))
    return sum(spread(timbre[a:b]) + each for a, b in zip(starts, [*starts[1:], len(timbre)]))


def test_cheapest_cut():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = int(rng.integers(1, 10))
        timbre = np.repeat(rng.normal(size=(n, 12)) * 20, rng.integers(1, 3, n), axis=0)[:n] + rng.integers(0, 2, (n, 1))
        cuts = [(0, *c) for k in range(n) for c in combinations(range(1, n), k)]
        least = min(cost(timbre, c) for c in cuts)
        found = section_starts(timbre)
        assert cost(timbre, tuple(found)) == pytest.approx(least, rel=1e-9)
        assert len(found) == min(len(c) for c in cuts if cost(timbre, c) <= least * (1 + 1e-12))
        assert section_starts(timbre * -1e-7) == found


def test_planted_sections(spark):
    rng = np.random.default_rng(3)
    timbre = np.repeat(rng.normal(size=(3, 12)) * 50, [40, 25, 60], axis=0) + rng.normal(size=(125, 12))
    rows = [
        ("verse and chorus", [float(i) for i in range(125)], timbre.tolist()),
        ("steady", [0.0, 1.0, 2.0], [[0.1] * 12] * 3),
        ("short", [0.5], [[1.0] * 12]),
    ]
    valid = spark.createDataFrame(rows, "song_id string, segments_start array<double>, segments_timbre array<array<double>>")
    assert sorted(map(tuple, song_sections(valid).collect())) == [
        ("short", 0, 0, 1, 0.5), ("steady", 0, 0, 3, 0.0), ("verse and chorus", 0, 0, 40, 0.0),
        ("verse and chorus", 1, 40, 25, 40.0), ("verse and chorus", 2, 65, 60, 65.0),
    ]
    assert song_sections(valid.limit(0)).count() == 0
