"""Whitened components against an eigendecomposition of the whole table."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cadence.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, digest int, x string"


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in (rng.normal(size=(60, 6)) * [3, 2, 1, 0.7, 0.2, 0.1]).astype(np.float32)]
    vectors += [vectors[0]] * 40 + [[500.0] * 6, [-0.0] * 6, [0.0] * 6]
    odd = [None, [], [None] * 6, [math.nan] + [1.0] * 5, [1.0] * 5 + [math.inf]]
    return [(i, v, 1, "x") for i, v in enumerate(vectors + odd)] + [(0, vectors[0], 1, "x"), (None, vectors[1], 1, "x")]


@pytest.mark.parametrize("weighted", [False, True])
def test_components(spark, weighted):
    rows = made_up_rows()
    steps = [(i, tuple(math.floor(256 * c) for c in v)) for i, v, _, _ in rows
             if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array([x for _, x in steps] if weighted else sorted({x for _, x in steps}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    want = {}
    for x in {x for _, x in steps}:
        deviation = sum((n * c - int(s)) ** 2 for c, s in zip(x, sums))
        for k in range(1, 5):
            want[x, k] = (n, deviation, abs((x - sums / n) @ vectors[:, -k]) / math.sqrt(values[-k]), values[-k] / values.sum())
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = whiten_vectors(table, weighted=weighted).collect()
    assert len(got) == 4 * len(steps)
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in got if r.component == 1) == sorted((i is None, i or 0) for i, _ in steps)
    x_of, signs = dict(steps), {}
    for r in got:
        n, deviation, size, explained = want[x_of[r.vec_id], r.component]
        assert (r.n, int(r.deviation)) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(size, abs=1e-8) and r.explained == pytest.approx(explained, rel=1e-8)
        assert r.identity_error < 1e-9
        signs.setdefault((x_of[r.vec_id], r.component), set()).add(r.whitened)
    assert all(len(found) == 1 for found in signs.values())


def test_without_variance_there_are_no_rows(spark):
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], 1, "x")] * 3, SCHEMA)).count() == 0


def test_deviations_may_exceed_long_integers(spark):
    rows = [(i, [float(i) * 2.0**40, 1.0], 1, "x") for i in range(4)]
    got = {r.vec_id: int(r.deviation) for r in whiten_vectors(spark.createDataFrame(rows, SCHEMA), components=1).collect()}
    assert got == {i: ((4 * i - 6) * 2**48) ** 2 for i in range(4)}
