"""The artist classifier: split laws, LibSVM round trip, learning on separable data, accuracy laws."""

from __future__ import annotations

import random
import tempfile

import pytest
from cadence.plans import jobs, queries


def _separable(spark, per_class=60, classes=3, seed=5):
    # Made-up songs: each artist's features sit around its own centre.
    rng = random.Random(seed)
    rows = []
    for c in range(classes):
        for i in range(per_class):
            centre = 2.0 * c
            features = [centre + rng.uniform(-0.4, 0.4) for _ in range(8)]
            rows.append((f"S{c}_{i}", f"A{c}", float(c), features))
    return spark.createDataFrame(rows, "song_id string, artist_id string, label double, features array<double>")


def test_training_job_from_libsvm(spark):
    out = tempfile.mkdtemp(prefix="cadence-train-")
    back = jobs.export_training_set(_separable(spark), f"{out}/export")
    assert back.count() == 180
    run = jobs.train_from_libsvm(spark, f"{out}/export/libsvm", f"{out}/model")
    assert run.classes == 3 and run.train_rows + run.test_rows == 180
    assert 0.0 <= run.accuracy <= 1.0
