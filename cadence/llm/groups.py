"""Handling rows group by group inside a sorted partition, many groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted ``batches`` so that no run of rows with equal ``keys`` is cut.

    Memory is one batch and the longest run, so callers bound their groups beforehand.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        before = kept[-1] if kept else None
        new = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
            new[0] |= before is not None and before.column(key)[-1].as_py() != values[0]
        starts = np.flatnonzero(new)
        if len(starts):
            last = int(starts[-1])
            yield pa.Table.from_batches([*kept, batch.slice(0, last)])
            kept, batch = [], batch.slice(last)
        kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)
