"""Cutting songs into sections where their timbre changes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def section_starts(timbre: np.ndarray) -> list[int]:
    """First rows of the sections of least total cost, and of the fewest sections among equally cheap cuts.

    A section costs the squared distances of its rows from their mean, plus ln(rows of the song)
    times the song's mean squared distance from its overall mean. The best cut of the first
    ``end`` rows is one of a shorter start and a last section, so starts are solved in order.
    """
    n = len(timbre)
    if (timbre == timbre[0]).all():
        return [0]
    centred = timbre - timbre.mean(axis=0)
    centred /= np.abs(centred).max()
    sums = np.vstack([np.zeros(timbre.shape[1]), np.cumsum(centred, axis=0)])
    squares = np.r_[0.0, np.cumsum((centred**2).sum(axis=1))]
    each = squares[-1] / n * math.log(n)
    cost, count, came = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for end in range(1, n + 1):
        size = end - np.arange(end)
        spread = squares[end] - squares[:end] - ((sums[end] - sums[:end]) ** 2).sum(axis=1) / size
        total = cost[:end] + np.maximum(spread, 0) + each
        # Sums of equal cost may differ in their last digits.
        cheap = np.flatnonzero(total <= total.min() + 1e-12 * squares[-1])
        first = cheap[np.argmin(count[cheap])]
        cost[end], count[end], came[end] = total[first], count[first] + 1, first
    starts, end = [], n
    while end:
        end = int(came[end])
        starts.append(end)
    return starts[::-1]


def song_sections(valid: DataFrame) -> DataFrame:
    """Rows (song_id, section, first_segment, segments, start) for songs with valid segments.

    Songs are cut one by one, each in memory for its own segments only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for song in range(batch.num_rows):
                begin = batch.column("segments_start")[song].as_py()
                starts = section_starts(np.array(batch.column("segments_timbre")[song].as_py(), np.float64))
                song_id = batch.column("song_id")[song].as_py()
                rows += [(song_id, i, a, b - a, begin[a]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(begin)]))]
            kinds = {"song_id": pa.string(), "section": pa.int32(), "first_segment": pa.int32(), "segments": pa.int32(), "start": pa.float64()}
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))

    schema = "song_id string, section int, first_segment int, segments int, start double"
    return valid.select("song_id", "segments_start", "segments_timbre").mapInArrow(cut, schema)
