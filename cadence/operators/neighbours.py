"""Nearest neighbours of every row by a vector column, over tables of any size.

Several random trees, each learnt from a bounded sample, put all rows in an order in which alike
vectors lie close together. In each order, rows are compared within blocks of ``BLOCK_ROWS``, and
the best of all orders are kept. Blocks are cut by row number, so equal vectors, however many,
never make a larger one. Up to ``BLOCK_ROWS`` rows the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.sources.storage import run_dir, write_and_reload

BLOCK_ROWS = 2048
#: The least rows that the trees are learnt from, orders to compare rows in, and levels of a tree.
SAMPLE_ROWS = 50_000
TREES = 4
LEVELS = 10


def forest_size(rows: int) -> tuple[int, int, int]:
    """(trees, levels, sampled rows) for a table of ``rows`` rows.

    A leaf holds about a quarter of a block at most, so that a block is made of whole alike
    leaves. Each doubling beyond half a million rows adds a tree, as more levels part more neighbours.
    """
    levels = max(LEVELS, (4 * rows // BLOCK_ROWS).bit_length())
    return TREES + max(0, (rows // 500_000).bit_length()), levels, max(SAMPLE_ROWS, 8 << levels)


def learn_tree(sample: np.ndarray, levels: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds of a complete tree; each node halves its part of the sample
    across the line between two of its vectors."""
    directions = np.zeros((2**levels - 1, sample.shape[1]))
    thresholds = np.zeros(2**levels - 1)
    parts = {0: sample}
    for node in range(2**levels - 1):
        part = parts.pop(node)
        if len(part) > 1:
            one, other = part[rng.choice(len(part), 2, replace=False)]
            directions[node] = one - other
        along = part @ directions[node]
        thresholds[node] = np.median(along) if len(part) else 0.0
        parts[2 * node + 1], parts[2 * node + 2] = part[along <= thresholds[node]], part[along > thresholds[node]]
    return directions, thresholds


def leaves(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf of each vector, numbered from left to right."""
    directions, thresholds = tree
    node = np.zeros(len(vectors), np.int64)
    while len(node) and node[0] < len(thresholds):
        node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, directions[node]) > thresholds[node])
    return node - len(thresholds)


def nearest_in_block(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` nearest other rows of each row, nearest first."""
    centred = vectors - vectors.mean(axis=0)
    squares = (centred**2).sum(axis=1)
    apart = squares[:, None] + squares[None, :] - 2 * centred @ centred.T
    np.fill_diagonal(apart, np.inf)
    k = min(k, len(vectors) - 1)
    near = np.argpartition(apart, k - 1, axis=1)[:, :k] if k else np.empty((len(vectors), 0), np.int64)
    distance = np.sqrt(((vectors[:, None, :] - vectors[near]) ** 2).sum(axis=2))
    order = np.argsort(distance, axis=1, kind="stable")
    return np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def nearest_neighbours(df: DataFrame, id_col: str, vector_col: str, k: int = 10) -> DataFrame:
    """Rows (id, neighbour, rank, distance): the ``k`` nearest other rows of each row.

    ``id_col`` must be unique and the vectors of one length, without NULLs. Distances are
    Euclidean and exact; beyond ``BLOCK_ROWS`` rows a nearer row can be missed.
    """
    spark = df.sparkSession
    points = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    points = write_and_reload(points, f"{run_dir(spark, 'neighbours')}/points")
    rows = points.count()
    if rows <= BLOCK_ROWS:
        trees = [None]
    else:
        count, levels, sampled = forest_size(rows)
        sample = points.sample(min(1.0, sampled / rows), seed=7).limit(2 * sampled).select("vector").toArrow()
        rng = np.random.default_rng(7)
        trees = [learn_tree(_matrix(sample.column(0)), levels, rng) for _ in range(count)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers(block: pa.Table) -> pa.RecordBatch:
            near, distance = nearest_in_block(_matrix(block.column("vector")), k)
            ids = block.column("id").combine_chunks()
            own = np.repeat(np.arange(len(ids)), near.shape[1])
            columns = [ids.take(pa.array(own)), ids.take(pa.array(near.ravel())), pa.array(distance.ravel())]
            return pa.record_batch(columns, ["id", "neighbour", "distance"])

        held = None
        for batch in batches:
            more = pa.table(batch)
            held = more if held is None else pa.concat_tables([held, more])
            # What is left is never a short end: it keeps at least half a block.
            while len(held) >= BLOCK_ROWS * 3 // 2:
                yield answers(held.slice(0, BLOCK_ROWS))
                held = held.slice(BLOCK_ROWS)
        if held is not None and len(held):
            yield answers(held)

    def in_order(tree) -> DataFrame:
        if tree is None:
            return points.coalesce(1)

        @F.pandas_udf("long")
        def leaf(vector: pd.Series) -> pd.Series:
            return pd.Series(leaves(np.stack(vector.to_numpy()), tree))

        parts = max(1, rows // (8 * BLOCK_ROWS))
        placed = points.withColumn("leaf", leaf("vector"))
        return placed.repartitionByRange(parts, "leaf", "id").sortWithinPartitions("leaf", "id").select("id", "vector")

    id_type = points.schema["id"].dataType.simpleString()
    found = None
    for tree in trees:
        pairs = in_order(tree).mapInArrow(find, f"id {id_type}, neighbour {id_type}, distance double")
        found = pairs if found is None else found.unionByName(pairs)
    if len(trees) > 1:
        # A pair can be found in several orders.
        found = found.groupBy("id", "neighbour").agg(F.min("distance").alias("distance"))
    nearest = Window.partitionBy("id").orderBy("distance", "neighbour")
    ranked = found.withColumn("rank", F.row_number().over(nearest) - 1).filter(F.col("rank") < k)
    return ranked.select("id", "neighbour", "rank", "distance")
