"""Whitening embeddings: their main components, uncorrelated and with unit variance.

Entries are rounded down to steps of ``1 / SCALE``, so equal vectors can be grouped. Sums,
covariance and projections are taken once for each distinct vector, weighed by one or by
how often it occurs, and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import run_dir, write_and_reload

SCALE = 256
#: Rows handled at once by a task.
ROWS = 8192
#: Shares of the total variance at or under this are rounding errors, not components.
ROUNDING = 1e-12


class Fit(NamedTuple):
    """Weighted moments of the distinct vectors and their components, one in each row of ``axes``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def _narrow(x: np.ndarray) -> list[bytes]:
    """Each row of whole numbers as bytes, in the least width of 1, 2, 4 or 8 bytes that holds it.

    A byte for the width comes first, so that equal bytes mean equal rows.
    """
    size = np.maximum(x.max(axis=1), -1 - x.min(axis=1))
    width = np.select([size < 1 << 7, size < 1 << 15, size < 1 << 31], [1, 2, 4], 8)
    packed = np.empty(len(x), object)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        packed[rows] = [bytes([w]) + row.tobytes() for row in x[rows].astype(f"<i{w}")]
    return packed.tolist()


def _wide(packed: pa.Array) -> np.ndarray:
    """The rows of whole numbers that ``_narrow`` packed."""
    rows = packed.to_pylist()
    if len({(len(row) - 1) // row[0] for row in rows}) > 1:
        raise ValueError("the vectors differ in length")
    return np.stack([np.frombuffer(row, f"<i{row[0]}", offset=1) for row in rows]).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def whole_steps(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """(key, x, digest): each vector of finite numbers as packed whole steps, and 16 bytes that stand for them.

    Rows whose vector is NULL, empty, or has a NULL, NaN or infinite entry are left out.
    Entries beyond the range of long integers stop at its ends.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.nextafter(2.0**63, 0)
        for rows in _parts(batches):
            lists = rows.column("vector")
            size = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            row = np.repeat(np.arange(len(size)), np.where(lists.is_valid().to_numpy(zero_copy_only=False), size, 0))
            good = size > 0
            good[row[~np.isfinite(flat)]] = False
            good &= lists.is_valid().to_numpy(zero_copy_only=False)
            steps = np.clip(np.floor(SCALE * flat[good[row]]), -(2.0**63), top).astype(np.int64)
            packed, start = np.empty(int(good.sum()), object), 0
            lengths = size[good]
            # Runs of vectors of one length form a table each; as a rule there is a single run.
            for run in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(lengths)) + 1):
                if len(run):
                    end = start + len(run) * int(lengths[run[0]])
                    packed[run] = _narrow(steps[start:end].reshape(len(run), -1))
                    start = end
            yield pa.record_batch(
                [rows.column("key").filter(pa.array(good)), pa.array(packed.tolist(), pa.binary()),
                 pa.array([xxhash.xxh3_128_digest(x) for x in packed], pa.binary())],
                ["key", "x", "digest"],
            )

    chosen = vectors.select(F.col(key).cast("long").alias("key"), F.col(column).cast("array<double>").alias("vector"))
    return chosen.mapInArrow(pack, "key long, x binary, digest binary")


def _covariance(distinct: DataFrame, n: int, sums: list[int], weighted: bool) -> np.ndarray:
    """Covariance of the vectors of ``distinct``, each centred before it is multiplied; ``n`` is the sum of weights."""
    mean = np.array([s / n for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(mean), len(mean)))
        for rows in _parts(batches):
            centred = _wide(rows.column("x")) - mean
            weights = rows.column("copies").to_numpy()[:, None] if weighted else 1
            product += (centred * weights).T @ centred
        row, column = np.triu_indices(len(mean))
        yield pa.record_batch([pa.array(row), pa.array(column), pa.array(product[row, column])], ["i", "j", "product"])

    summed = distinct.mapInArrow(multiply, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    covariance = np.zeros((len(mean), len(mean)))
    # One number for each pair of dimensions, however many vectors there are.
    for i, j, product in summed.collect():
        covariance[i, j] = covariance[j, i] = product / n
    return covariance


def fit_whitening(distinct: DataFrame, components: int = 4, weighted: bool = False) -> Fit | None:
    """Fit the first ``components`` on ``distinct`` (x, copies); None without rows.

    Each vector weighs one, or its ``copies`` if ``weighted``. Components without variance
    are left out, so there can be fewer.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            x = _wide(rows.column("x")).astype(object if weighted else np.int64)
            weights = rows.column("copies").to_numpy() if weighted else np.ones(len(x), np.int64)
            # Halves of 32 bits keep the sums of a part exact.
            high, low = x >> 32, x & 0xFFFFFFFF
            sums = [(int(h) << 32) + int(v) for h, v in zip(weights @ high, weights @ low)]
            yield pa.record_batch(
                [pa.array([*range(len(sums)), -1]), pa.array([str(s) for s in [*sums, int(weights.sum())]])], ["i", "total"]
            )

    totals = distinct.mapInArrow(add, "i long, total string").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {i: int(total) for i, total in totals.collect()}
    if not found:
        return None
    n = found.pop(-1)
    sums = [found[i] for i in range(len(found))]
    covariance = _covariance(distinct, n, sums, weighted)
    values, vectors = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    order = [i for i in np.argsort(-values, kind="stable")[:components].tolist() if values[i] > ROUNDING * total]
    return Fit(n, sums, vectors[:, order].T.copy(), values[order], total)


def whitened(distinct: DataFrame, fit: Fit) -> DataFrame:
    """(digest, copies, deviation, whitened) of each distinct vector.

    ``deviation`` is the exact squared distance from the mean in units of 1 / n:
    the sum over dimensions of (n * x - sum of x) squared. It soon outgrows long integers.
    """
    mean = np.array([s / fit.n for s in fit.sums])
    scaled = (fit.axes / np.sqrt(fit.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            x = _wide(rows.column("x"))
            largest = fit.n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, fit.sums))
            exact = x if largest**2 * x.shape[1] < 1 << 63 else x.astype(object)
            deviation = ((fit.n * exact - np.array(fit.sums, exact.dtype)) ** 2).sum(axis=1).tolist()
            values = (x - mean) @ scaled
            offsets = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
            yield pa.record_batch(
                [rows.column("digest"), rows.column("copies"), pa.array(map(Decimal, deviation), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                ["digest", "copies", "deviation", "whitened"],
            )

    return distinct.mapInArrow(project, "digest binary, copies long, deviation decimal(38,0), whitened array<double>")


def _identity_error(found: DataFrame, fit: Fit, weighted: bool) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity matrix."""
    weight = F.col("copies") if weighted else F.lit(1)
    size = range(len(fit.variances))
    value = [F.col("whitened")[i] for i in size]
    means = found.agg(*(F.sum(weight * v) / fit.n for v in value)).first()
    pairs = [(i, j) for i in size for j in size if i <= j]
    products = found.agg(*(F.sum(weight * (value[i] - means[i]) * (value[j] - means[j])) / fit.n for i, j in pairs)).first()
    return max(abs(product - (i == j)) for (i, j), product in zip(pairs, products))


def whiten_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 4, weighted: bool = False
) -> DataFrame:
    """Whiten the vectors in ``column``: a row for each vector and component.

    Returns ``key``, component (from 1, by falling variance), n (the sum of weights),
    deviation, whitened, explained (the component's share of the variance) and
    identity_error (how far the whitened covariance is from the identity, the same in all
    rows). Rows whose vector is NULL, empty or has an entry that is NULL or not finite are
    left out; rows that repeat a key are kept each. Without rows, or if all vectors are equal,
    the result is empty. Vectors of different lengths raise ValueError.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "whitening")
    steps = whole_steps(vectors, key, column)
    distinct = steps.groupBy("x").agg(F.count(F.lit(1)).alias("copies"), F.first("digest").alias("digest"))
    distinct = write_and_reload(distinct, f"{folder}/distinct")
    fit = fit_whitening(distinct, components, weighted)
    schema = f"`{key}` long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], schema)
    found = write_and_reload(whitened(distinct, fit), f"{folder}/whitened")
    error = _identity_error(found, fit, weighted)
    explained = F.array(*(F.lit(float(v) / fit.total_variance) for v in fit.variances))
    # A vector may be shared by many rows; one side has it once, so that Spark can split the other.
    joined = steps.select("key", "digest").join(found, "digest")
    return joined.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
