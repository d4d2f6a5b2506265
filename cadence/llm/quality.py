"""Document quality by a regularised quadratic discriminant over text statistics.

Each class of documents is a normal distribution of transformed statistics, with a
covariance shrunk towards the one all classes share and towards its own diagonal. A
document's score compares its Mahalanobis distances under both.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import run_dir, write_and_reload

STATISTICS = (
    "words", "word_length", "capitals", "digits", "stops", "signs", "lines", "other_letters",
    "distinct_words", "repeats", "compressed",
)
#: Kinds of bytes: small letters, capitals, digits, line ends, stops, other signs, and bytes of other letters.
KINDS = np.zeros(256, np.uint8)
KINDS[65:91], KINDS[48:58], KINDS[10], KINDS[128:] = 1, 2, 3, 6
KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 5
KINDS[[ord(c) for c in ".,"]] = 4


def text_statistics(text: str | None) -> list[float]:
    """The STATISTICS of one whole text, on scales where typical documents lie about normally."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(1, len(words))
    kinds = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=7)
    repeats = sum(map(bytes.__eq__, words[1:], words))
    shares = np.array([kinds[1], kinds[2], kinds[4], kinds[5], kinds[3], kinds[6], repeats]) / n
    capitals, digits, stops, signs, lines, others, repeated = np.log(shares + 0.02)
    return [
        np.log1p(len(words)), np.log(sum(map(len, words)) / n + 0.5), capitals, digits, stops, signs, lines, others,
        np.log1p(len(set(words))) / np.log1p(n), repeated, np.log(len(zlib.compress(data, 1)) / (len(data) + 16)),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) for each row of ``docs`` (doc_id, text); a NULL text counts as empty."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [text_statistics(t) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        measure, "doc_id long, statistics array<double>"
    )


class Discriminant(NamedTuple):
    """Log prior odds of label 1, and per class its mean, the inverse of its covariance's
    Cholesky factor, and half its log determinant; no classes if only one label was seen."""

    log_odds: float
    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        logits = np.full(len(x), self.log_odds)
        for sign, (mean, whitener, half_log_det) in zip((-1, 1), self.classes):
            logits += sign * (-0.5 * (((x - mean) @ whitener.T) ** 2).sum(axis=1) - half_log_det)
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def fit_discriminant(labelled: DataFrame, shared: float = 0.05, diagonal: float = 0.05) -> Discriminant:
    """Fit on all rows (statistics, label) of ``labelled``; labels are 0 and 1, NULL is skipped.

    ``shared`` and ``diagonal`` are the least weights of the common covariance and of the
    diagonal; both grow for classes with few rows. Only sums per class leave the executors.
    """
    k = len(STATISTICS)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for label, rows in batch.groupby("label"):
                x = np.column_stack([np.ones(len(rows)), np.stack(rows["statistics"])])
                sums[label] = sums.get(label, 0) + x.T @ x
        for label, products in sums.items():
            yield pd.DataFrame({"label": int(label), "cell": np.arange((k + 1) ** 2), "total": products.ravel()})

    cells = labelled.filter("label in (0, 1)").select("statistics", F.col("label").cast("int").alias("label"))
    totals = cells.mapInPandas(add_up, "label int, cell int, total double").groupBy("label", "cell").agg(
        F.sum("total").alias("total")
    ).toPandas()
    moments = {
        label: rows.sort_values("cell")["total"].to_numpy().reshape(k + 1, k + 1)
        for label, rows in totals.groupby("label")
    }
    n = [moments[c][0, 0] if c in moments else 0.0 for c in (0, 1)]
    log_odds = float(np.log((n[1] + 0.5) / (n[0] + 0.5)))
    if min(n) == 0:
        return Discriminant(log_odds, ())
    means = [moments[c][0, 1:] / n[c] for c in (0, 1)]
    scatters = [moments[c][1:, 1:] - n[c] * np.outer(means[c], means[c]) for c in (0, 1)]
    common = (scatters[0] + scatters[1]) / sum(n)
    classes = []
    for c in (0, 1):
        few = k / (n[c] + k)
        own = (1 - max(shared, few)) * scatters[c] / n[c] + max(shared, few) * common
        own = (1 - max(diagonal, few)) * own + max(diagonal, few) * np.diag(np.diag(own)) + 1e-6 * np.eye(k)
        factor = np.linalg.cholesky(own)
        classes.append((means[c], np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())))
    return Discriminant(log_odds, tuple(classes))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learn from ``labels`` (doc_id, label) and score every row of ``docs`` (doc_id, text).

    Returns (doc_id, score, predicted): the probability of label 1 and whether it reaches
    ``threshold``. Empty and NULL texts are scored like any other; several labels of one
    document count as their greatest; without labels of both kinds every score is the share
    of label 1. Statistics are taken once and kept in the shared folder for both steps.
    """
    folder = run_dir(docs.sparkSession, "quality")
    measured = write_and_reload(document_statistics(docs), f"{folder}/statistics")
    known = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    model = fit_discriminant(measured.join(known, "doc_id"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = model.score(np.stack(batch["statistics"]))
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= threshold).astype("int32")})

    return measured.mapInPandas(score, "doc_id long, score double, predicted int")
