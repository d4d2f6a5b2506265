"""Small tables of documents, made up for these tests."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, words: int) -> str:
    """Invented words, so that texts are alike only where a test copies them."""
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with NULL and empty texts, copies, a repeated row, a long text, and clashing column names."""
    rng = random.Random(11)
    texts = [sentence(rng, rng.randint(1, 300)) for _ in range(40)]
    texts += [None, "", "  \n ", "a", texts[0], texts[1] + " end", sentence(rng, 9000), "é" * 500, "<|endoftext|> x  y"]
    rows = [(i, t, "n", 1, "k") for i, t in enumerate(texts)] + [(3, texts[3], "n", 1, "k"), (None, "no id", "n", 1, "k")]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, length int, key string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
