"""Links between the tokens of two tokenizers against a plain walk over each text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm import alignment
from cadence.llm.pieces import default_piece_model
from cadence.llm.tokens import _byte_letters, default_tokenizer


def test_row_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "EXPANDED", 7)
    rng = np.random.default_rng(1)
    for _ in range(20):
        dense = [rng.integers(0, 3, size) * rng.integers(0, 2, size) for size in ((6, 8), (8, 5))]
        a, b = (alignment.Csr(np.r_[0, np.cumsum((m > 0).sum(axis=1))], np.nonzero(m)[1], m[m > 0], m.shape[1]) for m in dense)
        product = np.zeros((6, 5), int)
        for rows, columns, values in alignment.row_products(a, b):
            product[rows, columns] += values
        assert (product == dense[0] @ dense[1]).all()


def walk(text: str, a_tokens: list[tuple[int, bytes]], b_tokens: list[tuple[int, bytes]]):
    """(links, groups) of tokens that spell ``text``, stepping over both sides."""
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a_tokens, b_tokens)):
        return [], []
    links, groups, group, i, j, a_end, b_end = [], [], ([0], [0]), 0, 0, len(a_tokens[0][1]), len(b_tokens[0][1])
    while True:
        links.append((a_tokens[i][0], b_tokens[j][0]))
        at = a_end, b_end
        if at[0] <= at[1]:
            i += 1
            a_end += len(a_tokens[i][1]) if i < len(a_tokens) else 0
        if at[1] <= at[0]:
            j += 1
            b_end += len(b_tokens[j][1]) if j < len(b_tokens) else 0
        if at[0] == at[1]:
            groups.append(group)
            group = ([], [])
        if i == len(a_tokens):
            return links, groups
        for side, k, new in ((group[0], i, at[0] <= at[1]), (group[1], j, at[1] <= at[0])):
            if new:
                side.append(k)


def test_alignment(spark, docs, no_docs):
    more = spark.createDataFrame([(90, "▁ not plain"), (91, "é漢字 <|endoftext|> </s>"), (92, "12345 ———  ...\t\n")], "doc_id long, text string")
    rows = docs.select("doc_id", "text", F.lit(1).alias("block"), F.lit("l").alias("link")).unionByName(more, allowMissingColumns=True)
    letters = {**{chr(b): b for b in range(256)}, **{letter: b for b, letter in _byte_letters().items()}}
    byte_level, library = Tokenizer.from_file(default_tokenizer()), sentencepiece.SentencePieceProcessor(model_file=default_piece_model())
    byte_level.encode_special_tokens = True
    want, counts = [], Counter()
    for r in rows.collect():
        text = r.text or ""
        coded = byte_level.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in token)) for i, token in zip(coded.ids, coded.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode())
             for i in library.encode(text) for p in [library.id_to_piece(i)]]
        links, groups = walk(text, a, b)
        counts.update(links)
        written = ";".join("|".join(",".join(str(side[k][0]) for k in ks) for side, ks in zip((a, b), g)) for g in groups)
        want.append((r.doc_id, len(a) * bool(links), len(b) * bool(links), len(groups), written, sum(len(x) * len(y) for x, y in groups), links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = [(*w[:-1], len(w[-1]), sum(counts[p] == best[p[1]] for p in w[-1]), sum(counts[p] for p in w[-1])) for w in want]
    found = alignment.rate_links(alignment.align_tokens(rows, default_tokenizer(), default_piece_model()))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_shared", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, found.select(columns).collect()), key=str) == sorted(want, key=str)
    assert alignment.rate_links(alignment.align_tokens(no_docs, default_tokenizer(), default_piece_model())).count() == 0
