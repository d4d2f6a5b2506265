"""Encoding texts with a byte-level BPE tokenizer file, many texts at a time.

A byte-level tokenizer never joins a word to the blank before it, so a text can be cut
before every single blank and each distinct piece encoded once. Texts with runs of white
space, where that does not hold, are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space directly followed by a blank: such texts are not cut.
BLANK_RUN = r"[\s\x0B\x1C-\x1F\x{85}\pZ] "
#: Bytes of text encoded at once by one task.
SLICE_BYTES = 4 << 20
#: Distinct words remembered by one Python process, about 40 MB. They stay while it serves other jobs.
REMEMBERED_WORDS = 200_000


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand
    for themselves, the others take the code points from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Ids of texts by the tokenizer file at ``path``; no special tokens are added to those in the text.

    With ``plain``, the strings of special tokens in a text are encoded like any other text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.letters = _byte_letters()
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def _run(self, run: str) -> list[int] | None:
        """Ids of letters, with or without a blank before and stops behind; None for other text."""
        stem = run.rstrip(",.")
        if not stem.lstrip(" ").isalpha():
            return None
        if stem.isascii():
            letters = stem.replace(" ", self.letters[32])
        else:
            letters = stem.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
        if len(stem) < len(run):
            ids += [t.id for t in self.tokenizer.model.tokenize(run[len(stem):])]
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a blank followed by ``word``, which holds no blank itself."""
        line, newline, following = word.partition("\n")
        ids = self._run(" " + line)
        if ids is not None and newline:
            more = self._run(following)
            ids = None if more is None else ids + self.newline + more
        if ids is None:
            ids = self.tokenizer.encode(" " + word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "<u4") for t in texts]
        return np.concatenate([np.empty(0, "<u4"), *found]), np.array([len(f) for f in found], np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with a blank put before each text; none may hold a run of white space."""
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in distinct:
            if word not in self.known:
                self.known[word] = self._word(word)
        ids = [self.known[word] for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        place = coded.indices.to_numpy(zero_copy_only=False)
        size = sizes[place]
        end = np.cumsum(size)
        out = flat[np.repeat(first[place] - (end - size), size) + np.arange(end[-1] if len(end) else 0)]
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        ends = np.concatenate([[0], end])[offsets]
        return out, np.diff(ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has (NULL: none)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        blank = pc.find_substring(texts, " ").to_numpy(zero_copy_only=False)
        whole = pc.match_substring_regex(texts, BLANK_RUN).to_numpy(zero_copy_only=False) | (blank < 0)
        cut = np.flatnonzero(~whole)
        # No blank stands before the first word, so it is encoded by itself.
        heads_tails = [t.partition(" ") for t in texts.take(pa.array(cut)).to_pylist()]
        tail_ids, tail_sizes = self._by_word(pa.array([t for _, _, t in heads_tails], pa.large_string()))
        parts = [self._whole(texts.filter(pa.array(whole)).to_pylist()), self._whole([h for h, _, _ in heads_tails])]
        sizes = np.zeros(len(texts), np.int64)
        sizes[whole] = parts[0][1]
        sizes[cut] = parts[1][1] + tail_sizes
        out, start = np.empty(sizes.sum(), "<u4"), np.cumsum(sizes) - sizes
        for where, (ids, n), at in (
            (np.flatnonzero(whole), parts[0], 0),
            (cut, parts[1], 0),
            (cut, (tail_ids, tail_sizes), parts[1][1]),
        ):
            begin = start[where] + at
            out[np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())] = ids
        return out, sizes


@lru_cache(maxsize=2)
def text_encoder(path: str, plain: bool = False) -> TextEncoder:
    """The encoder of this Python process for ``path``: later tasks find the words of earlier ones."""
    return TextEncoder(path, plain)


def slices(batch: pa.RecordBatch, column: str = "text", n_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of about ``n_bytes`` of text, at least one row each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + n_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last
