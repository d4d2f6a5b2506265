"""Toxicity by a weighted finite-state grammar of clauses.

Small transducers follow a clause word by word: one each for insults, announced threats, who is
addressed, negation and reported speech. Composed into one machine, which reads a clause in both
directions, they weigh every insult and threat by its surroundings, so an insult aimed at
somebody counts more than one that is denied or quoted. The insults and their weights are learned
from labelled documents as word stems, since languages bend words at their ends; a stem that also
begins harmless words counts only once a document has used it several times.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import cache
from itertools import accumulate
from math import prod
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words; the "n't" of a contraction is one of its own.
WORD = re.compile(r"[^\W\d_]+?(?=n['\u2019]t(?![^\W\d_]))|n['\u2019]t(?![^\W\d_])|[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;\n]+")
#: Words that set off a transducer, and verbs of violence, in English, Spanish, French and German.
LEXICON = {
    "target": "you your yours yourself he she they him her them tú te usted ustedes tu vous toi du dich ihr euch",
    "violence": "kill hurt destroy stab strangle murder matar mataré tuer tuerai töten umbringen",
    "intent": "will ll shall going gonna yourself voy vamos mataré vais allons tuerai werde werden",
    "negation": "not n't never no nunca jamás jamais pas nicht kein keine nie",
    "report": "said says wrote writes called claimed quoted dijo dice llamó dit disait sagte sagt nannte",
}
STEM_LENGTHS = range(3, 11)
#: A stem can be bound to count from its first to this use in a document.
MOST_USES = 4


class Transducer(NamedTuple):
    """Is on for ``lasting`` words around each word of ``kind``; both factors are (off, on)."""

    kind: str
    lasting: int
    insult: tuple[float, float]
    violence: tuple[float, float]


TRANSDUCERS = (
    Transducer("insult", 3, (1, 1.1), (1, 1.1)),
    Transducer("intent", 5, (1, 1), (0.4, 1)),
    Transducer("target", 6, (1, 1.25), (0, 1)),
    Transducer("negation", 3, (1, 0.5), (1, 0.25)),
    Transducer("report", 8, (1, 0.5), (1, 0.25)),
)


@cache
def _advance(state: tuple[int, ...], kinds: frozenset[str]) -> tuple[int, ...]:
    """The composed machine's next state: for each transducer, how many words it stays on."""
    return tuple(t.lasting if t.kind in kinds else max(0, s - 1) for s, t in zip(state, TRANSDUCERS))


@cache
def _factor(before: tuple[int, ...], after: tuple[int, ...], kind: str) -> float:
    """What the composed machine makes of an insult or a verb of violence between two states."""
    return prod(getattr(t, kind)[bool(b or a)] for b, a, t in zip(before, after, TRANSDUCERS))


def _states(kinds: list[frozenset[str]]) -> list[tuple[int, ...]]:
    """The composed machine's state before each word."""
    return list(accumulate(kinds[:-1], _advance, initial=(0,) * len(TRANSDUCERS)))


class ToxicGrammar(NamedTuple):
    """Log odds of toxicity without any match, and the weight of each insulting stem.

    ``uses`` says from which use in a document on a stem counts, if not from the first.
    """

    log_odds: float
    stems: dict[str, float]
    uses: dict[str, int] = {}
    threat: float = 6.0

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of toxicity, and the number of matched clauses, of each whole text."""
        kinds = {word: frozenset(k for k, words in LEXICON.items() if word in words.split()) for word in " ".join(LEXICON.values()).split()}
        words = "|".join(sorted(map(re.escape, [*self.stems, *LEXICON["violence"].split()])))
        found = pc.fill_null(pc.match_substring_regex(texts, rf"(?i)(?:^|[^\pL])(?:{words})"), False).to_numpy(zero_copy_only=False)
        trigger = re.compile(rf"(?<![^\W\d_])(?:{words})", re.IGNORECASE)
        logits, clauses = np.full(len(texts), self.log_odds), np.zeros(len(texts), np.int64)
        for row in np.flatnonzero(found).tolist():
            used = Counter()
            for clause in CLAUSE_END.split(texts[row].as_py()):
                if trigger.search(clause) and (weight := self._clause(clause.lower(), kinds, used)):
                    logits[row] += weight
                    clauses[row] += 1
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500))), clauses

    def _clause(self, clause: str, lexicon: dict[str, frozenset[str]], used: Counter) -> float:
        """The weight of the clause's heaviest insult or threat; ``used`` counts the document's stems."""
        kinds, weights = [], {}
        for place, word in enumerate(WORD.findall(clause.replace("\u2019", "'"))):
            kinds.append(lexicon.get(word, frozenset()))
            if "violence" in kinds[-1]:
                weights[place] = "violence", self.threat
            stem = next((word[:n] for n in STEM_LENGTHS if word[:n] in self.stems), None)
            if stem:
                used[stem] += 1
                if used[stem] >= self.uses.get(stem, 1):
                    kinds[-1] |= {"insult"}
                    weights[place] = "insult", self.stems[stem]
        if not weights:
            return 0.0
        before, after = _states(kinds), _states(kinds[::-1])[::-1]
        return max(weight * _factor(before[i], after[i], kind) for i, (kind, weight) in weights.items())


def _stems_of(text: str | None) -> set[tuple[str, int]]:
    """(stem, n) for each stem that the text uses at least n times, n up to ``MOST_USES``."""
    stems = Counter()
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        for length in STEM_LENGTHS:
            if length <= len(word):
                stems[word[:length]] += n
    return {(stem, uses) for stem, n in stems.items() for uses in range(1, min(n, MOST_USES) + 1)}


def count_stems(batches: Iterator[pa.RecordBatch], wanted: Collection[tuple[str, int]]) -> pa.RecordBatch:
    """(stem, uses, n): how many texts of ``batches`` use each ``wanted`` stem that often.

    Texts are counted as they come, so no more is held than the wanted stems.
    """
    found = Counter(s for batch in batches for text in batch.column("text") for s in _stems_of(text.as_py()) if s in wanted)
    columns = [pa.array([s for s, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())]
    return pa.record_batch([*columns, pa.array(found.values(), pa.int64())], ["stem", "uses", "n"])


def _family(text: str | None) -> int:
    """A number that a text and its near copies mostly share: its smallest hash of five words."""
    words = (text or "").lower().split()
    runs = range(max(1, len(words) - 4))
    return min(xxhash.xxh32_intdigest(" ".join(words[i:i + 5])) for i in runs)


def learn_grammar(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, least_share: float = 0.01, least_weight: float = 3.4
) -> ToxicGrammar:
    """Learn insulting stems from ``labels`` (doc_id, label) and the texts of ``docs``.

    At most ``sample`` labelled documents are read, those with the least hashes of their ids.
    A stem is kept if ``least_share`` of the toxic ones use it often enough (three at least, near
    copies counted once), its log likelihood ratio reaches ``least_weight``, and it explains
    documents that stronger stems do not (see ``choose_stems``). Of rows that repeat a doc_id's
    label the greatest label counts; repeated documents count as often as they occur. Without
    labels, or in an empty table, no stem is learned, and threats alone remain.
    """
    known = labels.filter("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # Never more than ``sample`` rows of two numbers.
    read = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()

    def toxic_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (t.as_py() for batch in batches for t in batch.column("text")):
            stems, uses = zip(*(sorted(_stems_of(text)) or [("", 1)]))
            family = pa.array([_family(text)] * len(stems), pa.int64())
            yield pa.record_batch([pa.array(stems), pa.array(uses, pa.int32()), family], ["stem", "uses", "family"])

    toxic = read.filter("label = 1").select("text").mapInArrow(toxic_stems, "stem string, uses int, family long").distinct()
    counts = {r["label"]: r["count"] for r in read.groupBy("label").count().collect()}
    clean_n, families = counts.get(0, 0), toxic.select("family").distinct().count()
    log_odds = float(np.log((counts.get(1, 0) + 0.5) / (clean_n + 0.5)))
    frequent = toxic.filter("stem != ''").groupBy("stem", "uses").agg(F.count(F.lit(1)).alias("n"))
    # At most as many stems as fit in the toxic sample ``least_share`` times.
    seen = {(r["stem"], r["uses"]): r["n"] for r in frequent.filter(F.col("n") >= max(3, least_share * families)).collect()}

    def clean_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield count_stems(batches, seen)

    clean = read.filter("label = 0").select("text").mapInArrow(clean_stems, "stem string, uses int, n long")
    in_clean = {(r["stem"], r["uses"]): r["n"] for r in clean.groupBy("stem", "uses").agg(F.sum("n").alias("n")).collect()}
    weights = {
        stem: float(np.log((n + 0.5) / (families + 1) * (clean_n + 1) / (in_clean.get(stem, 0) + 0.5)))
        for stem, n in seen.items()
    }
    weights = {stem: weight for stem, weight in weights.items() if weight >= least_weight}
    telling = toxic.filter(F.col("stem").isin(sorted({stem for stem, _ in weights}))).toPandas()
    read.unpersist()
    chosen = choose_stems(telling, weights, families, least_share)
    return ToxicGrammar(log_odds, {s: weights[s, n] for s, n in chosen}, {s: int(n) for s, n in chosen if n > 1})


def choose_stems(
    telling: pd.DataFrame, weights: dict[tuple[str, int], float], families: int, least_share: float
) -> list[tuple[str, int]]:
    """(stem, uses) that together explain the toxic documents, strongest first.

    ``telling`` has the (stem, uses, family) rows of the stems in ``weights``. A stem stays if
    enough documents have no stronger one, more have a single one, or a sixth of all have it;
    words that only happen to share a document with insults are thereby left out.
    """
    documents = {key: set(rows) for key, rows in telling.groupby(["stem", "uses"])["family"] if key in weights}
    chosen, explained = [], Counter()

    def explained_by_fewer(key: tuple[str, int], stems: int) -> int:
        return sum(explained[d] < stems for d in documents[key])

    while documents:
        best = max(documents, key=lambda k: (explained_by_fewer(k, 2) * weights[k], len(documents[k]) * weights[k], len(k[0]), k))
        if (
            explained_by_fewer(best, 1) >= max(3, least_share * families)
            or explained_by_fewer(best, 2) >= max(8, least_share * families)
            or len(documents[best]) >= max(3, families / 6)
        ):
            chosen.append(best)
            explained.update(documents[best])
        documents = {k: rows for k, rows in documents.items() if not (k[0].startswith(best[0]) or best[0].startswith(k[0]))}
    return chosen


def toxicity_of(grammar: ToxicGrammar):
    """A column function: the (score, clauses) of each text by ``grammar``."""

    @F.arrow_udf("score double, clauses long")
    def score(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(found) for found in grammar.scores(texts)], ["score", "clauses"])

    return score


def score_toxicity(docs: DataFrame, grammar: ToxicGrammar, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): (doc_id, score, predicted, clauses).

    ``score`` is the probability of toxicity, ``predicted`` whether it reaches ``threshold``
    and ``clauses`` how many clauses matched. A NULL or empty text matches nothing. Repeated rows
    are each scored, other columns are ignored, and an empty table gives no rows.
    """
    scored = docs.select("doc_id", toxicity_of(grammar)("text").alias("found"))
    return scored.select(
        "doc_id", "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.clauses"
    )


def without_toxic(docs: DataFrame, grammar: ToxicGrammar, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(toxicity_of(grammar)("text")["score"] < threshold)
