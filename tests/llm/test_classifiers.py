"""Quality and toxicity on held-out labels and on odd tables."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cadence.llm import quality, queries, toxicity

from .conftest import sentence


@pytest.mark.parametrize(("job", "label", "least"), [
    (queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.95),
])
def test_held_out_accuracy(spark, data_root, job, label, least):
    data_dir = f"{data_root}/sf0.1"
    known = {r.doc_id: r[label] for r in spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", label).collect()}
    rows = job(spark, data_dir).collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    judged = [(r.predicted, known[r.doc_id]) for r in rows if r.held_out and known.get(r.doc_id) is not None]
    assert sum(p == k for p, k in judged) / len(judged) >= least
    positive = [p for p, k in judged if k == 1]
    assert sum(positive) / len(positive) >= 0.9


def test_odd_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    some = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(1, None), (None, 1)], "doc_id long, label int")
    for labels in (none, some, some.filter("label = 1")):
        assert quality.score_quality(docs, labels).filter("score between 0 and 1").count() == docs.count()
        grammar = toxicity.learn_grammar(docs, labels)
        assert toxicity.score_toxicity(docs, grammar).filter("score between 0 and 1").count() == docs.count()
    assert quality.score_quality(no_docs, some).count() == 0
    assert toxicity.score_toxicity(no_docs, toxicity.ToxicGrammar(0.0, {})).count() == 0


def test_insults_are_weighed_by_their_clause():
    # Sentences made up for the test.
    grammar = toxicity.ToxicGrammar(-2.0, {"idiot": 4.0})
    texts = ["You are an idiot.", "An idiot.", "She is not an idiot.", "He said I was an idiot.", "I will kill you", "It may kill time", None]
    aimed, plain, denied, quoted, threat, harmless, missing = grammar.scores(pa.array(texts))[0]
    assert aimed > plain > max(denied, quoted) > harmless == missing and threat > plain


def test_insults_count_alike_in_any_order_and_spelling():
    # Sentences made up for the test.
    grammar = toxicity.ToxicGrammar(-2.0, {"idiot": 4.0, "gru": 4.0}, {"gru": 3})
    texts = ["An idiot.", "An idiot, you are.", "You are an idiot.", "She is not an idiot.", "She isn't an idiot.", "She isn\u2019t an idiot.",
             "I will kill you", "I won't kill you", "\"I will kill you\", he said", "Kill yourself",
             "A grulo and a grumi.", "A grulo. A grumi. A grusta."]
    plain, after, before, denied, short, curly, threat, denied_threat, quoted, told, twice, thrice = grammar.scores(pa.array(texts))[0]
    assert after == before > plain > denied == short == curly
    assert threat == told >= 0.7 > max(denied_threat, quoted)
    assert thrice == plain > twice


def test_stems_are_learned_without_their_company(spark):
    rng = random.Random(6)
    insults = ["grimlo", "vorsta"]
    texts = [sentence(rng, 60) + (f" {insults[i % 2]}{sentence(rng, 1)} " + sentence(rng, 30) if i < 80 else "") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(400)], "doc_id long, label int")
    assert sorted(toxicity.learn_grammar(docs, labels).stems) == sorted(insults)


def test_clean_texts_give_one_row_a_stem():
    batches = [pa.record_batch([pa.array(["good goods", "good", None] * 50)], ["text"])] * 4
    counted = toxicity.count_stems(iter(batches), {("good", 1), ("good", 2), ("bad", 1)})
    assert sorted(tuple(r.values()) for r in counted.to_pylist()) == [("good", 1, 400), ("good", 2, 200)]
