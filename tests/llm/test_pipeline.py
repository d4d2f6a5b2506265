"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

from .conftest import sentence


def test_texts_lose_only_later_repeats(spark):
    rng = random.Random(6)
    shared, own = "é" + sentence(rng, 150), [sentence(rng, 100) for _ in range(3)]
    # The replacement character is put in for this test; it is text like any other.
    texts = [f"{own[0]} {shared}", f"{own[1]}è{shared}", f"{own[2]} \ufffd", None, ""]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {0: texts[0], 1: f"{own[1]}è", 2: texts[2], 3: None, 4: ""}


def test_leaks_go_whatever_their_id(spark):
    rng = random.Random(7)
    item, clean = sentence(rng, 40), sentence(rng, 60)
    folder = tempfile.mkdtemp(prefix="cadence-pipeline-")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, f"{clean} {item}"), (None, clean), (5, item), (5, clean), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_leaks(spark, docs, folder).collect()]
    assert sorted(got, key=str) == sorted([(None, clean), (5, clean), (6, None)], key=str)


def test_all_stages_on_odd_rows(spark):
    rng = random.Random(12)
    item, texts = sentence(rng, 40), [sentence(rng, 80) for _ in range(4)]
    folder = tempfile.mkdtemp(prefix="cadence-pipeline-")
    labels = [(i, 1, i % 2) for i in range(4)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "four words are short")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    columns = "doc_id long, text string, n_chars int, n_bytes int, kept string, starts int, leaked long, row_number int, had_text int"
    rows = [(7, texts[0]), (7, texts[1]), (8, texts[1]), (None, texts[2]), (None, texts[2]), (9, None), (9, ""),
            (10, f"{texts[3]} {item}"), (11, f"{texts[3]} Four words, are SHORT.")]
    table = spark.createDataFrame([(*r, 1, 2, "k", 3, 4, 5, 6) for r in rows], columns)
    kept = corpus_pipeline.drop_near_copies(spark, table, folder)
    got = sorted(((r.doc_id, r.text) for r in kept.collect() if r.text), key=str)
    assert got == sorted([(7, texts[0]), (7, texts[1]), (None, texts[2]), rows[7], rows[8]], key=str)
    assert kept.columns == table.columns and kept.filter("coalesce(text, '') = ''").count() == 1
    cut = corpus_pipeline.cut_repeats(spark, kept, folder)
    assert cut.columns == table.columns and cut.filter("n_bytes = 2 and kept = 'k'").count() == kept.count()
    clean = corpus_pipeline.drop_leaks(spark, cut, folder)
    assert clean.columns == table.columns and not clean.filter("doc_id in (10, 11)").count()
    assert clean.count() == kept.count() - 2
    for docs, some in ((table, True), (table.limit(0), False)):
        docs.write.mode("overwrite").parquet(f"{folder}/{some}/documents.parquet")
        for name in ("labels", "benchmark"):
            spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{folder}/{some}/{name}.parquet")
        assert (corpus_pipeline.run(spark, f"{folder}/{some}").count() > 0) == some
