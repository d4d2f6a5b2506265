"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all that the one before kept, and is
written as Parquet before the next one starts. ``run`` applies them to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.decontamination import find_leaks
from cadence.llm.packing import pack_documents
from cadence.llm.queries import labels_of, read_documents
from cadence.llm.repeats import remove_repeats
from cadence.llm.simhash import one_of_each_group
from cadence.llm.tokens import default_tokenizer
from cadence.llm.toxicity import learn_grammar, without_toxic
from cadence.sources.storage import run_dir, write_and_reload
from cadence.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the toxicity grammar rejects; NULL and empty texts stay."""
    return without_toxic(docs, learn_grammar(docs, labels_of(spark, data_dir, "toxic")), threshold=0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest doc_id; different texts that share an id stay."""
    return one_of_each_group(docs, words=3, bits=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with each repeated string of 400 bytes only where it occurs first; documents of which nothing is left go.

    NULL and empty texts stay as they are. An empty table gives no rows.
    """
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")))
    whole = docs.select("doc_id", "text", F.struct(others.alias("columns"), F.col("text").isNotNull().alias("had_text")).alias("document"))
    cut = remove_repeats(whole, 400, ("document",), keep_first=True)
    cut = cut.filter((F.col("n_bytes") == 0) | (F.octet_length("kept") > 0))
    text = F.when(F.col("document.had_text"), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.length(text)}
    return cut.select(*(changed.get(c, F.col(f"document.columns.`{c}`")).alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold benchmark items, whatever their doc_id; NULL and empty texts stay."""
    # Whether a document leaks depends on its text alone, and its doc_id may be NULL or shared.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_leaks(texts, spark.read.parquet(table_path(data_dir, "benchmark")))
    leaks = leaks.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leaked"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece in sequences of 2,048 tokens; a NULL or empty text is its separator alone."""
    return pack_documents(docs, default_tokenizer(), capacity=2048, separator=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the packed sequences are returned."""
    folder = run_dir(spark, "pipeline")
    docs = read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
