"""One function per corpus job, each taking (spark, folder of tables) and returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import alignment, decontamination, packing, pieces, quality, records, repeats, sharding, simhash, sketches
from cadence.llm import token_counts, toxicity, whitening
from cadence.llm.tokens import default_tokenizer
from cadence.sources.storage import run_dir
from cadence.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def fold(parts: int) -> F.Column:
    """The part of ``parts`` that a document's id falls in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labels_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The labels called ``name`` as (doc_id, label)."""
    return spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col(name).alias("label"))


def token_counts_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and documents that each context limit keeps."""
    histogram = token_counts.length_histogram(read_documents(spark, data_dir), default_tokenizer())
    return token_counts.context_limits(histogram)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    held_out = fold(5) == 0
    labels = labels_of(spark, data_dir, "quality").filter(~held_out)
    scored = quality.score_quality(read_documents(spark, data_dir), labels, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), default_tokenizer(), capacity=2048, separator=0)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary records of token ids and describe what is read back."""
    folder = run_dir(spark, "token-records")
    index = records.write_records(read_documents(spark, data_dir), folder, default_tokenizer(), end_id=2)
    return records.read_records(index, folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, with at most 4 MiB of text in a shard."""
    return sharding.shard_documents(read_documents(spark, data_dir), limit=4 << 20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    held_out = fold(3) == 1
    docs = read_documents(spark, data_dir)
    grammar = toxicity.learn_grammar(docs, labels_of(spark, data_dir, "toxic").filter(~held_out))
    scored = toxicity.score_toxicity(docs, grammar, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "clauses")


def edited_document_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return sketches.edited_likeness(read_documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at up to three bits."""
    return simhash.near_copies(read_documents(spark, data_dir), words=3, bits=3)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once all repeated strings of 400 bytes are removed."""
    cut = repeats.remove_repeats(read_documents(spark, data_dir), length=400)
    removed = F.expr("aggregate(zip_with(starts, ends, (s, e) -> e - s), 0L, (a, n) -> a + n)")
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), "starts", "ends",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each item they hold."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.find_leaks(read_documents(spark, data_dir), benchmark)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus in pieces and decode it again; ``n_bytes`` is how far the pieces reach into the text."""
    model = pieces.default_piece_model()
    encoded = pieces.encode_pieces(read_documents(spark, data_dir), model)
    encoded = encoded.select("doc_id", "ids", F.element_at("ends", -1).cast("long").alias("n_bytes"))
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "n_bytes",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, fitted on the distinct vectors.

    A deviation too large for a long integer is NULL.
    """
    found = whitening.whiten_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), components=4)
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document meet."""
    aligned = alignment.align_tokens(read_documents(spark, data_dir), default_tokenizer(), pieces.default_piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")
