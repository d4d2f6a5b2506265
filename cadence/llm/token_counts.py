"""Token counts of a corpus for every context limit, from one exact histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tokens import slices, text_encoder
from cadence.sources.storage import run_dir, write_and_reload

#: Neighbouring lengths summed together before the sums over all lengths.
BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (n_tokens, documents): how many documents encode to each length.

    ``docs`` needs a column ``text``; a NULL or empty text has length 0. Repeated rows
    count each time. An empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                lengths, documents = np.unique(encoder.encode(part.column("text"))[1], return_counts=True)
                yield pa.record_batch([pa.array(lengths), pa.array(documents)], ["n_tokens", "documents"])

    counted = docs.select("text").mapInArrow(count, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, for every limit at which an answer changes.

    Per ``n_tokens`` in the histogram, taken as the limit: the documents of that length,
    ``longer_documents`` that it would cut, ``total_tokens`` of the corpus,
    ``kept_tokens`` if every document is cut there, and ``quantile``, the share of documents
    that fit. A limit between two lengths keeps what the lower one keeps plus the
    difference times its ``longer_documents``. Lengths are summed by blocks first, so no
    task holds more than the blocks of the longest document. The histogram is written to the
    run folder first, as it is read twice.
    """
    histogram = write_and_reload(histogram, f"{run_dir(histogram.sparkSession, 'token-counts')}/histogram")
    block = F.floor(F.col("n_tokens") / BLOCK)
    tokens = F.col("n_tokens") * F.col("documents")
    blocks = histogram.groupBy(block.alias("block")).agg(
        F.sum("documents").alias("__documents"), F.sum(tokens).alias("__tokens")
    )
    everything, earlier = Window.partitionBy(), Window.partitionBy().orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "block",
        F.sum("__documents").over(everything).alias("all_documents"),
        F.sum("__tokens").over(everything).alias("total_tokens"),
        F.coalesce(F.sum("__documents").over(earlier), F.lit(0)).alias("before_documents"),
        F.coalesce(F.sum("__tokens").over(earlier), F.lit(0)).alias("before_tokens"),
    )
    inside = Window.partitionBy("block").orderBy("n_tokens")
    fitting = F.col("before_documents") + F.sum("documents").over(inside)
    fitting_tokens = F.col("before_tokens") + F.sum(tokens).over(inside)
    summed = histogram.withColumn("block", block).join(blocks, "block").select(
        "n_tokens", "documents", "all_documents", "total_tokens",
        fitting.alias("fitting"), fitting_tokens.alias("fitting_tokens"),
    )
    longer = F.col("all_documents") - F.col("fitting")
    return summed.select(
        "n_tokens",
        "documents",
        longer.alias("longer_documents"),
        "total_tokens",
        (F.col("fitting_tokens") + F.col("n_tokens") * longer).alias("kept_tokens"),
        (F.col("fitting") / F.col("all_documents")).alias("quantile"),
    )
