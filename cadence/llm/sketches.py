"""Document fingerprints that keep every hash of five words below a fixed threshold.

The threshold is the same for all texts, so a sketch grows with its text, sketches can be merged
(see ``merged``), and the share of a short text found in a long one can be read off their sketches.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.sources.storage import run_dir, write_and_reload

#: Neighbouring ids that are put in order together.
BLOCK = 2048


def _limit(one_in: int) -> int:
    """The first signed 32-bit hash that is not in the lowest 1 / ``one_in`` of their range."""
    return -(1 << 31) + (1 << 32) // one_in


def sketch(text: Column, words: int = 5, one_in: int = 4) -> Column:
    """The sorted distinct 32-bit hashes of ``text``'s runs of ``words`` words below 1 / ``one_in``
    of their range.

    A shorter text is one run. If no hash lies below the threshold the least one is kept
    alone, so that every text has a sketch. NULL counts as empty.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    limit = _limit(one_in)

    def hashes(p: Column) -> Column:
        runs = F.sequence(F.lit(1), F.greatest(F.size(p) - (words - 1), F.lit(1)))
        return F.transform(runs, lambda i: F.hash(F.slice(p, i, words)))

    def keep(h: Column) -> Column:
        low = F.filter(h, lambda x: x < limit)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(h)))

    # A transform over one element binds a value, so that it is worked out once.
    bound = F.transform(F.array(parts), hashes)
    return F.element_at(F.transform(bound, keep), 1)


def merged(a: Column, b: Column, one_in: int = 4) -> Column:
    """The sketch of all runs of two texts, from their sketches.

    A least hash that was kept for want of lower ones goes as soon as there are some. NULL stands
    for no text.
    """
    none = F.array().cast("array<int>")
    both = F.array_sort(F.array_union(F.coalesce(a, none), F.coalesce(b, none)))
    low = F.filter(both, lambda h: h < _limit(one_in))
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def as_text(hashes: Column) -> Column:
    """A sketch as one string, eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common runs among all runs of two texts."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's runs that the second one has."""
    return F.size(F.array_intersect(a, b)) / F.size(a)


def in_blocks(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) dealt to blocks of neighbouring ids, for ``following``.

    The first row of each block is also sent to the block before, where it follows the last
    row; that of the first block goes to the last one.
    """
    keyed = docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    keyed = keyed.withColumn("__block", F.floor(F.col("__key") / BLOCK))
    blocks = keyed.groupBy("__block").agg(F.min("__key").alias("__key"))
    before = F.coalesce(
        F.lag("__block").over(Window.partitionBy().orderBy("__block")), F.max("__block").over(Window.partitionBy())
    )
    # Once written, its size is known: while it is small, no text is moved to find the first rows.
    firsts = write_and_reload(blocks.select("__key", before.alias("__before")), f"{run_dir(docs.sparkSession, 'blocks')}/firsts")
    repeated = keyed.join(firsts, "__key").withColumn("__block", F.col("__before")).drop("__before")
    rows = keyed.withColumn("__end", F.lit(0)).unionByName(repeated.withColumn("__end", F.lit(1)))
    return rows.repartition("__block")


def following(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next greater doc_id (after the last: the first).

    ``rows`` come from ``in_blocks``; those that share an id follow their texts.
    """
    order = Window.partitionBy("__block").orderBy("__end", "__key", "text")
    rows = rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return rows.filter("__end = 0").drop("__key", "__block", "__end")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text) and the same texts with their last quarter replaced.

    The last quarter of a text's characters gives way to as many from the start of the next
    document. Returns doc_id, n_chars, the edited text's SHA-256, both fingerprints, their
    resemblance (near_edited), that to the next document (near_next), and the share of the
    text's runs that the edited one has (kept_share). NULL texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = following(in_blocks(texts).withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    texts = texts.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    own, other = F.col("sketch"), F.col("edited_sketch")
    return texts.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"),
        as_text(other).alias("edited_fingerprint"),
        resemblance(own, other).alias("near_edited"),
        resemblance(own, F.col("next_sketch")).alias("near_next"),
        containment(own, other).alias("kept_share"),
    )
