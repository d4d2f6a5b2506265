"""Even shards of a corpus by extendible hashing.

A directory of hash prefixes starts with one bucket for everything; only a bucket over the
byte limit is split, on the next bit of the hash, until each one fits. A document's shard
depends on its id alone, and adding documents splits shards but never shuffles the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import run_dir, write_and_reload

#: Bits of the hash looked at in one pass over the documents' sizes.
BITS = 12
#: Two 64-bit hashes: of the id, then of the row's number, which parts rows that share an id.
HASH_BITS = 120


def _prefix(bits: str, depth) -> F.Column:
    return F.substring(F.col(bits), F.lit(1), depth)


def shard_directory(sized: DataFrame, limit: int) -> DataFrame:
    """Rows (shard, shard_bytes) for ``sized`` (bits, n_bytes): the prefixes that hold at most
    ``limit`` bytes while their parents hold more.

    Each pass sums bytes for up to BITS further bits below the buckets that are still too
    large. A bucket is final regardless of size when no bits are left: then it is one row.
    """
    spark, folder = sized.sparkSession, run_dir(sized.sparkSession, "shards")
    found, open_, depth = [], None, 0
    while True:
        deepest = min(depth + BITS, HASH_BITS)
        below = sized if open_ is None else sized.join(open_, _prefix("bits", F.lit(depth)) == F.col("shard"), "left_semi")
        cells = below.groupBy(_prefix("bits", F.lit(deepest)).alias("cell")).agg(F.sum("n_bytes").alias("n"))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth")
        sums = (
            cells.select("cell", "n", levels)
            .groupBy(_prefix("cell", F.col("depth")).alias("shard"), "depth")
            .agg(F.sum("n").alias("shard_bytes"))
        )
        sums = write_and_reload(sums, f"{folder}/depth-{deepest:03d}")
        too_large = F.col("shard_bytes") > limit
        parents = sums.filter(too_large).select(F.col("shard").alias("__parent"))
        fits = sums.filter(~too_large) if deepest < HASH_BITS else sums.filter(~too_large | (F.col("depth") == deepest))
        split = fits.join(parents, F.expr("substring(shard, 1, depth - 1)") == F.col("__parent"), "left_semi")
        top = fits.filter(F.col("depth") == 0)
        found.append(split.filter(F.col("depth") > depth).unionByName(top).select("shard", "shard_bytes"))
        open_ = sums.filter(too_large & (F.col("depth") == deepest)).select("shard")
        if deepest == HASH_BITS or not open_.head(1):
            break
        depth = deepest
    directory = found[0]
    for more in found[1:]:
        directory = directory.unionByName(more)
    return write_and_reload(directory, f"{folder}/directory")


def shard_documents(docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to shards of at most ``limit`` bytes of text.

    Returns (doc_id, n_bytes, shard, shard_bytes); ``shard`` is a prefix of hash bits as text,
    empty if everything fits in one. A NULL text has 0 bytes. Rows with the same doc_id stay
    together unless they exceed the limit themselves; a single document above it has a shard
    of its own. An empty table gives no rows.
    """
    as_bits = lambda h: F.lpad(F.bin(F.shiftrightunsigned(h, 4)), 60, "0")
    sized = docs.select(
        F.col("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    folder = run_dir(docs.sparkSession, "sizes")
    sized = write_and_reload(sized, f"{folder}/sizes").select(
        "doc_id", "n_bytes", F.concat(as_bits(F.xxhash64("doc_id")), as_bits(F.xxhash64("row"))).alias("bits")
    )
    directory = shard_directory(sized, limit)
    depths = [r[0] for r in directory.select(F.length("shard")).distinct().collect()]
    candidates = F.explode(F.array([F.lit(d) for d in sorted(depths)])).alias("__depth") if depths else F.lit(0).alias("__depth")
    return (
        sized.select("doc_id", "n_bytes", "bits", candidates)
        .select("doc_id", "n_bytes", _prefix("bits", F.col("__depth")).alias("shard"))
        .join(directory, "shard")
        .select("doc_id", "n_bytes", "shard", "shard_bytes")
    )
