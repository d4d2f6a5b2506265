"""Approximate catalogue statistics with stated error bounds.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both are mergeable partial
aggregates, so each partition ships one small sketch to the final reduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_artists(clean_m: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct artist ids, and distinct ids named in similar-artist lists.

    The sketches have 2^``lg_k`` buckets; at 16 the relative standard error is about
    0.4%, so a 2% bound holds at five standard errors (small counts are exact, the
    sketch keeping a plain list of hashes until it fills).
    """
    owners = clean_m.select(F.lit("artists").alias("kind"), F.col("artist_id").alias("id"))
    named = clean_m.select(F.lit("mentioned").alias("kind"), F.explode("similar_artists").alias("id"))
    estimates = (
        owners.unionByName(named)
        .groupBy("kind")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("estimate"))
    )
    return estimates.agg(
        F.coalesce(F.max(F.when(F.col("kind") == "artists", F.col("estimate"))), F.lit(0.0)).alias(
            "artists"
        ),
        F.coalesce(
            F.max(F.when(F.col("kind") == "mentioned", F.col("estimate"))), F.lit(0.0)
        ).alias("mentioned_ids"),
    )


def approx_duration_quantiles(
    a: DataFrame, probabilities: list[float] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Duration quantiles of analysed songs with a positive duration.

    Each returned value is an input value whose rank is within N / ``accuracy`` of
    the exact quantile's rank; no global sort is done.
    """
    qs = probabilities or DEFAULT_QUANTILES
    values = a.filter(F.col("duration") > 0).agg(
        F.percentile_approx("duration", qs, accuracy).alias("__values"),
        F.count(F.lit(1)).alias("__n"),
    )
    grid = F.array(*[F.lit(float(q)) for q in qs])
    return (
        values.filter(F.col("__n") > 0)
        .select(F.posexplode("__values").alias("__i", "duration"))
        .select(grid[F.col("__i")].alias("q"), "duration")
    )


def approx_top_terms(m: DataFrame, support: float = 0.01, slack: float = 0.25) -> DataFrame:
    """Artist-term tokens occurring at least ``support`` x T times (T = all token occurrences).

    Token counts are a partial aggregate (each partition pre-counts its tokens, so
    the shuffle carries at most vocabulary-size rows per partition); the counts are
    therefore exact, which meets any count-error bound, and every term at or above
    ``support * (1 - slack)`` of T is reported, which keeps full recall at ``support``.
    T is one scalar aggregate.
    """
    tokens = m.select(F.explode("artist_terms").alias("term"))
    total = tokens.count()
    counts = tokens.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") >= F.lit(total * support * (1 - slack))).select(
        "term", F.col("occurrences").cast("double").alias("approx_occurrences")
    )
