"""The artist similarity graph built from the similar-artist lists (task 8 and graph views).

Edges come from ``explode`` over each song row's list; nothing is collected per
artist. Iterative algorithms (PageRank, connected components) keep the static
edge table cached and hash-partitioned by source, and the per-node state in a
DataFrame that is checkpointed to the shared folder every few rounds, so plans
stay short and a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.communities import communities
from cadence.operators.components import connected_components
from cadence.operators.ranking import top_k
from cadence.sources.storage import ensure_checkpoint_dir, materialise

def _has_list():
    return F.coalesce(F.size("similar_artists") > 0, F.lit(False))


def artist_in_degree(m: DataFrame) -> DataFrame:
    """Task 8: mentions of each id in similar-artist lists, once per occurrence.

    Only rows with an artist id, a name and a non-empty list take part; each such
    row also seeds its own artist with 0, so artists nobody mentions appear with 0.
    The name is the least spelling among the id's own rows, NULL if only mentioned.
    """
    used = m.filter(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull() & _has_list())
    mentions = used.select(
        F.explode("similar_artists").alias("artist_id"),
        F.lit(None).cast("string").alias("artist_name"),
        F.lit(1).cast("bigint").alias("weight"),
    )
    seeds = used.select("artist_id", "artist_name", F.lit(0).cast("bigint").alias("weight"))
    return (
        mentions.unionByName(seeds)
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"), F.sum("weight").alias("mentions"))
    )


def generic_and_unique_artists(in_degree: DataFrame, named_only: bool = True) -> DataFrame:
    """Task 8's answer: most mentioned ('generic') and least mentioned ('unique') artist.

    Ties go to the greatest artist_id in both directions.
    """
    pool = in_degree.filter(F.col("artist_name").isNotNull()) if named_only else in_degree
    generic = top_k(pool, "mentions", "artist_id", 1).withColumn("kind", F.lit("generic"))
    unique = top_k(pool, "mentions", "artist_id", 1, ascending=True).withColumn(
        "kind", F.lit("unique")
    )
    cols = ["kind", "artist_id", "artist_name", "mentions"]
    return generic.select(cols).unionByName(unique.select(cols))


def similar_artist_edges(m: DataFrame) -> DataFrame:
    """Weighted directed edges artist -> similar id; weight = occurrences over the artist's rows."""
    used = m.filter(F.col("artist_id").isNotNull() & _has_list())
    return (
        used.select("artist_id", F.explode("similar_artists").alias("similar_id"))
        .groupBy("artist_id", "similar_id")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def _links(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs (src, dst) without self-edges."""
    return (
        edges.select(F.col("artist_id").alias("src"), F.col("similar_id").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("artist_id").alias("id"))
        .unionByName(edges.select(F.col("similar_id").alias("id")))
        .distinct()
    )


def mutual_similar_artists(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different artists that list each other, smaller id first."""
    links = _links(edges)
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (
        links.join(back, ["src", "dst"])
        .filter(F.col("src") < F.col("dst"))
        .select(F.col("src").alias("artist_a"), F.col("dst").alias("artist_b"))
    )


def mentioned_only_artists(m: DataFrame) -> DataFrame:
    """Ids named as similar that own no row of M, with mention and mentioning-artist counts."""
    owners = m.filter(F.col("artist_id").isNotNull()).select("artist_id").distinct()
    named = similar_artist_edges(m).groupBy(F.col("similar_id").alias("artist_id")).agg(
        F.sum("weight").alias("mentions"), F.count(F.lit(1)).alias("mentioning_artists")
    )
    return named.join(owners, "artist_id", "left_anti")


def artist_similarity_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    check_every: int = 5,
) -> DataFrame:
    """PageRank over distinct non-self similarity links; dangling mass spread evenly.

    With uniform teleport and uniform redistribution of dangling mass, the PageRank
    vector is the solution x of ``x = (1 - d)/N + d * P^T x`` (P the link matrix
    without dangling rows), normalised to sum 1. That linear iteration needs no
    global value inside a round, so rounds are chained lazily: each is one join of
    the static edge table (which also carries one self row per node, so every node
    keeps a row) with the current values and one aggregate by target. Every
    ``check_every`` rounds the state is checkpointed to the shared folder and the
    largest relative change of the last round is read; iteration stops below
    ``tolerance`` (the remaining error is then about ``tolerance * d / (1 - d)``).
    The only values reaching the driver are that change and the final sum used
    for normalising.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = _links(edges)
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("__out"))
    nodes = _nodes(edges)
    self_rows = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("__w"))
    flow_rows = links.join(out_degree, "src").select("src", "dst", (damping / F.col("__out")).alias("__w"))
    # Hash-partitioned by source once and kept cached (a lost block is rebuilt from the
    # short edge lineage); joined by hash, never broadcast, so each round moves only the
    # per-node values while the edge table stays in place.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    graph = flow_rows.unionByName(self_rows).repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    graph.count()
    values = materialise(nodes.select("id", F.lit(0.0).alias("x")))
    n = values.count()
    if n == 0:
        graph.unpersist()
        return spark.createDataFrame([], "artist_id string, pagerank double")
    base = (1.0 - damping) / n
    values = values.withColumn("x", F.lit(base))
    for round_no in count(1):
        # The node values are the side that is hashed: a row for each node, not for each link.
        values = (
            graph.join(values.select(F.col("id").alias("src"), "x").hint("shuffle_hash"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(
                F.sum(F.col("x") * F.col("__w")).alias("__in"),
                F.max(F.when(F.col("src") == F.col("dst"), F.col("x"))).alias("__old"),
            )
            .select("id", "__old", (F.lit(base) + F.col("__in")).alias("x"))
        )
        if round_no % check_every == 0:
            values = materialise(values)
            change = values.agg(F.max(F.abs(F.col("x") - F.col("__old")) / F.col("x"))).first()[0]
            if change is not None and change < tolerance:
                break
        values = values.select("id", "x")
    graph.unpersist()
    values = materialise(values.select("id", "x"))
    total = values.agg(F.sum("x")).first()[0]
    return values.select(F.col("id").alias("artist_id"), (F.col("x") / F.lit(total)).alias("pagerank"))


def _groups(edges: DataFrame, linked: DataFrame, kind: str) -> DataFrame:
    """Every artist with its ``kind`` of group and the group's size; artists that ``linked`` lacks are alone."""
    labels = _nodes(edges).join(linked, "id", "left").select(
        F.col("id").alias("artist_id"), F.coalesce(kind, "id").alias(f"{kind}_id")
    )
    labels = materialise(labels)
    sizes = labels.groupBy(f"{kind}_id").agg(F.count(F.lit(1)).alias(f"{kind}_size"))
    return labels.join(sizes, f"{kind}_id").select("artist_id", f"{kind}_id", f"{kind}_size")


def similar_artist_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected similarity graph, labelled by their least id.

    Artists without a link to another one are components of their own.
    """
    return _groups(edges, connected_components(_links(edges)), "component")


def artist_communities(edges: DataFrame) -> DataFrame:
    """Scenes: artists linked among themselves far more than to others, labelled by their least id.

    Artists without a link to another one are communities of their own.
    """
    return _groups(edges, communities(_links(edges)), "community")


def artist_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Per source artist: distinct other ids reachable in one hop, and in one or two hops.

    Two-hop targets come from joining the distinct link table with itself on the
    middle node; out-lists are short (one similar-artist list per artist), so the
    path count per middle node is its in-degree times a small out-degree.
    """
    pairs = edges.select(F.col("artist_id").alias("src"), F.col("similar_id").alias("dst")).distinct()
    sources = pairs.select("src").distinct()
    first = pairs.filter(F.col("src") != F.col("dst"))
    second = (
        pairs.join(pairs.select(F.col("src").alias("dst"), F.col("dst").alias("__far")), "dst")
        .select("src", F.col("__far").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
    )
    one = first.groupBy("src").agg(F.count(F.lit(1)).alias("one_hop"))
    two = (
        first.unionByName(second)
        .distinct()
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("two_hop"))
    )
    return (
        sources.join(one, "src", "left")
        .join(two, "src", "left")
        .select(
            F.col("src").alias("artist_id"),
            F.coalesce("one_hop", F.lit(0).cast("bigint")).alias("one_hop"),
            F.coalesce("two_hop", F.lit(0).cast("bigint")).alias("two_hop"),
        )
    )


def recommended_artists(m: DataFrame, k: int = 10) -> DataFrame:
    """Per artist up to ``k`` artists that its similar artists name and it does not name itself.

    Best first: most naming similar artists (``shared``), then greatest id. Only artists with
    songs are recommended. Direct links are summed with the two-hop paths, so leaving out
    artists already named takes no further join.
    """
    links = _links(similar_artist_edges(m))
    owners = m.filter(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("dst")).distinct()
    known = links.join(owners, "dst", "left_semi")
    onward = known.select(F.col("src").alias("via"), F.col("dst").alias("recommended_id"))
    paths = (
        links.select(F.col("src").alias("artist_id"), F.col("dst").alias("via"))
        .join(onward, "via")
        .filter(F.col("artist_id") != F.col("recommended_id"))
        .select("artist_id", "recommended_id", F.lit(1).alias("path"), F.lit(0).alias("direct"))
    )
    direct = known.select(
        F.col("src").alias("artist_id"), F.col("dst").alias("recommended_id"), F.lit(0).alias("path"), F.lit(1).alias("direct")
    )
    candidates = (
        paths.unionByName(direct)
        .groupBy("artist_id", "recommended_id")
        .agg(F.sum("path").alias("shared"), F.max("direct").alias("direct"))
        .filter(F.col("direct") == 0)
    )
    best = Window.partitionBy("artist_id").orderBy(F.desc("shared"), F.desc("recommended_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(best) - 1).filter(F.col("rank") < k)
    return ranked.select("artist_id", "rank", "recommended_id", "shared")
