"""Communities of any link table, by modularity.

Nodes move to the neighbouring community that gains most; communities then become the nodes of
a smaller graph, and so on while modularity grows. All nodes are looked at together, so chance
decides who may move in a round, or neighbours would swap places for ever. In the first two
rounds it splits communities into those to leave and those to join, later it picks half the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import run_dir, write_and_reload


def _move(links: DataFrame, nodes: DataFrame, total: int, turn: int, seed: int) -> DataFrame:
    """One round over ``nodes`` (id, degree, community): some nodes join a better community."""
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    toward = links.join(nodes.select(F.col("id").alias("b"), "community"), "b").select(F.col("a").alias("id"), "community", "weight")
    stay = nodes.select("id", "community", F.lit(0).cast("long").alias("weight"))
    options = toward.unionByName(stay).groupBy("id", "community").agg(F.sum("weight").alias("weight")).join(sizes, "community")
    now = nodes.select("id", "degree", F.col("community").alias("now"))
    stays = F.col("community") == F.col("now")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (others / F.lit(total))

    def chosen(name: str):
        return F.pmod(F.xxhash64(name, F.lit(seed)), F.lit(2)) == 1

    may_move = chosen("community") & ~chosen("now") if turn < 2 else chosen("id")
    best = F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "community"))
    return (
        options.join(now, "id")
        .filter(stays | may_move)
        .groupBy("id")
        .agg(F.first("degree").alias("degree"), best.alias("best"))
        .select("id", "degree", "best.community")
    )


def communities(links: DataFrame, rounds: int = 16, least_gain: float = 1e-3) -> DataFrame:
    """Rows (id, community) for every node with a link to another one.

    ``links`` has two columns of one orderable type; direction, repeats, self-links and NULLs do
    not matter. ``community`` is the least id of the community. The search ends when two graphs
    in a row have not raised modularity by ``least_gain``. Every round, ``rounds`` on the first
    graph and half as many on the others, is written to the shared checkpoint folder, so a lost
    executor costs one round.
    """
    folder = run_dir(links.sparkSession, "communities")
    pairs = links.toDF("a", "b").filter("a != b")
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    graph = write_and_reload(pairs.withColumn("weight", F.lit(1).cast("long")), f"{folder}/links")
    total = graph.count()
    nodes = graph.groupBy("a").agg(F.sum("weight").alias("degree")).select(F.col("a").alias("id"), "degree")
    members = nodes.select("id", F.col("id").alias("community"))
    kept, best, level, idle = members, -1.0, 0, 0
    while total and idle < 2:
        state = nodes.withColumn("community", F.col("id"))
        for turn in range(rounds if level == 0 else rounds // 2):
            moved = _move(graph, state, total, turn, level * rounds + turn)
            state = write_and_reload(moved, f"{folder}/nodes-{level:03d}-{turn}")
        moved = state.select("id", F.col("community").alias("next"))
        members = write_and_reload(
            members.join(moved.withColumnRenamed("id", "community"), "community").select("id", F.col("next").alias("community")),
            f"{folder}/members-{level:03d}",
        )
        for end in ("a", "b"):
            graph = graph.join(moved.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("next", end)
        graph = graph.filter("a != b").groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        graph = write_and_reload(graph, f"{folder}/links-{level:03d}")
        nodes = state.groupBy("community").agg(F.sum("degree").alias("degree")).withColumnRenamed("community", "id")
        between = graph.agg(F.sum("weight")).first()[0] or 0
        expected = nodes.agg(F.sum(F.pow(F.col("degree") / F.lit(total), 2))).first()[0]
        modularity = 1 - between / total - expected
        idle = 0 if modularity > best + least_gain else idle + 1
        if modularity > best:
            kept, best = members, modularity
        level += 1
    least = kept.groupBy("community").agg(F.min("id").alias("least"))
    return kept.join(least, "community").select("id", F.col("least").alias("community"))
