"""Connected components of any link table, by alternating star contractions.

Every step points each node at the least neighbour it knows, once through both
directions of its links and once through the links to smaller nodes. The link table
shrinks to stars around the least node of each component after a number of steps that
grows with the logarithm of the longest path, so long chains need few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import run_dir, write_and_reload


def _point_at_least(links: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """One contraction of links (node, other) that all lead from a node to its neighbours.

    The least neighbours are written out first: both sides of the join then come from
    their own shuffle, which lets adaptive execution split a node that has very many links.
    """
    least = write_and_reload(
        links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), f"{folder}/least"
    )
    moved = (
        links.filter(F.col("other") != F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("node"), F.col("least").alias("other"), F.col("node").alias("via"))
    )
    return moved, least


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component): every linked node with the least node it is connected to.

    ``links`` has two columns of one orderable type; direction, repeats, self-links and
    NULLs do not matter. Nodes without a link to another node are not returned. Each step
    is written to the shared checkpoint folder, so a lost executor costs one step.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    a, b = (F.col(name) for name in ("__a", "__b"))
    pairs = (
        links.toDF("__a", "__b")
        .filter(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    pairs = write_and_reload(pairs, f"{folder}/links")
    before, step = None, 0
    while True:
        at = f"{folder}/step-{step:04d}"
        reverse = pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))
        moved, _ = _point_at_least(pairs.unionByName(reverse), f"{at}/both")
        pairs = write_and_reload(
            moved.filter(F.col("node") > F.col("via")).select("node", "other").distinct(), f"{at}/large"
        )
        moved, least = _point_at_least(pairs, f"{at}/smaller")
        pairs = write_and_reload(
            moved.select("node", "other")
            .unionByName(least.select("node", F.col("least").alias("other")))
            .filter(F.col("node") != F.col("other"))
            .distinct(),
            f"{at}/small",
        )
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            break
        before, step = now, step + 1
    roots = pairs.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()
    return pairs.select(F.col("node").alias("id"), F.col("other").alias("component")).unionByName(roots)
