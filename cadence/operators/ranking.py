"""The shared top-k ranking: order by a score, break ties by id descending, number from 0.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition keeps
its own best k rows and only those k x partitions rows reach the final merge, so
the ranking never sorts or shuffles the whole input. Numbering afterwards runs
over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(score: str, id_col: str, ascending: bool) -> list[Column]:
    first = F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()
    return [first, F.col(id_col).desc()]


def top_k(
    df: DataFrame,
    score: str,
    id_col: str,
    k: int = 10,
    ascending: bool = False,
    rank_col: str = "rank",
    ties: str = "keep",
) -> DataFrame:
    """The first ``min(k, rows)`` rows by ``score`` (ties: ``id_col`` descending), with a 0-based rank.

    ``ties='collapse'`` first keeps one row per distinct score, the one with the greatest id.
    """
    if ties == "collapse":
        df = collapse_ties(df, score, id_col)
    elif ties != "keep":
        raise ValueError("ties must be 'keep' or 'collapse'")
    order = _order(score, id_col, ascending)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def collapse_ties(df: DataFrame, score: str, id_col: str) -> DataFrame:
    """One row per distinct ``score``: the row with the greatest ``id_col``.

    This is how a ranking keyed by score alone behaves; it is a partial/final
    aggregate, so each partition first reduces its own ties.
    """
    rest = [c for c in df.columns if c not in (score, id_col)]
    packed = F.max(F.struct(F.col(id_col), *[F.col(c) for c in rest])).alias("__best")
    reduced = df.groupBy(score).agg(packed)
    return reduced.select(
        [F.col(score) if c == score else F.col(f"__best.{c}").alias(c) for c in df.columns]
    )
