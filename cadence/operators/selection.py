"""Exact rank selection without a global sort: the rows at given positions of an order.

A window ``row_number()`` over a whole column plans as a single partition. Instead:

1. count rows per (group, bucket) where bucket = floor(value) — a partial aggregate;
2. a running sum over that small histogram gives each bucket's first position;
3. in the buckets that overlap the wanted band the same is done for each exact value;
4. only rows with a wanted value are numbered, inside (group, value) alone.

The numbering therefore touches only rows that tie with a wanted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _overlapping(rows: DataFrame, groups: list[str], by: str, bands: DataFrame) -> DataFrame:
    """Values of ``by`` whose rows overlap the band ``[__lo, __hi]`` of their group, with the
    position ``__offset`` of their first row; positions start at the band's ``__offset``."""
    counts = rows.groupBy(*groups, by).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("__offset") + F.coalesce(F.col("__before"), F.lit(0))
    return (
        counts.withColumn("__before", F.sum("__n").over(before))
        .join(bands, groups)
        .withColumn("__offset", first)
        .filter((F.col("__offset") <= F.col("__hi")) & (F.col("__offset") + F.col("__n") - 1 >= F.col("__lo")))
    )


def rows_in_position_band(
    df: DataFrame,
    value: str,
    tiebreak: str,
    bands: DataFrame,
    group_cols: list[str] | None = None,
    position_col: str = "position",
) -> DataFrame:
    """Rows of ``df`` whose 0-based position, ordering by ``value`` ascending then
    ``tiebreak`` descending within ``group_cols``, lies in ``[__lo, __hi]`` of ``bands``.

    ``bands`` holds ``group_cols`` plus integer columns ``__lo`` and ``__hi``.
    """
    groups = list(group_cols or [])
    if not groups:
        df = df.withColumn("__all", F.lit(0))
        bands = bands.withColumn("__all", F.lit(0))
        groups = ["__all"]
    bucketed = df.withColumn("__bucket", F.floor(F.col(value)))
    wanted = _overlapping(bucketed, groups, "__bucket", bands.withColumn("__offset", F.lit(0)))
    inside = bucketed.join(wanted.select(*groups, "__bucket", "__offset", "__lo", "__hi"), groups + ["__bucket"])
    exact = inside.withColumn("__value", F.col(value))
    bands_inside = wanted.select(*groups, "__bucket", "__offset", "__lo", "__hi")
    wanted = _overlapping(exact, groups + ["__bucket"], "__value", bands_inside)
    candidates = exact.drop("__offset", "__lo", "__hi").join(
        wanted.select(*groups, "__bucket", "__value", "__offset", "__lo", "__hi"), groups + ["__bucket", "__value"]
    )
    ties = Window.partitionBy(*groups, "__bucket", "__value").orderBy(F.col(tiebreak).desc())
    positioned = candidates.withColumn(
        position_col, F.col("__offset") + F.row_number().over(ties) - 1
    ).filter(F.col(position_col).between(F.col("__lo"), F.col("__hi")))
    keep = [c for c in df.columns if c != "__all"]
    return positioned.select(*keep, F.col(position_col).cast("bigint").alias(position_col))
