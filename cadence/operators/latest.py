"""Keep the latest record of each song, and add new deliveries to such a table.

The reduction is an aggregate, not a window: ``max`` over a struct whose leading
fields are the ordering timestamps picks the latest row, and Spark runs it as a
partial (map-side) aggregate followed by a final one. Repeated deliveries of one
hot key therefore collapse before the shuffle instead of piling into one task.
Remaining ties are broken by the other columns, so the pick is deterministic. A maximum does not
depend on how its rows are cut into batches, so a maintained table only adds what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.schemas import ANALYSIS_SCHEMA, METADATA_SCHEMA
from cadence.sources.storage import MergedTable

ANALYSIS_ORDER = ["analyzed_at", "loaded_at"]
#: Names decide between rows loaded together, so that jobs which read nothing else keep the same row.
METADATA_ORDER = ["loaded_at", "artist_id", "artist_name", "title"]


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest by ``order`` (then by its other columns)."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("__latest")
    reduced = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("__latest"))
    return reduced.select(
        [F.col(key) if c == key else F.col(f"__latest.{c}").alias(c) for c in df.columns]
    )


def latest_analysis(clean: DataFrame) -> DataFrame:
    """A: per song, the record with the greatest analyzed_at, then loaded_at."""
    return latest_per_key(clean, "song_id", ANALYSIS_ORDER)


def latest_metadata(clean: DataFrame) -> DataFrame:
    """M: per song, the record with the greatest loaded_at."""
    return latest_per_key(clean, "song_id", METADATA_ORDER)


def latest_analysis_store(spark: SparkSession, root: str) -> MergedTable:
    """The maintained table of latest analysis records (A) under ``root``."""
    return MergedTable(spark, root, ANALYSIS_SCHEMA, latest_analysis)


def latest_metadata_store(spark: SparkSession, root: str) -> MergedTable:
    """The maintained table of latest metadata records (M) under ``root``."""
    return MergedTable(spark, root, METADATA_SCHEMA, latest_metadata)
