"""Continuously maintained catalogue aggregates.

Per-artist song counts and similarity mentions are kept incrementally: a batch's
records are reduced to the latest per song, compared with the current
latest-record table, and only the difference ("+1 for the new record, -1 for the
record it replaces") is added to the aggregate table. Aggregates are stored keyed
by (artist, name) so that the least name stays exact when a record is withdrawn.
Each batch writes only its own changes, versioned by batch id; a replayed batch is a no-op.

Hourly analysis counts decide lateness against the greatest analysis time seen
among earlier-loaded records; hot-song alerts keep the first qualifying record per
song. The catalogue answer table is recomputed from the two latest-record tables
after each batch (its top-k lists cannot be maintained by differences alone).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions import is_blank, is_finite
from cadence.operators.cleaning import clean_analysis, clean_metadata
from cadence.operators.joins import joined_songs
from cadence.operators.latest import latest_analysis_store, latest_metadata, latest_metadata_store
from cadence.plans.catalog import catalog_answers
from cadence.schemas import ANALYSIS_SCHEMA, METADATA_RAW_SCHEMA
from cadence.sources.storage import MergedTable, SnapshotTable, materialise
from cadence.streaming.sources import analysis_stream, metadata_stream, run_batches

Contributions = Callable[[DataFrame, int], DataFrame]


def artist_song_contributions(rows: DataFrame, sign: int) -> DataFrame:
    """(artist_id, artist_name, songs=±1) for latest-metadata rows with an artist id and name."""
    named = rows.filter(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    return named.select("artist_id", "artist_name", F.lit(sign).cast("bigint").alias("songs"))


def in_degree_contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Mention and presence changes of the rows that take part in the mention count."""
    used = rows.filter(
        F.col("artist_id").isNotNull()
        & F.col("artist_name").isNotNull()
        & F.coalesce(F.size("similar_artists") > 0, F.lit(False))
    )
    mentioned = used.select(
        F.explode("similar_artists").alias("artist_id"),
        F.lit(None).cast("string").alias("artist_name"),
        F.lit(sign).cast("bigint").alias("mentions"),
        F.lit(sign).cast("bigint").alias("presence"),
    )
    owners = used.select(
        "artist_id",
        "artist_name",
        F.lit(0).cast("bigint").alias("mentions"),
        F.lit(sign).cast("bigint").alias("presence"),
    )
    return mentioned.unionByName(owners)


ARTIST_SONGS_SCHEMA = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("songs", T.LongType()),
    ]
)
IN_DEGREE_SCHEMA = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("presence", T.LongType()),
    ]
)


def sum_contributions(rows: DataFrame) -> DataFrame:
    """The measures of ``rows`` summed per artist id and name, without rows that cancel out."""
    measures = [c for c in rows.columns if c not in ("artist_id", "artist_name")]
    sums = rows.groupBy("artist_id", "artist_name").agg(*[F.sum(m).alias(m) for m in measures])
    return sums.filter(" or ".join(f"{m} != 0" for m in measures))


class MaintainedMetadataAggregate:
    """foreachBatch handler keeping the latest metadata per song and an additive aggregate of it."""

    def __init__(self, spark: SparkSession, root: str, contributions: Contributions, schema: T.StructType):
        self.latest = latest_metadata_store(spark, f"{root}/latest_metadata")
        self.aggregate = MergedTable(spark, f"{root}/aggregate", schema, sum_contributions)
        self.contributions = contributions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        previous = self.latest.latest_version()
        if previous is not None and previous >= version:
            return
        incoming = latest_metadata(clean_metadata(batch).filter(F.col("song_id").isNotNull()))
        incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
        if previous is None:
            replaced = incoming.limit(0)
        else:
            replaced = self.latest.read_matching(incoming.select("song_id"), previous)
        winners = latest_metadata(replaced.unionByName(incoming))
        self.aggregate.write(self.contributions(winners, 1).unionByName(self.contributions(replaced, -1)), version)
        self.latest.merge(incoming, version)
        incoming.unpersist()


def artist_song_counts_view(aggregate: DataFrame) -> DataFrame:
    """Per artist: songs and least name, from the (artist, name) song-count table."""
    return (
        aggregate.filter(F.col("songs") > 0)
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"), F.sum("songs").alias("songs"))
    )


def in_degree_view(aggregate: DataFrame) -> DataFrame:
    """Per id: mentions and the least owner name, from the (id, name) mention table."""
    present = F.col("presence") > 0
    return (
        aggregate.groupBy("artist_id")
        .agg(
            F.min(F.when(present, F.col("artist_name"))).alias("artist_name"),
            F.sum("mentions").alias("mentions"),
            F.sum("presence").alias("__presence"),
        )
        .filter(F.col("__presence") > 0)
        .select("artist_id", "artist_name", "mentions")
    )


def start_artist_song_counts(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    sink = MaintainedMetadataAggregate(spark, root, artist_song_contributions, ARTIST_SONGS_SCHEMA)
    query = run_batches(metadata_stream(spark, landing, max_files_per_trigger), sink, checkpoint, available_now)
    return query, sink


def start_artist_in_degree(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    sink = MaintainedMetadataAggregate(spark, root, in_degree_contributions, IN_DEGREE_SCHEMA)
    query = run_batches(metadata_stream(spark, landing, max_files_per_trigger), sink, checkpoint, available_now)
    return query, sink


# Hourly analysis counts with a lateness rule --------------------------------------------------

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _micros(c: str) -> Column:
    """Microseconds since 1970-01-01 of a time-zone-free timestamp (no zone conversion)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(c))


def _floor_to(c: str, unit_us: int) -> Column:
    """The timestamp_ntz ``c`` truncated to a multiple of ``unit_us`` microseconds, as timestamp_ntz.

    Works on microsecond counts, so no session time zone (and no daylight-saving gap)
    can shift the result.
    """
    floored = F.floor(_micros(c) / F.lit(unit_us)) * F.lit(unit_us)
    return F.timestamp_add("MICROSECOND", floored, F.expr(_EPOCH))


def greatest_before(per_time: DataFrame, floor: int | None) -> DataFrame:
    """Adds ``before`` to rows (loaded_us, high), one per load time: the greatest ``high`` of
    strictly smaller load times, ``floor`` included.

    A running maximum over minutes comes first, then one over the load times of each minute,
    so no window grows with the number of records that land together.
    """
    minute = per_time.withColumn("minute", F.floor(F.col("loaded_us") / 60_000_000))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minute.groupBy("minute").agg(F.max("high").alias("top"))
    minutes = minutes.select("minute", F.max("top").over(earlier).alias("earlier"))
    within = Window.partitionBy("minute").orderBy("loaded_us").rowsBetween(Window.unboundedPreceding, -1)
    return minute.withColumn("within", F.max("high").over(within)).join(minutes, "minute").select(
        "loaded_us", "high", F.greatest("within", "earlier", F.lit(floor).cast("bigint")).alias("before")
    )


HOURLY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
#: The last load time seen, and the greatest analysis time at it and before it.
HIGH_MARK_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("loaded_us", "high", "before")])
LATE_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("analyzed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


_HOUR_US = 3_600_000_000


def sum_rows(counts: DataFrame) -> DataFrame:
    """Rows per analysis hour and song."""
    return counts.groupBy("window_start", "song_id").agg(F.sum("rows").alias("rows"))


class HourlyAnalysisCounts:
    """foreachBatch handler: drop late analysis rows, count kept rows per analysis hour.

    A row is late if it was analysed more than ``allowed_hours`` before the greatest analysis
    time of all rows loaded strictly earlier. The high mark keeps that value both at and
    before the last load time, so a load time may be split over batches. The counts are
    written last: a batch without them is done again, and finds its other writes in place.
    """

    def __init__(self, spark: SparkSession, root: str, allowed_hours: float = 2.0):
        self.allowed_us = int(allowed_hours * _HOUR_US)
        self.counts = MergedTable(spark, f"{root}/hour_song_rows", HOURLY_STATE_SCHEMA, sum_rows)
        self.high_mark = SnapshotTable(spark, f"{root}/high_mark", HIGH_MARK_SCHEMA)
        self.late = SnapshotTable(spark, f"{root}/late_rows", LATE_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        previous = self.counts.latest_version()
        if previous is not None and previous >= version:
            return
        rows = batch.filter(~is_blank("song_id")).select(
            "song_id", "analyzed_at", "loaded_at",
            _micros("analyzed_at").alias("analyzed_us"), _micros("loaded_at").alias("loaded_us"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        mark = self.high_mark.read(previous) if previous is not None else None
        last = mark.first() if mark is not None else None
        per_time = rows.groupBy("loaded_us").agg(F.max("analyzed_us").alias("high"))
        if last is not None:
            per_time = per_time.unionByName(mark.select("loaded_us", "high"))
            per_time = per_time.groupBy("loaded_us").agg(F.max("high").alias("high"))
        marked = greatest_before(per_time, last["before"] if last is not None else None)
        late = F.coalesce(F.col("analyzed_us") < F.col("before") - self.allowed_us, F.lit(False))
        judged = rows.join(marked.select("loaded_us", "before"), "loaded_us").withColumn("late", late)
        self.late.write(judged.filter("late"), version)
        self.high_mark.write(marked.orderBy(F.col("loaded_us").desc()).limit(1), version)
        self.counts.write(judged.filter("not late").select(
            _floor_to("analyzed_at", _HOUR_US).alias("window_start"), "song_id", F.lit(1).cast("bigint").alias("rows")
        ), version)
        rows.unpersist()

    def result(self) -> DataFrame:
        return hourly_view(self.counts.read_or_empty())


def hourly_view(state: DataFrame) -> DataFrame:
    """Per analysis hour: kept rows and distinct songs."""
    return state.groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("songs")
    )


def start_hourly_analysis_counts(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    sink = HourlyAnalysisCounts(spark, root)
    query = run_batches(analysis_stream(spark, landing, max_files_per_trigger), sink, checkpoint, available_now)
    return query, sink


# Hot-song alerts --------------------------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("hotness", T.DoubleType()),
        T.StructField("analyzed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def first_hot_records(rows: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per song, the earliest record (by loaded_at, then analyzed_at) with finite hotness above ``threshold``."""
    return first_records(rows.filter(~is_blank("song_id") & is_finite("hotness") & (F.col("hotness") > threshold)))


def first_records(rows: DataFrame) -> DataFrame:
    """Per song, its earliest row by loaded_at, then analyzed_at."""
    packed = F.min(F.struct("loaded_at", "analyzed_at", "hotness")).alias("__first")
    return rows.groupBy("song_id").agg(packed).select(
        "song_id", "__first.hotness", "__first.analyzed_at", "__first.loaded_at"
    )


class HotSongAlerts:
    """foreachBatch handler: emit each song's first hot record once and remember it."""

    def __init__(self, spark: SparkSession, root: str, threshold: float = 0.95):
        self.alerted = MergedTable(spark, f"{root}/alerted", ALERT_SCHEMA, first_records)
        self.emitted = SnapshotTable(spark, f"{root}/alerts", ALERT_SCHEMA)
        self.threshold = threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        previous = self.alerted.latest_version()
        if previous is not None and previous >= version:
            return
        first = first_hot_records(batch, self.threshold).persist(StorageLevel.MEMORY_AND_DISK)
        before = self.alerted.read(previous) if previous is not None else None
        fresh = first if before is None else first.join(before.select("song_id"), "song_id", "left_anti")
        self.emitted.write(fresh, version)
        self.alerted.write(first, version)
        first.unpersist()


def start_hot_song_alerts(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    sink = HotSongAlerts(spark, root)
    query = run_batches(analysis_stream(spark, landing, max_files_per_trigger), sink, checkpoint, available_now)
    return query, sink


# The catalogue answer table -----------------------------------------------------------------------

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("task", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


class CatalogAnswersSink:
    """foreachBatch handler over both record streams: merge each side, then rewrite the answers."""

    def __init__(self, spark: SparkSession, root: str):
        self.metadata = latest_metadata_store(spark, f"{root}/latest_metadata")
        self.analysis = latest_analysis_store(spark, f"{root}/latest_analysis")
        self.answers = SnapshotTable(spark, f"{root}/answers", ANSWER_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        meta_rows = rows.filter(F.col("__source") == "metadata").select(METADATA_RAW_SCHEMA.fieldNames())
        analysis_rows = rows.filter(F.col("__source") == "analysis").select(ANALYSIS_SCHEMA.fieldNames())
        self.metadata.merge(clean_metadata(meta_rows), version)
        self.analysis.merge(clean_analysis(analysis_rows), version)
        songs = materialise(joined_songs(self.metadata.read(), self.analysis.read()))
        self.answers.write(catalog_answers(songs), version)
        rows.unpersist()


def start_catalog_answers(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """One query over both landing streams (tagged and unioned), so each batch sees a consistent pair."""
    meta = metadata_stream(spark, landing, max_files_per_trigger).withColumn("__source", F.lit("metadata"))
    analysis = analysis_stream(spark, landing, max_files_per_trigger).withColumn("__source", F.lit("analysis"))
    both = meta.unionByName(analysis, allowMissingColumns=True)
    sink = CatalogAnswersSink(spark, root)
    return run_batches(both, sink, checkpoint, available_now), sink
