"""Segment time series: parsing, validation and the 'average song' (catalogue task 7).

Each analysed song carries six space-separated lists: four per-segment vectors
(start, loudness_max, loudness_max_time, loudness_start) and two n x 12 matrices
(pitches, timbre) flattened row-major. Parsing stays in JVM array expressions.

The average song maps every valid song's n segments onto L common slots and
pools all values per slot. The work is an ``explode`` of segment positions
followed by one aggregate keyed by slot: partial aggregation leaves at most L
rows per input partition before the shuffle, so the shuffle is tiny however many
songs there are. L itself is a first, scalar pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import materialise


VECTOR_LISTS = {
    "segments_start": "start",
    "segments_loudness_max": "loudness_max",
    "segments_loudness_max_time": "loudness_max_time",
    "segments_loudness_start": "loudness_start",
}
MATRIX_LISTS = {"segments_pitches": "pitch", "segments_timbre": "timbre"}
LIST_COLUMNS = [
    "segments_start",
    "segments_pitches",
    "segments_timbre",
    "segments_loudness_max",
    "segments_loudness_max_time",
    "segments_loudness_start",
]
CHANNELS = (
    list(VECTOR_LISTS.values())
    + [f"pitch_{c}" for c in range(12)]
    + [f"timbre_{c}" for c in range(12)]
)
_INF = float("inf")


def _tokens(c: str) -> Column:
    return F.array_remove(F.split(F.col(c), " "), "")


# One decimal token (sign, digits, optional fraction, optional exponent), possessive so a
# failing match never backtracks, and a whole list of such tokens separated by spaces.
_TOKEN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
LIST_PATTERN = rf"^ *+(?:{_TOKEN}(?: ++{_TOKEN})*+)? *+\z"
# The same without exponents and with at most 300 digits before the point: surely finite numbers.
_PLAIN_TOKEN = r"[+-]?+(?:[0-9]{1,300}+(?:\.[0-9]*+)?+|\.[0-9]++)"
PLAIN_PATTERN = rf"^ *+(?:{_PLAIN_TOKEN}(?: ++{_PLAIN_TOKEN})*+)? *+\z"
_INF_LIT = float("inf")


def _values(c: str) -> Column:
    return _tokens(c).try_cast("array<double>")


def _usable(c: str) -> Column:
    """The list is present, every token is a decimal number, and every value is finite.

    One regular-expression match over the whole text settles lists of plain decimals. Only
    the others have their values parsed, for the array minimum and maximum (the pattern
    already excludes NaN).
    """
    values = _values(c)
    finite = F.coalesce(F.array_max(values) < F.lit(_INF_LIT), F.lit(True)) & F.coalesce(
        F.array_min(values) > F.lit(-_INF_LIT), F.lit(True)
    )
    return F.when(F.col(c).rlike(PLAIN_PATTERN), True).otherwise(
        F.coalesce(F.col(c).rlike(LIST_PATTERN) & finite, F.lit(False))
    )


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and apply ``body`` to it.

    A lambda that mentions a computed array re-evaluates that array for every
    element it visits; wrapping the array in a one-element array and mapping over
    it makes the lambda receive the already computed value.
    """
    return F.transform(F.array(value), body)[0]


def _rows_of_12(values: Column) -> Column:
    """Consecutive groups of 12 values; a trailing incomplete group is dropped."""

    def reshape(flat: Column) -> Column:
        rows = F.floor(F.size(flat) / 12).cast("int")
        return F.when(
            rows > 0,
            F.transform(F.sequence(F.lit(0), rows - 1), lambda i: F.slice(flat, i * 12 + 1, 12)),
        ).otherwise(F.array().cast("array<array<double>>"))

    return F.when(values.isNotNull(), _bind(values, reshape))


def parse_segments(a: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per song of A: the six lists as numeric vectors / 12-wide matrices and a validity flag.

    A list is usable when it is non-NULL and every non-empty token is a finite
    decimal number; unusable lists are NULL. n is the start vector's length.
    valid = all six usable, all vectors of length n, both matrices with n rows, n > 0.
    Columns named in ``keep`` are carried through unchanged.
    """
    parsed = a.select(
        "song_id",
        *keep,
        *[F.when(_usable(c), _values(c)).alias(c) for c in LIST_COLUMNS],
    )
    shaped = parsed.select(
        "song_id",
        *keep,
        *[F.col(c) for c in VECTOR_LISTS],
        *[_rows_of_12(F.col(c)).alias(c) for c in MATRIX_LISTS],
    )
    n = F.size("segments_start")
    same_length = F.lit(True)
    for c in LIST_COLUMNS:
        same_length = same_length & (F.size(c) == n)
    valid = F.coalesce(same_length & (n > 0), F.lit(False))
    return shaped.select(
        "song_id",
        valid.alias("valid"),
        F.when(F.col("segments_start").isNotNull(), n).cast("int").alias("n"),
        *LIST_COLUMNS,
        *keep,
    )


def valid_segments(parsed: DataFrame) -> DataFrame:
    """The songs of ``parse_segments`` whose segment data is valid."""
    return parsed.filter("valid")


def invalid_segment_songs(a: DataFrame) -> DataFrame:
    """Songs whose segments cannot be used, with the first reason that applies.

    'missing' (a raw list is NULL), 'bad_number' (a token is not a finite number),
    'empty' (the start list has no tokens), else 'length_mismatch'.
    """
    missing = F.lit(False)
    bad = F.lit(False)
    mismatch = F.lit(False)
    n = F.size(_tokens("segments_start"))
    for c in LIST_COLUMNS:
        missing = missing | F.col(c).isNull()
        bad = bad | ~_usable(c)
        tokens = F.size(_tokens(c))
        mismatch = mismatch | ((F.floor(tokens / 12) if c in MATRIX_LISTS else tokens) != n)
    reason = F.when(missing, "missing").when(bad, "bad_number").when(n == 0, "empty").when(mismatch, "length_mismatch")
    return a.select("song_id", reason.alias("reason")).filter("reason is not null")


def mean_segment_count(valid: DataFrame) -> DataFrame:
    """songs, total segments and the target length L = segments div songs (NULL with no song)."""
    return valid.agg(
        F.count(F.lit(1)).alias("songs"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("segments"),
    ).select(
        "songs",
        "segments",
        F.when(F.col("songs") > 0, F.floor(F.col("segments") / F.col("songs")))
        .cast("int")
        .alias("length"),
    )


def target_length(valid: DataFrame) -> int | None:
    """L as a Python int (one scalar aggregate)."""
    return mean_segment_count(valid).first()["length"]


def _segment_values(pos: Column) -> list[Column]:
    """The 28 channel values of the segment at 0-based ``pos``."""
    values = [F.col(c)[pos].alias(name) for c, name in VECTOR_LISTS.items()]
    for c, name in MATRIX_LISTS.items():
        values += [F.col(c)[pos][i].alias(f"{name}_{i}") for i in range(12)]
    return values


def slot_memberships(valid: DataFrame, length: int, windows: str = "tiled") -> DataFrame:
    """(song_id, slot, 28 channel values), one row per segment membership of a slot.

    ``tiled``: segment j of n goes to slot (j * L) div n, exactly once.
    ``overlap``: slot i takes w = n div L segments from (i * n) div L, plus one more
    when (i * (n mod L)) mod L < n mod L, never past the last segment; a segment can
    then belong to several slots or to none.
    """
    n = F.col("n")
    if windows == "tiled":
        exploded = valid.select(
            "song_id", "n", *LIST_COLUMNS, F.explode(F.sequence(F.lit(0), n - 1)).alias("pos")
        ).withColumn("slot", F.floor(F.col("pos") * F.lit(length) / n).cast("int"))
    elif windows == "overlap":
        per_slot = valid.select(
            "song_id", "n", *LIST_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("slot")
        )
        r = F.pmod(n, F.lit(length))
        begin = F.floor(F.col("slot") * n / F.lit(length)).cast("int")
        count = F.floor(n / F.lit(length)).cast("int") + F.when(
            F.pmod(F.col("slot") * r, F.lit(length)) < r, 1
        ).otherwise(0)
        end = F.least(begin + count - 1, n - 1)
        exploded = (
            per_slot.withColumn("__begin", begin)
            .withColumn("__end", end)
            .filter(F.col("__end") >= F.col("__begin"))
            .withColumn("pos", F.explode(F.sequence(F.col("__begin"), F.col("__end"))))
        )
    else:
        raise ValueError("windows must be 'tiled' or 'overlap'")
    return exploded.select("song_id", F.col("slot").cast("int").alias("slot"), *_segment_values(F.col("pos")))


def average_song(valid: DataFrame, length: int | None = None, windows: str = "tiled") -> DataFrame:
    """Task 7: per slot 0..L-1, segment count and the pooled mean of each of 28 channels.

    Means are over segments (not songs), zeros included; an empty slot has count 0
    and NULL channels.
    """
    spark = valid.sparkSession
    if length is None:
        # Two passes over the parsed songs (the length, then the pooling): parse once and
        # keep the result in the shared checkpoint folder rather than parsing twice.
        valid = materialise(valid)
        length = target_length(valid)
    schema = "slot int, segments bigint, " + ", ".join(f"{c} double" for c in CHANNELS)
    if length is None or length <= 0:
        return spark.createDataFrame([], schema)
    pooled = (
        slot_memberships(valid, length, windows)
        .groupBy("slot")
        .agg(F.count(F.lit(1)).alias("segments"), *[F.avg(c).alias(c) for c in CHANNELS])
    )
    slots = spark.range(length).select(F.col("id").cast("int").alias("slot"))
    return slots.join(pooled, "slot", "left").select(
        "slot", F.coalesce(F.col("segments"), F.lit(0).cast("bigint")).alias("segments"), *CHANNELS
    )


def resample_segments(valid: DataFrame, length: int | None = None, windows: str = "tiled") -> DataFrame:
    """Per song and occupied slot: weight (segment memberships) and the 28 channel sums, in channel order.

    Summing weight and sums over songs per slot and dividing gives ``average_song``
    with the same ``windows`` rule.
    """
    length = target_length(valid) if length is None else length
    if length is None or length <= 0:
        return valid.sparkSession.createDataFrame(
            [], "song_id string, slot int, weight int, sums array<double>"
        )
    return (
        slot_memberships(valid, length, windows)
        .groupBy("song_id", "slot")
        .agg(F.count(F.lit(1)).cast("int").alias("weight"), *[F.sum(c).alias(c) for c in CHANNELS])
        .select("song_id", "slot", "weight", F.array(*CHANNELS).alias("sums"))
    )


def song_segment_summary(valid: DataFrame) -> DataFrame:
    """Per valid song: n, mean loudness peak, mean pitch and timbre vectors, last start time.

    Pure per-row array arithmetic; no shuffle.
    """
    n = F.col("n")

    def column_means(matrix: str) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(11)),
            lambda c: F.aggregate(F.col(matrix), F.lit(0.0), lambda acc, row: acc + row[c]) / n,
        )

    return valid.select(
        "song_id",
        "n",
        (F.aggregate("segments_loudness_max", F.lit(0.0), lambda acc, x: acc + x) / n).alias(
            "mean_loudness_max"
        ),
        column_means("segments_pitches").alias("mean_pitches"),
        column_means("segments_timbre").alias("mean_timbre"),
        F.element_at("segments_start", -1).alias("last_start"),
    )


def segment_count_distribution(valid: DataFrame) -> DataFrame:
    """Valid songs per segment count n."""
    return valid.groupBy("n").agg(F.count(F.lit(1)).alias("songs"))


def segment_channel_ranges(valid: DataFrame) -> DataFrame:
    """Per channel over every segment of every valid song: finite minimum, maximum and mean.

    Each segment is visited once (the tiled mapping with L = 1); one wide aggregate
    computes all 28 x 3 measures with partial aggregation, and ``stack`` turns the
    single result row into one row per channel.
    """
    values = slot_memberships(valid, 1, "tiled")
    aggs = []
    for c in CHANNELS:
        aggs += [
            F.min(c).alias(f"{c}__min_value"),
            F.max(c).alias(f"{c}__max_value"),
            F.avg(c).alias(f"{c}__mean_value"),
        ]
    wide = values.agg(F.count(F.lit(1)).alias("__segments"), *aggs)
    parts = ", ".join(f"'{c}', `{c}__min_value`, `{c}__max_value`, `{c}__mean_value`" for c in CHANNELS)
    return wide.select(
        F.col("__segments").alias("segments"),
        F.expr(f"stack({len(CHANNELS)}, {parts}) as (channel, min_value, max_value, mean_value)"),
    ).select("channel", "segments", "min_value", "max_value", "mean_value")
