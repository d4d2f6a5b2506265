"""Artist names and titles as people read them, and what can be built on them.

Loaders deliver most names as bytes literals (``b'Caf\\xc3\\xa9'``). Here they are decoded to
text, per song, over time, as a word index, and to find one recording under several song ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import blank_to_null, readable_text, unwrap_bytes_literal
from cadence.operators.latest import latest_per_key

#: A word: letters, combining marks and numbers of any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


#: The order of METADATA_ORDER, by the names as they are stored.
STORED_ORDER = ["loaded_at", "artist_id", "stored_artist_name", "stored_title"]


def _named_rows(raw: DataFrame) -> DataFrame:
    """Delivered rows with readable ``artist_name`` and ``title``, and both as the latest-metadata table stores them."""
    return raw.select(
        blank_to_null("song_id").alias("song_id"),
        blank_to_null("artist_id").alias("artist_id"),
        unwrap_bytes_literal("artist_name").alias("stored_artist_name"),
        unwrap_bytes_literal("title").alias("stored_title"),
        "loaded_at",
        readable_text("artist_name").alias("artist_name"),
        readable_text("title").alias("title"),
    )


def readable_song_names(raw: DataFrame) -> DataFrame:
    """Per song the artist id, artist name and title of its latest delivery, decoded."""
    return latest_per_key(_named_rows(raw), "song_id", STORED_ORDER).select("song_id", "artist_id", "artist_name", "title")


def song_metadata_history(raw: DataFrame) -> DataFrame:
    """Every state of each song's artist and title, with the times between which it held.

    Rows of a song with equal ``loaded_at`` are one delivery. A delivery that changes nothing
    opens no version; the last version has no ``valid_to``. The result depends only on the set of
    delivered rows, not on their order or repeats.
    """
    rows = _named_rows(raw).filter(F.col("song_id").isNotNull())
    delivery = F.struct("song_id", "loaded_at")
    deliveries = latest_per_key(rows.withColumn("delivery", delivery), "delivery", STORED_ORDER)
    state = F.struct("artist_id", "artist_name", "title")
    in_time = Window.partitionBy("song_id").orderBy("loaded_at")
    changed = deliveries.select(
        "song_id", "loaded_at", state.alias("state"), F.lag(state).over(in_time).alias("before")
    ).filter(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "song_id",
        (F.row_number().over(in_time) - 1).alias("version"),
        "state.*",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
    )


def song_search_index(names: DataFrame) -> DataFrame:
    """Per word and song, how often the word occurs in the title and in the artist name.

    Words are compared in lower case and keep their accents. ``names`` is already grouped by
    song, so counting needs no further shuffle.
    """

    def words(column: str) -> F.Column:
        found = F.regexp_extract_all(column, F.lit(WORD_PATTERN), F.lit(0))
        return F.coalesce(
            F.transform(found, lambda w: F.struct(F.lower(w).alias("word"), F.lit(column).alias("place"))),
            F.array().cast("array<struct<word:string,place:string>>"),
        )

    def hits(column: str) -> F.Column:
        return F.count_if(F.col("place") == column).cast("int")

    return (
        names.select("song_id", F.inline(F.concat(words("title"), words("artist_name"))))
        .groupBy("word", "song_id")
        .agg(hits("title").alias("title_hits"), hits("artist_name").alias("artist_hits"))
    )


def duplicate_recordings(names: DataFrame, a: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Songs of one artist with one title whose lengths are linked by steps of at most ``tolerance`` seconds.

    Titles are compared in lower case without spaces. Songs are first summed up by cells of
    ``tolerance`` seconds, whose members are all alike, and only the cells of a title are put in
    order: however many songs share a title, it has no more cells than its longest song has room for.
    """
    title_key = F.lower(F.replace("title", F.lit(" "), F.lit("")))
    songs = (
        names.filter(F.col("artist_id").isNotNull() & F.col("title").isNotNull())
        .join(a.filter(F.col("duration") > 0).select("song_id", "duration"), "song_id")
        .withColumn("title_key", title_key)
        .withColumn("cell", F.floor(F.col("duration") / tolerance))
    )
    title = ["artist_id", "title_key"]
    cells = songs.groupBy(*title, "cell").agg(
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
        F.min("song_id").alias("first_id"),
        F.count(F.lit(1)).alias("songs"),
    )
    by_length = Window.partitionBy(*title).orderBy("cell")
    apart = F.coalesce(F.col("shortest") - F.lag("longest").over(by_length) > tolerance, F.lit(False))
    recording = Window.partitionBy(*title, "recording")
    linked = (
        cells.withColumn("apart", apart.cast("int"))
        .withColumn("recording", F.sum("apart").over(by_length))
        .select(
            *title,
            "cell",
            F.min("first_id").over(recording).alias("recording_id"),
            F.sum("songs").over(recording).alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return songs.join(linked, [*title, "cell"]).select(
        "song_id", "recording_id", "copies", "artist_id", "title", "duration"
    )


def names_at(rows: DataFrame, history: DataFrame, at: str) -> DataFrame:
    """Add to ``rows`` the version, artist_id, artist_name and title that their song had at the time ``at``.

    They are NULL where the song had no version yet. Versions and rows are put in order within
    each song and day, and what a song was called before a day is carried over by days, so a
    song with very many rows is spread over as many tasks as it has days.
    """
    columns = ["version", "artist_id", "artist_name", "title"]
    state, day = F.struct("version", "artist_id", "artist_name", "title"), F.to_date("__at").alias("__day")
    versions = history.select("song_id", F.col("valid_from").alias("__at"), state.alias("__state"))
    latest = F.max_by("__state", F.when(F.col("__state").isNotNull(), F.col("__at"))).alias("__latest")
    events = rows.withColumn("__at", F.col(at)).unionByName(versions, allowMissingColumns=True).withColumn("__day", day)
    days = events.groupBy("song_id", "__day").agg(latest)
    before = Window.partitionBy("song_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("song_id", "__day", F.last("__latest", ignorenulls=True).over(before).alias("__before"))
    # A version that begins at the time of a row counts for it.
    in_day = Window.partitionBy("song_id", "__day").orderBy("__at", F.col("__state").isNull())
    so_far = F.last("__state", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    named = events.withColumn("__so_far", so_far).filter(F.col("__state").isNull()).join(carried, ["song_id", "__day"])
    held = F.coalesce("__so_far", "__before")
    return named.select(*rows.columns, *(held[c].alias(c) for c in columns))


def _without_letters(name: str, most: F.Column) -> F.Column:
    """Hashes of the text column ``name`` and of all that is left of it without up to ``most`` (0 to 2) letters."""

    def cut(text: F.Column, i: F.Column) -> F.Column:
        return F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))

    text, size = F.col(name), F.length(name)
    one = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(cut(text, i)))
    # The second letter cut is one behind the first.
    two = F.flatten(F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda i: F.transform(F.sequence(i, size - 1), lambda j: F.xxhash64(cut(cut(text, i), j))),
    ))
    return F.array_distinct(F.concat(
        F.array(F.xxhash64(text)), F.when(most > 0, one).otherwise(F.array().cast("array<long>")),
        F.when(most > 1, two).otherwise(F.array().cast("array<long>")),
    ))


def misspelt_artist_names(names: DataFrame) -> DataFrame:
    """Pairs of artist ids with names at most two edits, and a fifth of the shorter name, apart.

    Names are compared in lower case without spaces. Two names that close have something in
    common once up to two letters are left out of each, so only names that share such a rest are
    compared. Each distinct name is compared once, however many artists and songs have it.
    """
    spelt = F.lower(F.replace("artist_name", F.lit(" "), F.lit("")))
    artists = names.filter(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    artists = artists.groupBy("artist_id", spelt.alias("spelt")).agg(F.min("artist_name").alias("name"))

    def allowed(length: F.Column) -> F.Column:
        return F.least(F.lit(2), F.floor(length / 5)).cast("int")

    rests = artists.select("spelt").distinct().select(
        "spelt", F.explode(_without_letters("spelt", allowed(F.length("spelt")))).alias("rest")
    )
    a, b = rests.withColumnRenamed("spelt", "spelt_a"), rests.withColumnRenamed("spelt", "spelt_b")
    near = a.join(b, "rest").filter(F.col("spelt_a") < F.col("spelt_b")).select("spelt_a", "spelt_b").distinct()
    edits = F.levenshtein("spelt_a", "spelt_b", 2)
    shorter = F.least(F.length("spelt_a"), F.length("spelt_b"))
    near = near.withColumn("edits", edits).filter((F.col("edits") >= 0) & (F.col("edits") <= allowed(shorter)))
    first = artists.select(F.col("artist_id").alias("id_1"), F.col("spelt").alias("spelt_a"), F.col("name").alias("name_1"))
    second = artists.select(F.col("artist_id").alias("id_2"), F.col("spelt").alias("spelt_b"), F.col("name").alias("name_2"))
    same = first.join(second, F.col("spelt_a") == F.col("spelt_b")).filter("id_1 < id_2").withColumn("edits", F.lit(0))
    other = near.join(first, "spelt_a").join(second, "spelt_b").filter("id_1 != id_2")
    columns = ["id_1", "id_2", "edits", "name_1", "name_2"]
    pairs = same.select(columns).unionByName(other.select(columns))
    swapped = F.col("id_1") > F.col("id_2")

    def side(column: str, one: str, two: str) -> F.Column:
        return F.when(swapped, F.col(f"{column}_{two}")).otherwise(F.col(f"{column}_{one}"))

    best = pairs.select(
        side("id", "1", "2").alias("artist_a"), side("id", "2", "1").alias("artist_b"),
        F.struct("edits", side("name", "1", "2").alias("name_a"), side("name", "2", "1").alias("name_b")).alias("found"),
    )
    return best.groupBy("artist_a", "artist_b").agg(F.min("found").alias("found")).select("artist_a", "artist_b", "found.*")
