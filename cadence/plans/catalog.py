"""The catalogue job: answers to tasks 1-6, 8 and 9 as one long table, and its text report.

M and A are reduced and joined once per run, and the joined songs written to the run
folder; every answer is then a small plan over that table, without a join of songs
(top-k answers never sort the whole input), and all answers are unioned into one
``(task, rank, item_id, item_name, value)`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators import artists, hits, similarity, songs
from cadence.operators.segments import CHANNELS

ANSWER_COLUMNS = ["task", "rank", "item_id", "item_name", "value"]
PROFILE_MEASURES = [
    "duration",
    "fade_in",
    "loudness",
    "fade_out",
    "tempo",
    "key",
    "mode",
    "time_signature",
]

# Report headings, in report order.
TASK_HEADINGS = {
    "songs_per_artist": "Task 1. Artists with the most songs",
    "loudness": "Task 2. Artists with the loudest songs on average",
    "hotness": "Task 3. Songs with the highest hotness",
    "fade": "Task 4. Artists with the most time spent fading in and out",
    "longest": "Task 5. Longest songs",
    "shortest": "Task 5. Shortest songs",
    "median": "Task 5. Songs of median length",
    "dance_energy": "Task 6. Most energetic and danceable songs",
    "average_song:start": "Task 7. Segment starts of the average song (seconds)",
    "average_song:pitch": "Task 7. Pitches of the average song, C to B",
    "average_song:timbre": "Task 7. Timbres of the average song",
    "average_song:loudness_max": "Task 7. Loudness maxima of the average song (dB)",
    "average_song:loudness_max_time": "Task 7. Times of the loudness maxima of the average song (seconds)",
    "average_song:loudness_start": "Task 7. Start loudness of the average song (dB)",
    "generic_unique": "Task 8. Most generic and most unique artist",
    "hit_terms": "Task 9. Commonest artist terms of the hottest songs",
    "hit_profile": "Task 9. Profile of a hit song",
}


def _answers(task: str, df: DataFrame, rank: str, item: str, name: str | None, value: str) -> DataFrame:
    return df.select(
        F.lit(task).alias("task"),
        F.col(rank).cast("bigint").alias("rank"),
        F.col(item).cast("string").alias("item_id"),
        (F.col(name) if name else F.lit(None)).cast("string").alias("item_name"),
        F.col(value).cast("double").alias("value"),
    )


def catalog_answers(joined: DataFrame, threshold: float = 0.95) -> DataFrame:
    """All catalogue answers, tagged by task, from ``joined_songs`` of the latest records."""
    m = joined.filter("has_metadata")
    in_degree = similarity.artist_in_degree(m)
    generic = similarity.generic_and_unique_artists(in_degree).withColumn(
        "rank", F.when(F.col("kind") == "generic", 0).otherwise(1)
    )
    profile = hits.hit_song_profile(joined, threshold=threshold)
    terms = m.filter(F.col("hotness") > threshold)
    profile_rows = profile.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("rank"), F.lit(c).alias("item_id"), F.col(c).cast("double").alias("value"))
                    for i, c in enumerate(PROFILE_MEASURES)
                ]
            )
        ).alias("__m")
    ).select("__m.*")
    parts = [
        _answers("songs_per_artist", artists.top_artists_by_song_count(m), "rank", "artist_id", "artist_name", "songs"),
        _answers("loudness", artists.loudest_artists(joined), "rank", "artist_id", "artist_name", "avg_loudness"),
        _answers("hotness", songs.hottest_songs(joined), "rank", "song_id", "title", "hotness"),
        _answers("fade", artists.top_artists_by_fade(joined), "rank", "artist_id", "artist_name", "fade_minutes"),
        _answers("longest", songs.longest_songs(joined), "rank", "song_id", "title", "minutes"),
        _answers("shortest", songs.shortest_songs(joined), "rank", "song_id", "title", "minutes"),
        _answers("median", songs.median_length_songs(joined), "position", "song_id", "title", "minutes"),
        _answers("dance_energy", songs.top_dance_energy_songs(joined), "rank", "song_id", "title", "score"),
        _answers("generic_unique", generic, "rank", "artist_id", "artist_name", "mentions"),
        _answers("hit_terms", hits.top_terms(terms), "rank", "term", None, "occurrences"),
        _answers("hit_profile", profile_rows, "rank", "item_id", None, "value"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def average_song_answers(average: DataFrame) -> DataFrame:
    """The average song as answers: one row for each slot and channel, slots first."""
    channels = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("channel"), F.col(c).alias("value"))
                         for i, c in enumerate(CHANNELS)])
    rows = average.select("slot", F.explode(channels).alias("at")).select(
        (F.col("slot") * len(CHANNELS) + F.col("at.place")).alias("rank"), "at.channel", "at.value"
    )
    return _answers("average_song", rows, "rank", "channel", None, "value")


def _average_song_lines(answers: DataFrame) -> DataFrame:
    """A line for each slot in each section of the average song, its channels in order."""
    kind = F.regexp_replace("item_id", r"_[0-9]+$", "")
    text = F.coalesce(_two(F.col("value")), F.lit("none"))
    return (
        answers.filter("task = 'average_song'")
        .groupBy(F.concat(F.lit("average_song:"), kind).alias("task"), F.floor(F.col("rank") / len(CHANNELS)).alias("slot"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", text.alias("text")))).alias("values"))
        .select("task", (F.col("slot") + 1).alias("line_no"),
                F.concat((F.col("slot") + 1).cast("string"), F.lit(". "), F.array_join("values.text", " ")).alias("line"))
    )


def _two(c: Column) -> Column:
    return F.format_number(c, 2)


def _describe(task: Column) -> Column:
    """One English sentence per answer row."""
    item = F.coalesce(F.col("item_name"), F.lit("(no name)"))
    who = F.concat(item, F.lit(" ("), F.col("item_id"), F.lit(")"))
    value = F.col("value")
    whole = F.format_number(value, 0)
    place = (F.col("rank") + 1).cast("string")
    measure_value = F.when(
        F.col("item_id") == "duration", F.concat(_two(value / 60), F.lit(" minutes"))
    ).when(F.col("item_id").isin("fade_in", "fade_out"), F.concat(_two(value), F.lit(" seconds"))
    ).when(F.col("item_id") == "loudness", F.concat(_two(value), F.lit(" dB"))
    ).when(F.col("item_id") == "tempo", F.concat(_two(value), F.lit(" BPM"))
    ).otherwise(F.format_number(value, 0))
    sentence = (
        F.when(task == "songs_per_artist", F.concat(place, F.lit(". "), who, F.lit(" has "), whole, F.lit(" songs.")))
        .when(task == "loudness", F.concat(place, F.lit(". "), who, F.lit(" averages "), _two(value), F.lit(" dB.")))
        .when(task == "hotness", F.concat(place, F.lit(". "), who, F.lit(" has hotness "), _two(value), F.lit(".")))
        .when(task == "fade", F.concat(place, F.lit(". "), who, F.lit(" fades for "), _two(value), F.lit(" minutes in total.")))
        .when(task.isin("longest", "shortest"), F.concat(place, F.lit(". "), who, F.lit(" lasts "), _two(value), F.lit(" minutes.")))
        .when(task == "median", F.concat(F.lit("Position "), F.col("rank").cast("string"), F.lit(": "), who, F.lit(" lasts "), _two(value), F.lit(" minutes.")))
        .when(task == "dance_energy", F.concat(place, F.lit(". "), who, F.lit(" scores "), _two(value), F.lit(".")))
        .when(task == "generic_unique", F.concat(F.when(F.col("rank") == 0, F.lit("Most generic: ")).otherwise(F.lit("Most unique: ")), who, F.lit(", named as similar "), whole, F.lit(" times.")))
        .when(task == "hit_terms", F.concat(place, F.lit(". '"), F.col("item_id"), F.lit("' occurs "), whole, F.lit(" times.")))
        .when(task == "hit_profile", F.concat(F.col("item_id"), F.lit(": "), F.coalesce(measure_value, F.lit("unknown")), F.lit(".")))
    )
    return F.coalesce(sentence, F.concat(F.col("item_id"), F.lit(": no value.")))


def report_lines(answers: DataFrame) -> DataFrame:
    """The answers as report lines ``(section, line_no, line)``: a heading then one sentence per answer.

    Every section is a bounded top-k list, or has a line for each slot of the average song.
    """
    order = {task: i for i, task in enumerate(TASK_HEADINGS)}
    section = F.create_map(*[x for t, i in order.items() for x in (F.lit(t), F.lit(i))])
    averages = _average_song_lines(answers).select(section[F.col("task")].alias("section"), "line_no", "line")
    body = answers.filter("task != 'average_song'").select(
        section[F.col("task")].alias("section"),
        (F.col("rank") + 1).alias("line_no"),
        _describe(F.col("task")).alias("line"),
    )
    spark = answers.sparkSession
    headings = spark.createDataFrame(
        [(i, 0, heading) for i, heading in enumerate(TASK_HEADINGS.values())],
        "section int, line_no bigint, line string",
    )
    lines = body.unionByName(averages).select("section", F.col("line_no").cast("bigint"), "line")
    return headings.unionByName(lines)


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as one text file, sections in task order."""
    lines.orderBy("section", "line_no").select("line").coalesce(1).write.mode("errorifexists").text(path)
