"""CSV sources of the catalogue: the positional exports of analysis and metadata, and
named-column CSV such as the classifier's feature export.

The positional files have no reliable header: a header line may appear anywhere
(at the top of every part file, say) and is recognised by the song-id field
holding the literal ``song_id``. Fields are quoted in the standard way, so quoted
commas stay inside a field. Folders are read recursively. Values are typed with
try-casts, so a malformed number becomes NULL instead of failing the job; the
cleaning operators then apply the table rules (NaN and infinities to NULL, etc.).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schemas import ANALYSIS_COLUMNS, METADATA_RAW_COLUMNS

# Field positions of the analysis export (unlisted positions are not used).
ANALYSIS_POSITIONS = {
    1: "song_id",
    2: "hotness",
    4: "danceability",
    5: "duration",
    6: "end_of_fade_in",
    7: "energy",
    8: "key",
    10: "loudness",
    11: "mode",
    13: "start_of_fade_out",
    14: "tempo",
    15: "time_signature",
    18: "segments_start",
    20: "segments_pitches",
    21: "segments_timbre",
    22: "segments_loudness_max",
    23: "segments_loudness_max_time",
    24: "segments_loudness_start",
}
ANALYSIS_FIELDS = 25

# Field positions of the metadata export.
METADATA_POSITIONS = {
    1: "artist_familiarity",
    2: "artist_hotttnesss",
    3: "artist_id",
    4: "artist_latitude",
    5: "artist_longitude",
    6: "artist_location",
    7: "artist_name",
    8: "song_id",
    9: "title",
    10: "similar_artists",
    11: "artist_terms",
}
METADATA_FIELDS = 12


def _positional(spark: SparkSession, path: str, fields: int) -> DataFrame:
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(fields)])
    return (
        spark.read.schema(schema)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def _typed(text, dtype: T.DataType):
    if isinstance(dtype, T.IntegerType):
        # Integers may be written as "4.0"; cast through double.
        value = text.try_cast("double")
        return F.when(value == F.floor(value), value.try_cast("int"))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype.simpleString())


def _layout(raw: DataFrame, positions: dict[int, str], columns: list[tuple[str, T.DataType]]) -> DataFrame:
    by_name = {name: pos for pos, name in positions.items()}
    cols = []
    for name, dtype in columns:
        if name in by_name:
            cols.append(_typed(F.col(f"_{by_name[name]}"), dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(cols)


def read_analysis_csv(spark: SparkSession, path: str) -> DataFrame:
    """Positional analysis CSV (files or folders, recursively) in the analysis table layout.

    Header lines are dropped wherever they occur; columns the export lacks
    (confidences, timestamps) are NULL.
    """
    raw = _positional(spark, path, ANALYSIS_FIELDS)
    rows = raw.filter(F.coalesce(F.col("_1") != "song_id", F.lit(True)))
    return _layout(rows, ANALYSIS_POSITIONS, ANALYSIS_COLUMNS)


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """Positional metadata CSV in the raw metadata layout (header lines dropped, loaded_at NULL)."""
    raw = _positional(spark, path, METADATA_FIELDS)
    rows = raw.filter(F.coalesce(F.col("_8") != "song_id", F.lit(True)))
    return _layout(rows, METADATA_POSITIONS, METADATA_RAW_COLUMNS)


def read_named_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``*.csv`` files with a header, the named columns as strings, whatever their order."""
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("pathGlobFilter", "*.csv")
        .option("inferSchema", "false")
        .csv(path)
    )
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def write_analysis_csv(df: DataFrame, path: str) -> None:
    """Write analysis rows in the positional layout (used to exchange data with CSV consumers)."""
    _write_positional(df, path, ANALYSIS_POSITIONS, ANALYSIS_FIELDS)


def write_metadata_csv(df: DataFrame, path: str) -> None:
    """Write raw metadata rows in the positional layout."""
    _write_positional(df, path, METADATA_POSITIONS, METADATA_FIELDS)


def _write_positional(df: DataFrame, path: str, positions: dict[int, str], fields: int) -> None:
    """One CSV line for each row, below a header line that names the used positions."""
    cols = [
        F.col(positions[i]).cast("string").alias(f"_{i}") if i in positions else F.lit(None).cast("string").alias(f"_{i}")
        for i in range(fields)
    ]
    (
        df.select(cols)
        .toDF(*[positions.get(i, f"unused_{i}") for i in range(fields)])
        .write.option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )
