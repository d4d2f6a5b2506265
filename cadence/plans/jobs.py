"""Jobs that write: ingest, latest-record merges, the song catalogue, the answer table,
the report and the classifier's training export and model.

Each job takes explicit input and output locations. Outputs are written once
(``errorifexists``) or as a new snapshot version; nothing is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import classify, segments
from cadence.operators.cleaning import (
    analysis_quarantine,
    clean_analysis,
    clean_features,
    clean_metadata,
    features_quarantine,
)
from cadence.operators.joins import fade_columns, joined_songs
from cadence.plans.catalog import average_song_answers, catalog_answers, report_lines, write_report
from cadence.schemas import ANALYSIS_SCHEMA, FEATURES_RAW_COLUMNS, METADATA_SCHEMA
from cadence.sources.csv import read_analysis_csv, read_metadata_csv, read_named_csv
from cadence.sources.libsvm import read_libsvm, write_libsvm
from cadence.sources.storage import MergedTable, SnapshotTable, write_and_reload


def ingest_analysis(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean analysis rows and the rows without a song id; return the clean table."""
    spark = raw.sparkSession
    analysis_quarantine(raw).write.mode("errorifexists").parquet(quarantine_path)
    clean_analysis(raw).write.mode("errorifexists").parquet(clean_path)
    return spark.read.schema(ANALYSIS_SCHEMA).parquet(clean_path)


def ingest_metadata(raw: DataFrame, clean_path: str) -> DataFrame:
    """Write the clean metadata rows (one per input row); return the clean table."""
    spark = raw.sparkSession
    clean_metadata(raw).write.mode("errorifexists").parquet(clean_path)
    return spark.read.schema(METADATA_SCHEMA).parquet(clean_path)


def ingest_features(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed, complete, de-duplicated feature rows and the rejected rows."""
    spark = raw.sparkSession
    features_quarantine(raw).write.mode("errorifexists").parquet(quarantine_path)
    typed = clean_features(raw)
    typed.write.mode("errorifexists").parquet(clean_path)
    return spark.read.schema(typed.schema).parquet(clean_path)


def upsert_analysis(table: MergedTable, clean_rows: DataFrame, version: int | None = None) -> int:
    """Merge clean analysis rows into the latest-record table; idempotent."""
    return table.merge(clean_rows, version)


def upsert_metadata(table: MergedTable, clean_rows: DataFrame, version: int | None = None) -> int:
    """Merge clean metadata rows with a song id into the latest-record table; idempotent."""
    return table.merge(clean_rows, version)


def build_song_catalog(m: DataFrame, a_with_segments: DataFrame) -> DataFrame:
    """Every song of M or A: which sides exist, artist and title, key audio values,
    fade time and whether its segment data is valid."""
    meta = m.select(
        "song_id", "artist_id", "artist_name", "title", "artist_terms", F.lit(True).alias("__m")
    )
    audio = segments.parse_segments(
        fade_columns(a_with_segments), keep=("duration", "loudness", "hotness", "tempo", "fade")
    ).select("song_id", "duration", "loudness", "hotness", "tempo", "fade", "valid", F.lit(True).alias("__a"))
    return meta.join(audio, "song_id", "full").select(
        "song_id",
        F.coalesce(F.col("__m"), F.lit(False)).alias("has_metadata"),
        F.coalesce(F.col("__a"), F.lit(False)).alias("has_analysis"),
        "artist_id",
        "artist_name",
        "title",
        "artist_terms",
        "duration",
        "loudness",
        "hotness",
        "tempo",
        "fade",
        F.col("valid").alias("segments_valid"),
    )


def publish_song_catalog(catalog: DataFrame, table: SnapshotTable) -> DataFrame:
    """Publish the catalogue as the next snapshot of ``table`` and return it."""
    version = (table.latest_version() or 0) + 1
    table.write(catalog, version)
    return table.read(version)


@dataclass
class CatalogRun:
    answers: DataFrame
    report: DataFrame


def run_catalog_job(m: DataFrame, a: DataFrame, run_folder: str, with_average_song: bool = False) -> CatalogRun:
    """Reduce once, answer every task, write the answer table and the text report.

    ``with_average_song`` adds task 7, for which ``a`` must hold the segment lists.

    The joined songs are written to ``run_folder`` first, so the eleven answers read one
    narrow table instead of reducing and joining the raw input again.
    """
    answers = catalog_answers(write_and_reload(joined_songs(m, a), f"{run_folder}/songs"))
    if with_average_song:
        average = segments.average_song(segments.valid_segments(segments.parse_segments(a)))
        answers = answers.unionByName(average_song_answers(average))
    answers = write_and_reload(answers, f"{run_folder}/answers")
    lines = report_lines(answers)
    write_report(lines, f"{run_folder}/report")
    return CatalogRun(answers=answers, report=lines)


def answer_from_csv(spark: SparkSession, metadata_path: str, analysis_path: str, run_folder: str) -> CatalogRun:
    """Answer tasks 1-9 from the positional CSV exports in two folders, subfolders included."""
    m = clean_metadata(read_metadata_csv(spark, metadata_path), dedupe=True)
    a = clean_analysis(read_analysis_csv(spark, analysis_path), dedupe=True)
    return run_catalog_job(m, a, run_folder, with_average_song=True)


def training_file_from_csv(spark: SparkSession, songs_path: str, artists_path: str, path: str) -> DataFrame:
    """Write the classifier's LibSVM file from CSV exports with a header; return the rows read back.

    Songs need their id and features, artists artist_id, artist_name and song_id; rows that
    lack one of them are dropped.
    """
    features = clean_features(read_named_csv(spark, songs_path, [name for name, _ in FEATURES_RAW_COLUMNS]))
    artists = read_named_csv(spark, artists_path, ["artist_id", "artist_name", "song_id"]).na.drop()
    return export_training_set(classify.training_set(features, artists), path)


def export_training_set(labelled: DataFrame, path: str) -> DataFrame:
    """Write (label, features) as LibSVM text and the class count beside it; return the rows read back."""
    spark = labelled.sparkSession
    kept = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    write_libsvm(kept, f"{path}/libsvm")
    classify.class_count(kept).write.mode("errorifexists").json(f"{path}/classes")
    kept.unpersist()
    return read_libsvm(spark, f"{path}/libsvm")


@dataclass
class TrainingRun:
    classes: int
    train_rows: int
    test_rows: int
    accuracy: float | None
    model_path: str | None


def train_from_libsvm(
    spark: SparkSession, libsvm_path: str, model_path: str, hidden: list[int] | None = None
) -> TrainingRun:
    """Load the LibSVM set, split it 60/40 by seeded hash, fit the perceptron, save it and score the test part."""
    rows = read_libsvm(spark, libsvm_path)
    classes = classify.class_count(rows).first()["classes"]
    split = classify.train_test_split(rows).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    if classes == 0:
        split.unpersist()
        return TrainingRun(0, 0, 0, None, None)
    model = classify.train_artist_classifier(train, classes, hidden)
    model.write().save(model_path)
    scored = classify.predict_artists(model, test)
    totals = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("prediction") == F.col("label")).cast("bigint")).alias("correct"),
    ).first()
    train_rows = train.count()
    split.unpersist()
    test_rows = totals["rows"]
    accuracy = (totals["correct"] or 0) / test_rows if test_rows else None
    return TrainingRun(classes, train_rows, test_rows, accuracy, model_path)
