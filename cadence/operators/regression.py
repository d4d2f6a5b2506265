"""How the audio features of a song move its hotness: a linear model without penalty."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.schemas import FEATURE_COLUMNS

RESULT_SCHEMA = "feature string, coefficient double, songs bigint, r_squared double"


def hotness_regression(a: DataFrame) -> DataFrame:
    """Intercept and coefficient of each feature in the least-squares fit of hotness.

    Songs of unknown hotness (NULL or 0) or with a missing feature take no part. ``songs`` and
    ``r_squared`` are those of the whole fit. Without songs the coefficients are NULL; where
    hotness never varies, ``r_squared`` is NULL.
    """
    names = ["intercept", *FEATURE_COLUMNS]
    songs = a.filter(F.col("hotness") != 0).select("hotness", *FEATURE_COLUMNS).na.drop()
    rows = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(songs)
    rows = rows.select("hotness", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count, varies = rows.agg(F.count(F.lit(1)), F.min("hotness") < F.max("hotness")).first()
        if count == 0:
            fitted, r_squared = [None] * len(names), None
        else:
            model = LinearRegression(labelCol="hotness", solver="normal", regParam=0.0, tol=1e-12).fit(rows)
            fitted = [float(model.intercept), *map(float, model.coefficients)]
            r_squared = min(1.0, max(0.0, model.summary.r2)) if varies else None
    finally:
        rows.unpersist()
    result = [(name, value, count, r_squared) for name, value in zip(names, fitted)]
    return a.sparkSession.createDataFrame(result, RESULT_SCHEMA)
