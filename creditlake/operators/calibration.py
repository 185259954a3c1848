"""Scores turned into probabilities that agree with outcomes, in the same order."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(counts: DataFrame) -> IsotonicRegressionModel | None:
    """The never falling function of ``score`` closest to the outcomes; None without rows.

    ``counts`` has one row per distinct score with its ``applications`` and ``defaults``. Scores are
    pooled within partitions first; only the pools, at most two entries each, reach the driver.
    """
    rows = counts.select("score", (F.col("defaults") / F.col("applications")).alias("rate"), F.col("applications").cast("double").alias("weight"))
    if rows.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="calibrated").fit(rows)
