"""The default model: binary logistic regression, its scores and its weights.

Fitting finds the maximum-likelihood weights by Newton's method: each pass sums
the gradient and the second derivatives within the tasks, and under ten passes
usually do, so the rows are read from where they are stored instead of being
moved or kept in memory. Several models can share the passes. Very wide vectors
are left to MLlib's ``LogisticRegression`` (L-BFGS), which needs more passes but
no matrix. The fit is unpenalised with an intercept; weights are reported in the
features' own units. A full one-hot block is collinear with the intercept, so
single weights inside a block are not unique: only the fitted probabilities are.

Weight tables (one row per slot) are small and built from the model on the
driver; everything row-sized stays in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions.arrays import entry
from creditlake.operators.encoding import feature_names

INTERCEPT = "(intercept)"
# Slots up to which the matrix of second derivatives is summed.
WIDE = 500
# Directions with less than this share of the largest curvature are collinear ones.
FLAT = 1e-10


def check_binary_labels(df: DataFrame, label: str = "label") -> None:
    """Raise when a non-null label is not 0 or 1 (a binary model cannot use it)."""
    bad = df.where(F.col(label).isNotNull() & ~F.col(label).isin(0, 1)).select(label).limit(3).collect()
    if bad:
        raise ValueError(f"labels must be 0 or 1, found {[r[0] for r in bad]}")


def fit_logistic(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    max_iter: int = 100,
    tol: float = 1e-9,
) -> LogisticRegressionModel:
    """Fit on rows with a known label; refuses labels other than 0 and 1.

    ``train`` is read once per pass, so it should be stored. The fit ends when a
    pass lowers the loss by less than ``tol`` of what it was without features.
    """
    return fit_without(train, [()], features, label, max_iter, tol)[0]


def fit_without(
    train: DataFrame,
    left_out: Sequence[Sequence[int]],
    features: str = "features",
    label: str = "label",
    max_iter: int = 100,
    tol: float = 1e-9,
) -> list[LogisticRegressionModel]:
    """``fit_logistic`` for several models at once, each without the slots it leaves out (weight 0)."""
    rows = train.where(F.col(label).isNotNull())
    check_binary_labels(rows, label)
    first = rows.select(features).first()
    if first is None:
        raise ValueError("no rows with a label to fit")
    width = len(first[0])
    if width > WIDE:
        return [_fit_wide(rows, set(out), width, features, label, max_iter, tol) for out in left_out]
    rows = rows.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))
    fits = [_Fit(width, out, tol) for out in left_out]
    for _ in range(max_iter):
        if not (active := [fit for fit in fits if not fit.done]):
            break
        for fit, sums in zip(active, _derivatives(rows, [fit.trial for fit in active])):
            fit.step(sums)
    return [_model(fit.weights, features) for fit in fits]


def _derivatives(rows: DataFrame, weights: Sequence[np.ndarray]) -> np.ndarray:
    """For each of ``weights`` (intercept first): the loss, its falling gradient, its second derivatives and the defaults."""
    size = len(weights[0])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(weights), 2 + size + size * size))
        for batch in batches:
            if not len(batch):
                continue
            y = batch.column(1).to_numpy()
            x = np.column_stack([np.ones(len(y)), batch.column(0).flatten().to_numpy().reshape(len(y), -1)])
            for total, w in zip(sums, weights):
                margin = x @ w
                p = 0.5 * (1 + np.tanh(margin / 2))
                total[0] += (np.logaddexp(0, margin) - y * margin).sum()
                total[1] += y.sum()
                total[2 : 2 + size] += (y - p) @ x
                total[2 + size :] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
        yield pa.record_batch([pa.array(np.arange(sums.size, dtype=np.int32)), pa.array(sums.ravel())], names=["place", "value"])

    found = rows.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return found["value"].to_numpy().reshape(len(weights), -1)


class _Fit:
    """The state of one fit between passes: its best weights so far and those to try next."""

    def __init__(self, width: int, left_out: Sequence[int], tol: float):
        self.weights = self.trial = np.zeros(width + 1)
        self.used = np.setdiff1d(np.arange(width + 1), np.asarray(left_out, int) + 1)
        self.loss, self.tol, self.done = np.inf, tol, False

    def step(self, sums: np.ndarray) -> None:
        """Take what a pass found at ``trial``: go on from there, or half way back when the loss rose."""
        size = len(self.trial)
        loss, defaults, gradient, curvature = sums[0], sums[1], sums[2 : 2 + size], sums[2 + size :].reshape(size, size)
        if np.isinf(self.loss):
            self._scale(curvature)
            self.least = self.tol * loss
            if defaults in (0, 4 * curvature[0, 0]):
                # With one class only, every row has it for certain.
                self.weights, self.done = np.append(np.inf if defaults else -np.inf, np.zeros(size - 1)), True
                return
        elif not loss <= self.loss + self.least:
            self.trial = (self.weights + self.trial) / 2
            self.done = np.allclose(self.trial, self.weights, rtol=1e-12, atol=0)
            return
        self.done = self.loss - loss < self.least
        self.weights, self.loss = self.trial, loss
        # The smallest step in standard units, so that collinear slots share their weight.
        inverse = np.linalg.pinv(self.units.T @ curvature @ self.units, rcond=FLAT, hermitian=True)
        self.trial = self.weights + self.units @ (inverse @ (self.units.T @ gradient))

    def _scale(self, curvature: np.ndarray) -> None:
        """Standard units of the used slots that vary, from the sums of squares that the first pass gives."""
        mean, square = curvature[0] / curvature[0, 0], np.diag(curvature) / curvature[0, 0]
        deviation = np.sqrt(np.maximum(square - mean**2, 0))
        varies = self.used[(self.used > 0) & (deviation[self.used] > 1e-7 * np.sqrt(square[self.used]))]
        self.units = np.zeros((len(mean), len(varies) + 1))
        self.units[0, 0] = 1
        self.units[varies, np.arange(len(varies)) + 1] = 1 / deviation[varies]
        self.units[0, 1:] = -mean[varies] / deviation[varies]


def _model(weights: np.ndarray, features: str) -> LogisticRegressionModel:
    """MLlib's model with given weights (intercept first), to score with and to save."""
    spark = SparkSession.active()
    coefficients = _py2java(spark.sparkContext, Vectors.dense(weights[1:]))
    uid = LogisticRegression().uid
    made = JavaWrapper._new_java_obj("org.apache.spark.ml.classification.LogisticRegressionModel", uid, coefficients, float(weights[0]))
    model = LogisticRegressionModel(made)
    model._resetUid(uid)
    return model.setFeaturesCol(features)


def _fit_wide(rows: DataFrame, left_out: set[int], width: int, features: str, label: str, max_iter: int, tol: float) -> LogisticRegressionModel:
    kept = [i for i in range(width) if i not in left_out]
    used = VectorSlicer(inputCol=features, outputCol="_kept", indices=kept).transform(rows).select("_kept", F.col(label).cast("double").alias(label))
    fitted = LogisticRegression(
        featuresCol="_kept", labelCol=label, maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, tol=tol, family="binomial", fitIntercept=True, standardization=True
    ).fit(used)
    weights = np.zeros(width + 1)
    weights[0], weights[np.array(kept) + 1] = fitted.intercept, fitted.coefficients.toArray()
    return _model(weights, features)


def slot_names(df: DataFrame, features: str = "features") -> list[str]:
    return [name for _, name, _ in feature_names(df, features)]


def weights_frame(spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str]) -> DataFrame:
    """``(term, weight)``: one row per slot and one for the intercept."""
    coef = model.coefficients.toArray().tolist()
    rows = [(n, float(w)) for n, w in zip(names, coef)] + [(INTERCEPT, float(model.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str]) -> DataFrame:
    """``(slot, feature, coefficient)``, intercept excluded, paired by position."""
    coef = model.coefficients.toArray().tolist()
    if len(coef) != len(names):
        raise ValueError(f"model has {len(coef)} weights but {len(names)} slot names")
    rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(names, coef))]
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def with_magnitude(coefficients: DataFrame) -> DataFrame:
    """Add ``abs_coefficient``, the weight's magnitude."""
    return coefficients.withColumn("abs_coefficient", F.abs(F.col("coefficient")))


def rank_coefficients(coefficients: DataFrame) -> DataFrame:
    """``(rank, feature, coefficient, abs_coefficient)`` by falling magnitude, ties by slot.

    The table has one row per slot, so the ranking window is tiny.
    """
    ranked = with_magnitude(coefficients)
    order = Window.orderBy(F.desc("abs_coefficient"), F.asc("slot"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "feature", "coefficient", "abs_coefficient"
    )


def top_coefficients(ranked: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest-magnitude weights, signed."""
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "coefficient")


def risk_factors(
    coefficients: DataFrame, categories: Sequence[str], derived: Mapping[str, str] | None = None
) -> DataFrame:
    """``(feature, source_column, direction)``: raises, lowers or none by the weight's sign.

    A one-hot slot ``<column>_vec_<value>`` comes from its categorical column; a
    slot in ``derived`` (a flag built from another column) from that column;
    any other slot from the column of the same name.
    """
    source = F.col("feature")
    for slot, column in (derived or {}).items():
        source = F.when(F.col("feature") == slot, F.lit(column)).otherwise(source)
    for c in sorted(categories, key=len, reverse=True):
        source = F.when(F.col("feature").startswith(f"{c}_vec_"), F.lit(c)).otherwise(source)
    direction = (
        F.when(F.col("coefficient") > 0, F.lit("raises"))
        .when(F.col("coefficient") < 0, F.lit("lowers"))
        .otherwise(F.lit("none"))
    )
    return coefficients.select("feature", source.alias("source_column"), direction.alias("direction"))


def score(model: LogisticRegressionModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score rows: ``margin``, ``p_repaid``, ``p_default`` and ``prediction``."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))
    raw = vector_to_array(F.col("rawPrediction"))
    return scored.select(
        *keep,
        entry(raw, 2).alias("margin"),
        entry(prob, 1).alias("p_repaid"),
        entry(prob, 2).alias("p_default"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def score_linear(
    df: DataFrame,
    weights: Mapping[str, float],
    intercept: float,
    keep: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Score with a given linear model over named columns, as SQL expressions.

    margin m = sum(w * x) + b; p_default = 1 / (1 + exp(-m)); prediction is 1.0
    when p_default is above the threshold (exactly at it gives 0.0).
    """
    m = F.lit(float(intercept))
    for name, w in weights.items():
        if w != 0:
            m = m + F.lit(float(w)) * F.col(name).cast("double")
    s = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (
        df.select(*keep, m.alias("margin"))
        .withColumn("p_default", s)
        .withColumn("p_repaid", 1.0 - F.col("p_default"))
        .withColumn("prediction", F.when(F.col("p_default") > threshold, 1.0).otherwise(0.0))
        .select(*keep, "margin", "p_repaid", "p_default", "prediction")
    )
