"""Classifier evaluation as Spark aggregates.

Everything here starts from per-key counts (per (actual, predicted) pair, or
per distinct score) computed with map-side partial aggregation, so the scored
rows themselves are never gathered in one place. The confusion matrix, report
and averages are derived from the k*k count table; the ROC curve and the exact
AUC from running sums over the distinct scores (see ``cumulative``).

Conventions: rows with a null label are left out, copies count each time, the
classes are the sorted union of label and prediction values, and a row is
positive at threshold t when its score is >= t, so tied scores move together.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.operators.cumulative import descending_running_sums
from creditlake.sources.storage import materialize


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows with a known outcome."""
    return df.where(F.col(label).isNotNull())


# Each row counts once unless a table of counted rows names its own weight.
ONCE = "1L"


def _cells(df: DataFrame, label: str, prediction: str, weight: str = ONCE) -> DataFrame:
    """Row counts per (actual, predicted) over labelled rows; predicted is null when unusable."""
    p = F.col(prediction)
    usable = p.isNotNull() & ~F.isnan(p.cast("double"))
    counts = (
        labelled(df, label)
        .groupBy(
            F.col(label).try_cast("int").alias("actual"),
            F.when(usable, p.try_cast("int")).alias("predicted"),
            (usable & (p.cast("double") == F.col(label).cast("double"))).alias("hit"),
        )
        .agg(F.sum(F.expr(weight)).alias("count"))
    )
    return materialize(counts)


def _grid(cells: DataFrame) -> DataFrame:
    """Every pair of the classes found, with its count: the matrix is that large by definition."""
    usable = cells.where(F.col("predicted").isNotNull())
    classes = usable.select(F.explode(F.array("actual", "predicted")).alias("actual")).distinct()
    pairs = classes.crossJoin(classes.withColumnRenamed("actual", "predicted"))
    found = usable.groupBy("actual", "predicted").agg(F.sum("count").alias("count"))
    return pairs.join(found, ["actual", "predicted"], "left").select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(actual, predicted, count)`` for every pair of classes, zero cells included."""
    return _grid(_cells(df, label, prediction))


def confusion_and_accuracy(
    df: DataFrame, label: str = "label", prediction: str = "prediction", weight: str = ONCE
) -> tuple[DataFrame, int, int]:
    """The confusion matrix and accuracy's ``n`` and ``correct`` from one aggregate pass."""
    cells = _cells(df, label, prediction, weight)
    n, correct = cells.agg(F.sum("count"), F.sum(F.when(F.col("hit"), F.col("count")).otherwise(0))).first()
    return _grid(cells), n or 0, correct or 0


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def class_report(confusion: DataFrame) -> DataFrame:
    """``(class, precision, recall, f1, support)`` per class; a zero denominator gives 0."""
    actual = confusion.groupBy(F.col("actual").alias("class")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).alias("tp"),
    )
    predicted = confusion.groupBy(F.col("predicted").alias("class")).agg(F.sum("count").alias("called"))
    joined = actual.join(predicted, "class", "full").fillna(0, ["support", "tp", "called"])
    return joined.select(
        F.col("class").cast("int").alias("class"),
        _ratio(F.col("tp"), F.col("called")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("called") + F.col("support")).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
    )


def report_averages(report: DataFrame) -> DataFrame:
    """Macro (plain mean over classes) and support-weighted averages of the report."""
    total = F.sum("support")

    def weighted(c: str) -> Column:
        return F.try_divide(F.sum(F.col(c) * F.col("support")), total.cast("double"))

    macro = report.agg(
        F.lit("macro").alias("average"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.cast("bigint").alias("support"),
    )
    weighted_avg = report.agg(
        F.lit("weighted").alias("average"),
        weighted("precision").alias("precision"),
        weighted("recall").alias("recall"),
        weighted("f1").alias("f1"),
        total.cast("bigint").alias("support"),
    )
    return macro.unionByName(weighted_avg)


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n`` rows used, ``correct`` ones and their share (null when n is 0)."""
    rows = labelled(df, label)
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("int")
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))


SCORE = "score"


def score_counts(df: DataFrame, score: Column, label: str = "label", weight: str = ONCE) -> DataFrame:
    """``(score, neg, pos)``: rows with label 0 and 1 at each distinct score."""
    y = F.col(label)
    return (
        labelled(df, label)
        .select(score.cast("double").alias(SCORE), y, F.expr(weight).alias("_weight"))
        .where(F.col(SCORE).isNotNull() & ~F.isnan(SCORE))
        .groupBy(SCORE)
        .agg(
            F.sum(F.when(y == 0, F.col("_weight")).otherwise(0)).cast("bigint").alias("neg"),
            F.sum(F.when(y == 1, F.col("_weight")).otherwise(0)).cast("bigint").alias("pos"),
        )
    )


def _totals(counts: DataFrame) -> tuple[int, int]:
    row = counts.agg(F.sum("neg").alias("n"), F.sum("pos").alias("p")).first()
    return int(row["n"] or 0), int(row["p"] or 0)


def _rate(c: Column, total: int) -> Column:
    return (c.cast("double") / F.lit(float(total))) if total > 0 else F.lit(None).cast("double")


def roc_curve(df: DataFrame, score: Column, label: str = "label", thinned: bool = False) -> DataFrame:
    """``(threshold, fp, tp, fpr, tpr)`` at every distinct score, plus the +Infinity origin.

    With ``thinned`` only the first point, the last point and the points where
    the step into the point differs from the step out of it are kept: the
    dropped points are collinear with their neighbours.
    """
    return roc_from_counts(materialize(score_counts(df, score, label)), thinned)


def roc_from_counts(counts: DataFrame, thinned: bool = False) -> DataFrame:
    """``roc_curve`` from a ``score_counts`` table (one row per distinct score)."""
    negatives, positives = _totals(counts)
    cum = descending_running_sums(counts, SCORE, ["neg", "pos"], with_next=thinned)
    return _roc_points(cum, negatives, positives, thinned)


def _roc_points(cum: DataFrame, negatives: int, positives: int, thinned: bool) -> DataFrame:
    if thinned:
        first = (F.col("cum_neg") == F.col("neg")) & (F.col("cum_pos") == F.col("pos"))
        last = F.col("next_neg").isNull()
        turn = (F.col("neg") != F.col("next_neg")) | (F.col("pos") != F.col("next_pos"))
        cum = cum.where(first | last | turn)
    points = cum.select(
        F.col(SCORE).alias("threshold"),
        F.col("cum_neg").cast("bigint").alias("fp"),
        F.col("cum_pos").cast("bigint").alias("tp"),
    )
    origin = cum.sparkSession.createDataFrame([(float("inf"), 0, 0)], "threshold double, fp bigint, tp bigint")
    return origin.unionByName(points).select(
        "threshold", "fp", "tp", _rate(F.col("fp"), negatives).alias("fpr"), _rate(F.col("tp"), positives).alias("tpr")
    )


def _auc_from_cumulative(cum: DataFrame) -> DataFrame:
    wins = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)
    return cum.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(wins).alias("_wins"),
    ).select(
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )


def roc_and_auc(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ROC curve, the thinned curve and the exact AUC from one pass of running sums."""
    negatives, positives = _totals(counts)
    cum = materialize(descending_running_sums(counts, SCORE, ["neg", "pos"], with_next=True))
    return (
        _roc_points(cum, negatives, positives, False),
        _roc_points(cum, negatives, positives, True),
        _auc_from_cumulative(cum),
    )


def auc_exact(df: DataFrame, score: Column, label: str = "label") -> DataFrame:
    """One row: ``positives``, ``negatives`` and the exact area under the ROC curve.

    The area is the chance that a random positive outscores a random negative,
    ties counting one half: the trapezoid area under ``roc_curve``.
    """
    return auc_from_counts(materialize(score_counts(df, score, label)))


def auc_from_counts(counts: DataFrame) -> DataFrame:
    """``auc_exact`` from a ``score_counts`` table."""
    return _auc_from_cumulative(descending_running_sums(counts, SCORE, ["pos"]))


def auc_binned_value(
    df: DataFrame, score: Column, label: str = "label", num_bins: int = 1000, weight: str = ONCE
) -> float | None:
    """Area under ROC from MLlib's evaluator, which down-samples the curve to ``num_bins`` bins.

    Null when either class is absent.
    """
    rows = labelled(df, label).select(score.cast("double").alias(SCORE), F.col(label).cast("double").alias("_y"), F.expr(weight).cast("double").alias("_weight"))
    rows = rows.where(F.col(SCORE).isNotNull() & ~F.isnan(SCORE))
    present = rows.agg(
        F.max(F.when(F.col("_y") == 1.0, 1).otherwise(0)).alias("p"),
        F.max(F.when(F.col("_y") == 0.0, 1).otherwise(0)).alias("n"),
    ).first()
    if not present or not present["p"] or not present["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=SCORE, labelCol="_y", weightCol="_weight", metricName="areaUnderROC", numBins=num_bins
    )
    return float(evaluator.evaluate(rows))


def calibration_by_band(df: DataFrame, score: Column, label: str = "label", bands: int = 10) -> DataFrame:
    """Observed default rate against mean predicted probability per probability band.

    Bands are ``bands`` equal slices of [0, 1]; a probability of exactly 1 falls
    in the top band. One aggregate with map-side combine, one row per band
    holding rows: ``band_low, band_high, rows, mean_predicted, observed_rate``.
    """
    p = score.cast("double")
    band = F.least(F.floor(p * bands), F.lit(bands - 1)).cast("int")
    rows = labelled(df, label).select(band.alias("_band"), p.alias("_p"), F.col(label).alias("_y"))
    return (
        rows.where(F.col("_p").isNotNull() & ~F.isnan("_p"))
        .groupBy("_band")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("_p").alias("mean_predicted"),
            F.avg((F.col("_y") == 1).cast("double")).alias("observed_rate"),
        )
        .select(
            (F.col("_band") / F.lit(float(bands))).alias("band_low"),
            ((F.col("_band") + 1) / F.lit(float(bands))).alias("band_high"),
            F.col("rows").cast("bigint").alias("rows"),
            "mean_predicted",
            "observed_rate",
        )
    )
