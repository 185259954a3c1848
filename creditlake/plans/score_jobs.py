"""Jobs over an exported scoring run (``loan_scores``): evaluation and exports.

Rows with a null label are left out of every evaluation and copies count each
time. The ROC curve and the exact AUC score by P(default), the second entry of
``probability``; the reported AUCs of the metrics tables score by the margin,
the second entry of ``raw_prediction``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.arrays import entry, margin
from creditlake.functions.arrays import positive_probability as p_default_of
from creditlake.functions.labels import class_name, decimal_text, percent_text
from creditlake.functions.numbers import null_nan, to_double
from creditlake.operators import evaluation
from creditlake.operators.calibration import fit_calibration
from creditlake.operators.ranking_gain import ranking_gain
from creditlake.sources.storage import job_dir, materialize, read_layer, write_layer
from creditlake.sources.tables import loan_records, loan_scores


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Rows used, rows predicted right, and their share."""
    return evaluation.accuracy(loan_scores(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts by actual and predicted class, zero cells included."""
    return evaluation.confusion_matrix(loan_scores(spark, root))


def class_names(spark: SparkSession, root: str) -> DataFrame:
    """The confusion matrix with readable class names (Pagou, Default)."""
    cm = evaluation.confusion_matrix(loan_scores(spark, root))
    return cm.select(
        "actual",
        "predicted",
        class_name(F.col("actual")).alias("actual_name"),
        class_name(F.col("predicted")).alias("predicted_name"),
        "count",
    )


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class."""
    return evaluation.class_report(evaluation.confusion_matrix(loan_scores(spark, root)))


def report_averages(spark: SparkSession, root: str) -> DataFrame:
    """Macro and support-weighted averages of the per-class report."""
    report = evaluation.class_report(evaluation.confusion_matrix(loan_scores(spark, root)))
    return evaluation.report_averages(report)


def auc_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under ROC of P(default), with the class counts."""
    scores = loan_scores(spark, root)
    return evaluation.auc_exact(scores, p_default_of(scores))


def auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """Area under ROC of the margin on a curve down-sampled to 1,000 bins."""
    scores = loan_scores(spark, root)
    value = evaluation.auc_binned_value(scores, margin(scores), num_bins=1000)
    return spark.createDataFrame([(value,)], "auc double")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False- and true-positive counts and rates at every distinct P(default)."""
    scores = loan_scores(spark, root)
    return evaluation.roc_curve(scores, p_default_of(scores))


def roc_thinned(spark: SparkSession, root: str) -> DataFrame:
    """The ROC curve without collinear intermediate points."""
    scores = loan_scores(spark, root)
    return evaluation.roc_curve(scores, p_default_of(scores), thinned=True)


def positive_probability(spark: SparkSession, root: str) -> DataFrame:
    """P(default) of every scored row, null labels and copies kept."""
    scores = loan_scores(spark, root)
    return scores.select("application_id", "label", p_default_of(scores).alias("p_default"))


def calibration_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Observed default rate against mean P(default) per 0.1-wide probability band."""
    scores = loan_scores(spark, root)
    return evaluation.calibration_by_band(scores, p_default_of(scores))


def _accuracy_and_auc(scores: DataFrame) -> tuple[float | None, float | None]:
    acc = evaluation.accuracy(scores).first()["accuracy"]
    auc = evaluation.auc_exact(scores, margin(scores)).first()["auc"]
    return acc, auc


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and exact AUC of the margin, as numbers and as display text."""
    acc, auc = _accuracy_and_auc(loan_scores(spark, root))
    frame = spark.createDataFrame([("Accuracy", acc), ("AUC", auc)], "metric string, value double")
    text = F.when(F.col("metric") == "Accuracy", percent_text(F.col("value"))).otherwise(
        decimal_text(F.col("value"))
    )
    return frame.withColumn("display", text)


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """One row: confusion counts, accuracy, both AUCs and F1 per class.

    The scores are read once, into counts of the rows that agree in all that matters.
    """
    scores = loan_scores(spark, root)
    columns = ["label", "prediction", p_default_of(scores).alias("p_default"), margin(scores).alias("margin")]
    counted = materialize(scores.select(*columns).groupBy("label", "prediction", "p_default", "margin").agg(F.count(F.lit(1)).alias("rows")))
    cm, n, correct = evaluation.confusion_and_accuracy(counted, weight="rows")
    cells = {(r["actual"], r["predicted"]): r["count"] for r in cm.collect()}
    f1 = {r["class"]: r["f1"] for r in evaluation.class_report(cm).collect()}
    acc = correct / n if n else None
    by_score = materialize(evaluation.score_counts(counted, F.col("p_default"), weight="rows"))
    exact = evaluation.auc_from_counts(by_score).first()["auc"]
    binned = evaluation.auc_binned_value(counted, F.col("margin"), weight="rows")
    row = (
        cells.get((0, 0), 0),
        cells.get((0, 1), 0),
        cells.get((1, 0), 0),
        cells.get((1, 1), 0),
        acc,
        exact,
        binned,
        f1.get(0),
        f1.get(1),
    )
    return spark.createDataFrame(
        [row],
        "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, auc_exact double, "
        "auc_binned double, f1_repaid double, f1_default double",
    )


def predictions_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Label, prediction and class probabilities of every scored row, also written out."""
    scores = loan_scores(spark, root)
    prob = scores["probability"]
    table = scores.select(
        "application_id",
        "label",
        "prediction",
        entry(prob, 1).alias("p_repaid"),
        entry(prob, 2).alias("p_default"),
    )
    location = out_dir or job_dir(spark, "predictions_export", root)
    write_layer(table, location)
    return read_layer(spark, location)


def metrics_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy and exact AUC of the margin as a two-row table, also written out."""
    acc, auc = _accuracy_and_auc(loan_scores(spark, root))
    table = spark.createDataFrame([("Accuracy", acc), ("AUC", auc)], "metric string, value double")
    location = out_dir or job_dir(spark, "metrics_export", root)
    write_layer(table, location)
    return read_layer(spark, location)


def _scored_applications(spark: SparkSession, root: str) -> DataFrame:
    """``(application_id, label, score)``: each application once, with a known outcome and P(default)."""
    scores = loan_scores(spark, root)
    values = F.struct("label", null_nan(p_default_of(scores)).alias("score"))
    once = scores.groupBy("application_id").agg(F.first(values).alias("s")).select("application_id", "s.*")
    return once.where("label in (0, 1) and score is not null")


def score_calibration(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each P(default) with its outcomes and its calibrated probability.

    The fitted mapping is saved, so that later scores can be calibrated with it.
    """
    used = _scored_applications(spark, root).groupBy("score")
    counts = materialize(used.agg(F.count(F.lit(1)).alias("applications"), F.count_if(F.col("label") == 1).alias("defaults")))
    model = fit_calibration(counts)
    if model is None:
        return counts.withColumn("calibrated", F.lit(None).cast("double"))
    model.write().overwrite().save(f"{out_dir or job_dir(spark, 'score_calibration', root)}/mapping")
    return model.transform(counts).select("score", "applications", "defaults", "calibrated")


def model_gain(spark: SparkSession, root: str) -> DataFrame:
    """The AUC of P(default) and of the interest rate alone, and what the model gains, with 95% bounds."""
    records = loan_records(spark, root)
    rate = null_nan(to_double(F.col("loan_int_rate"), records.schema["loan_int_rate"].dataType))
    rates = records.select("application_id", "batch_id", rate.alias("rate")).where("rate is not null")
    latest = rates.groupBy("application_id").agg(F.max_by("rate", "batch_id").alias("interest_rate"))
    return ranking_gain(_scored_applications(spark, root).join(latest, "application_id"), "score", "interest_rate")
