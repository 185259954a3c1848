"""Empty inputs, all-null columns and missing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlake.operators import cleaning, evaluation, profiling, quantiles


def test_empty_scored_input(spark):
    empty = spark.createDataFrame([], "label int, score double, prediction double")
    acc = evaluation.accuracy(empty).first()
    assert (acc.n, acc.correct, acc.accuracy) == (0, 0, None)
    assert evaluation.confusion_matrix(empty).count() == 0
    auc = evaluation.auc_exact(empty, F.col("score")).first()
    assert (auc.positives, auc.negatives, auc.auc) == (0, 0, None)
    roc = evaluation.roc_curve(empty, F.col("score")).collect()
    assert [(r.fp, r.tp, r.fpr, r.tpr) for r in roc] == [(0, 0, None, None)]
    assert evaluation.auc_binned_value(empty, F.col("score")) is None


def test_all_null_column_has_no_median_and_fills_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, None)], "id int, x double")
    row = quantiles.lower_median(df, "x").first()
    assert (row.n, row.median) == (0, None)
    assert quantiles.approx_median(df, "x").first().median is None
    fill = quantiles.median_value(df, "x")
    assert fill is None
    assert cleaning.fill_value(df, "x", fill).where(F.col("x").isNull()).count() == 2


def test_missing_column_stops_the_step(spark):
    df = spark.createDataFrame([(1, 2.0)], "id int, loan_int_rate double")
    report = {r.name: r.present for r in profiling.column_check(df, ["loan_int_rate", "label", "Loan_int_rate"]).collect()}
    assert report == {"loan_int_rate": True, "label": False, "Loan_int_rate": False}
    with pytest.raises(profiling.MissingColumnsError):
        profiling.require_columns(df, ["loan_int_rate", "label"], "box statistics")
