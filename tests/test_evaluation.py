"""Evaluation operators on a hand-worked case and against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from creditlake.operators import evaluation
from creditlake.operators.cumulative import descending_running_sums

# Ten made-up scored rows with a tie at 0.6 between a positive and a negative.
CASE = [(1, 0.9), (1, 0.8), (0, 0.7), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.4), (0, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    rows = [(y, s, 1.0 if s > 0.5 else 0.0) for y, s in CASE]
    return spark.createDataFrame(rows, "label int, score double, prediction double")


def test_confusion_accuracy_and_report(scored):
    cm = {(r.actual, r.predicted): r["count"] for r in evaluation.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    acc = evaluation.accuracy(scored).first()
    assert (acc.n, acc.correct, acc.accuracy) == (10, 7, 0.7)
    report = {r["class"]: r for r in evaluation.class_report(evaluation.confusion_matrix(scored)).collect()}
    assert report[0].precision == pytest.approx(0.8)
    assert report[0].recall == pytest.approx(2 / 3)
    assert report[0].f1 == pytest.approx(0.727273, abs=1e-6)
    assert report[1].precision == pytest.approx(0.6)
    assert report[1].recall == pytest.approx(0.75)
    assert report[1].support == 4
    avgs = {r.average: r for r in evaluation.report_averages(evaluation.class_report(evaluation.confusion_matrix(scored))).collect()}
    assert avgs["macro"].f1 == pytest.approx(0.696970, abs=1e-6)
    assert avgs["weighted"].precision == pytest.approx(0.72)
    assert avgs["weighted"].f1 == pytest.approx(0.703030, abs=1e-6)


def test_auc_and_roc(scored):
    auc = evaluation.auc_exact(scored, F.col("score")).first()
    assert (auc.positives, auc.negatives) == (4, 6)
    assert auc.auc == pytest.approx(20.5 / 24)
    roc = evaluation.roc_curve(scored, F.col("score")).orderBy(F.desc("threshold")).collect()
    assert [r.fp for r in roc] == [0, 0, 0, 1, 2, 2, 3, 4, 5, 6]
    assert [r.tp for r in roc] == [0, 1, 2, 2, 3, 4, 4, 4, 4, 4]
    thin = evaluation.roc_curve(scored, F.col("score"), thinned=True).collect()
    assert sorted(r.threshold for r in thin) == [0.1, 0.5, 0.6, 0.7, 0.8, 0.9, float("inf")]
    binned = evaluation.auc_binned_value(scored, F.col("score"))
    assert binned == pytest.approx(20.5 / 24, abs=0.02)


def test_auc_is_invariant_under_increasing_transform(scored):
    a = evaluation.auc_exact(scored, F.col("score")).first().auc
    b = evaluation.auc_exact(scored, F.exp(F.col("score") * 3) - 7).first().auc
    assert a == pytest.approx(b)


def test_one_class_and_all_ties(spark):
    one = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert evaluation.auc_exact(one, F.col("score")).first().auc is None
    assert evaluation.auc_binned_value(one, F.col("score")) is None
    tied = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.5), (0, 0.5)], "label int, score double")
    assert evaluation.auc_exact(tied, F.col("score")).first().auc == pytest.approx(0.5)


def test_class_never_predicted_and_null_labels(spark):
    df = spark.createDataFrame(
        [(0, 0.0), (1, 0.0), (None, 1.0), (1, 0.0)], "label int, prediction double"
    )
    cm = {(r.actual, r.predicted): r["count"] for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 1, (0, 1): 0, (1, 0): 2, (1, 1): 0}
    report = {r["class"]: r for r in evaluation.class_report(evaluation.confusion_matrix(df)).collect()}
    assert report[1].precision == 0.0 and report[1].f1 == 0.0


def test_bucketed_running_sums_match_brute_force(spark):
    rng = random.Random(7)
    keys = rng.sample(range(100_000), 500)
    rows = [(float(k), rng.randint(0, 3), rng.randint(0, 3)) for k in keys]
    df = spark.createDataFrame(rows, "k double, a bigint, b bigint")
    got = descending_running_sums(df, "k", ["a", "b"], with_next=True).collect()
    ordered = sorted(rows, key=lambda r: -r[0])
    want, ca, cb = {}, 0, 0
    for i, (k, a, b) in enumerate(ordered):
        ca += a
        cb += b
        nxt = ordered[i + 1] if i + 1 < len(ordered) else (None, None, None)
        want[k] = (ca, cb, nxt[1], nxt[2])
    assert {r.k: (r.cum_a, r.cum_b, r.next_a, r.next_b) for r in got} == want


def test_roc_is_monotone_on_random_scores(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label int, score double")
    roc = evaluation.roc_curve(df, F.col("score")).orderBy(F.desc("threshold")).collect()
    fps = [r.fp for r in roc]
    tps = [r.tp for r in roc]
    assert fps == sorted(fps) and tps == sorted(tps)
    assert roc[-1].fpr == 1.0 and roc[-1].tpr == 1.0


def test_shared_running_sums_give_the_same_tables(scored):
    counts = evaluation.score_counts(scored, F.col("score"))
    roc, thinned, auc = evaluation.roc_and_auc(counts)
    assert sorted(map(tuple, roc.collect())) == sorted(map(tuple, evaluation.roc_curve(scored, F.col("score")).collect()))
    assert sorted(map(tuple, thinned.collect())) == sorted(
        map(tuple, evaluation.roc_curve(scored, F.col("score"), thinned=True).collect())
    )
    assert auc.first().auc == pytest.approx(20.5 / 24)


def test_confusion_and_accuracy_in_one_pass(spark):
    df = spark.createDataFrame(
        [(0, 0.0), (1, 1.0), (1, None), (None, 1.0), (0, float("nan")), (1, 0.0)], "label int, prediction double"
    )
    cm, n, correct = evaluation.confusion_and_accuracy(df)
    acc = evaluation.accuracy(df).first()
    assert (n, correct) == (acc.n, acc.correct)
    assert sorted(map(tuple, cm.collect())) == sorted(map(tuple, evaluation.confusion_matrix(df).collect()))
    assert sum(r["count"] for r in cm.collect()) == 3


def test_missing_metric_has_no_text(spark):
    from creditlake.functions.labels import decimal_text, percent_text

    row = spark.createDataFrame([(None,)], "m double").select(percent_text(F.col("m")), decimal_text(F.col("m"))).first()
    assert tuple(row) == (None, None)


def test_more_classes_than_a_thousand(spark):
    rows = spark.range(1100).selectExpr("int(id) label", "double(id) prediction")
    matrix = evaluation.confusion_matrix(rows)
    assert matrix.count() == 1100**2 and matrix.where("count = 1 and actual = predicted").count() == 1100
