"""Calibration, ranking gain and drift against brute force, resampling and exact distributions."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from creditlake.operators.ranking_gain import ranking_gain
from creditlake.plans import record_jobs, score_jobs
from creditlake.plans.record_jobs import cast_columns
from creditlake.schema import ZERO_FILL_COLUMNS
from creditlake.sources.tables import loan_records, loan_scores


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_equals_pooling_of_violators(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    got = score_jobs.score_calibration(spark, root, f"{scratch}/calibration-{folder}")
    counts = defaultdict(lambda: [0, 0])
    for r in {r.application_id: r for r in loan_scores(spark, root).collect()}.values():
        if r.label in (0, 1) and r.probability and r.probability[1] is not None and not math.isnan(r.probability[1]):
            counts[r.probability[1]][0] += 1
            counts[r.probability[1]][1] += r.label
    pools = []
    for score in sorted(counts):
        pools.append([*counts[score], [score]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n, k, scores = pools.pop()
            pools[-1] = [pools[-1][0] + n, pools[-1][1] + k, pools[-1][2] + scores]
    expected = {s: (*counts[s], pytest.approx(k / n, abs=1e-9)) for n, k, scores in pools for s in scores}
    assert {r.score: (r.applications, r.defaults, r.calibrated) for r in got.collect()} == expected
    saved = IsotonicRegressionModel.load(f"{scratch}/calibration-{folder}/mapping")
    assert saved.transform(got.drop("calibrated")).exceptAll(got).count() == 0


def auc(score: np.ndarray, label: np.ndarray) -> float:
    one, zero = score[label == 1], np.sort(score[label == 0])
    return float((np.searchsorted(zero, one, "left") + np.searchsorted(zero, one, "right")).mean() / 2 / len(zero))


def test_gain_and_bounds_agree_with_resampling(spark):
    rng = np.random.default_rng(4)
    label = rng.integers(0, 4, 1500) // 3
    model, rate = np.round(label + rng.normal(0, 1, 1500), 1), np.round(label + rng.normal(0, 2, 1500), 0)
    rows = spark.createDataFrame([(int(y), float(a), float(b)) for y, a, b in zip(label, model, rate)], "label int, score double, interest_rate double")
    got = {r.ranking: r for r in ranking_gain(rows, "score", "interest_rate").collect()}
    draws = [(auc(model[i], label[i]), auc(rate[i], label[i])) for i in rng.integers(0, 1500, (4000, 1500))]
    for name, value, drawn in (("model", auc(model, label), [a for a, _ in draws]), ("interest_rate", auc(rate, label), [b for _, b in draws]), ("gain", auc(model, label) - auc(rate, label), [a - b for a, b in draws])):
        low, high = np.quantile(drawn, [0.025, 0.975])
        assert got[name].value == pytest.approx(value, abs=1e-9)
        assert abs(got[name].lower - low) < 0.1 * (high - low) and abs(got[name].upper - high) < 0.1 * (high - low)
    many = ranking_gain(spark.range(300000).selectExpr("int(id % 2) label", "double(id % 3) score", "double(id % 2) rate"), "score", "rate").collect()
    assert [r.value for r in many] == pytest.approx([0.5, 1, -0.5]) and many[1].lower == pytest.approx(1) == many[1].upper
    assert all(r.value is None for r in ranking_gain(rows.where("label = 0"), "score", "interest_rate").collect())


def test_drift_in_two_runs_equals_exact_distances(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.01"
    months, received = defaultdict(list), F.date_format("received_at", "yyyy-MM-01")
    keys = {(r.application_id, r.batch_id): r.month for r in loan_records(spark, root).withColumn("month", received).collect()}
    for r in cast_columns(spark, root).join(loan_records(spark, root).select("application_id", "batch_id", "person_emp_length").distinct(), ["application_id", "batch_id"]).collect():
        for c in ZERO_FILL_COLUMNS:
            months[keys[r.application_id, r.batch_id], c].append(r[c])
    for run in ("received_at < '2021-01-01'", "received_at >= '2021-01-01'"):
        monkeypatch.setattr(record_jobs, "loan_records", lambda spark, root, run=run: loan_records(spark, root).where(run))
        got = record_jobs.input_drift(spark, root, f"{scratch}/drift")
    found = {(str(r.month), r.column): r for r in got.collect()}
    assert set(found) == set(months)
    earlier = defaultdict(list)
    for (month, column), values in sorted(months.items()):
        values = sorted(v for v in values if v is not None and not math.isnan(v))
        row, past = found[month, column], earlier[column]
        assert row.n == len(values)
        low, high = bisect_left(values, row.median), bisect_right(values, row.median)
        assert low < high and low - 0.01 * len(values) - 1 <= (len(values) + 1) // 2 <= high + 0.01 * len(values) + 1
        if past:
            exact = max(abs(bisect_right(values, x) / len(values) - bisect_right(past, x) / len(past)) for x in {*values, *past})
            assert abs(row.distance - exact) < 0.02
        else:
            assert row.distance is None
        earlier[column] = sorted(past + values)
