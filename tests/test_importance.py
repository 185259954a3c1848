"""Leaving a column out of the model: one that decides the outcome, one that is noise."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import Vectors

from creditlake.operators.importance import importance
from creditlake.plans.model_jobs import factor_importance


def test_loss_is_that_of_the_column_behind_the_slots(spark):
    draw = random.Random(2)
    rows = []
    for i in range(4000):
        a, b, noise = draw.gauss(0, 1), draw.gauss(0, 1), draw.gauss(0, 1)
        rows.append((i, Vectors.dense(a, noise, b), int(a + b + draw.gauss(0, 1) > 0)))
    gold = spark.createDataFrame(rows, ["id", "features", "label"])
    got = {r.column: r for r in importance(gold, ["both", "noise", "both"], ["both", "noise"], ["id"]).collect()}
    assert got["noise"].loss == pytest.approx(0, abs=0.005) and got["both"].auc > 0.85 and 0.45 < got["both"].auc_without < 0.55
    assert [r.auc for r in importance(gold.where("label = 1"), ["both", "noise", "both"], ["both"], ["id"]).collect()] == [None]


def test_every_source_column_has_a_row(spark, data_dir):
    rows = factor_importance(spark, f"{data_dir}/sf0.001").collect()
    assert len({r.column for r in rows}) == len(rows) == 11 and all(0.5 < r.auc < 1 and r.loss == pytest.approx(r.auc - r.auc_without) for r in rows)
