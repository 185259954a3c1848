"""Box statistics, the logistic fit with a closed form, and reproducible draws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from creditlake.operators import distribution, model


VECTOR_SCHEMA = T.StructType(
    [T.StructField("features", VectorUDT()), T.StructField("label", T.IntegerType())]
)


def _box(spark, values):
    df = spark.createDataFrame([(0, float(v), i) for i, v in enumerate(values)], "g int, x double, id int")
    return distribution.box_stats(df, ["x"], "g").first(), distribution.box_outliers(df, ["x"], "g", ["id"])


def test_box_with_far_outlier(spark):
    stats, out = _box(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    assert (stats.q1, stats.median, stats.q3) == (2.75, 4.5, 6.25)
    assert (stats.lower_whisker, stats.upper_whisker) == (1.0, 7.0)
    assert stats.outliers == 1
    assert [r.value for r in out.collect()] == [100.0]


def test_box_whisker_held_at_the_box(spark):
    stats, out = _box(spark, [1, 1, 1, 100])
    assert (stats.q1, stats.median, stats.q3) == (1.0, 1.0, 25.75)
    assert (stats.lower_whisker, stats.upper_whisker) == (1.0, 25.75)
    assert [r.value for r in out.collect()] == [100.0]


def test_closed_form_logistic_fit(spark):
    rows = [(Vectors.dense([0.0]), y) for y in (0, 0, 0, 1)] + [(Vectors.dense([1.0]), y) for y in (0, 1, 1, 1)]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    fitted = model.fit_logistic(df, tol=1e-12)
    assert fitted.intercept == pytest.approx(math.log(1 / 3), abs=1e-4)
    assert fitted.coefficients[0] == pytest.approx(math.log(9), abs=1e-4)
    probs = sorted({round(r.p_default, 4) for r in model.score(fitted, df).collect()})
    assert probs == [0.25, 0.75]


def test_fit_refuses_non_binary_labels(spark):
    df = spark.createDataFrame([(Vectors.dense([0.0]), 0), (Vectors.dense([1.0]), 2)], VECTOR_SCHEMA)
    with pytest.raises(ValueError):
        model.fit_logistic(df)


def test_linear_scorecard_threshold(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 0.0), (3, -1.0)], "id int, x double")
    got = {r.id: r for r in model.score_linear(df, {"x": 0.5}, -2.0, keep=["id"]).collect()}
    assert got[1].margin == 0.0 and got[1].prediction == 0.0 and got[1].p_default == 0.5
    assert got[2].prediction == 0.0 and got[3].p_repaid == pytest.approx(1 - 1 / (1 + math.exp(2.5)))


def test_rank_and_top_coefficients(spark):
    coef = spark.createDataFrame(
        [(0, "a", 0.5), (1, "b", -2.0), (2, "c", 2.0), (3, "d", 0.0)], "slot int, feature string, coefficient double"
    )
    ranked = [(r["rank"], r.feature) for r in model.rank_coefficients(coef).orderBy("rank").collect()]
    assert ranked == [(1, "b"), (2, "c"), (3, "a"), (4, "d")]
    top = model.top_coefficients(model.rank_coefficients(coef), 2).collect()
    assert [r.coefficient for r in top] == [-2.0, 2.0]
    risk = {r.feature: r.direction for r in model.risk_factors(coef, []).collect()}
    assert risk == {"a": "raises", "b": "lowers", "c": "raises", "d": "none"}
    named = spark.createDataFrame(
        [(0, "age", 0.1), (1, "owner_flag", -0.3), (2, "grade_vec_A", 0.2)], "slot int, feature string, coefficient double"
    )
    sources = {r.feature: r.source_column for r in model.risk_factors(named, ["grade"], {"owner_flag": "housing"}).collect()}
    assert sources == {"age": "age", "owner_flag": "housing", "grade_vec_A": "grade"}


def test_single_class_fit_gives_zero_weights(spark):
    rows = [(Vectors.dense([float(i)]), 1) for i in range(5)]
    fitted = model.fit_logistic(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert list(fitted.coefficients) == [0.0]
    assert math.isinf(fitted.intercept) and fitted.intercept > 0


def test_outliers_are_found_without_moving_a_groups_rows(spark):
    rows = spark.createDataFrame([(0, float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "label int, x double")
    outliers = distribution.box_outliers(rows, ["x"], "label")
    assert [r.value for r in outliers.collect()] == [100.0]
    plan = outliers._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in next(line for line in plan.splitlines() if "Join" in line)


def test_fits_reach_the_maximum_and_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    kind = rng.integers(0, 3, 2000)
    x = np.column_stack([rng.normal(60_000, 20_000, 2000), rng.normal(size=2000), *[(kind == k).astype(float) for k in range(3)]])
    y = (rng.random(2000) < 1 / (1 + np.exp(-(x[:, 0] / 20_000 - 3 + x[:, 1] + (kind == 1))))).astype(int)
    rows = spark.createDataFrame([(Vectors.dense(r), int(v)) for r, v in zip(x, y)], VECTOR_SCHEMA)
    passes, derivatives = [], model._derivatives
    monkeypatch.setattr(model, "_derivatives", lambda rows, weights: passes.append(len(weights)) or derivatives(rows, weights))
    fitted = model.fit_without(rows, [(), (1,)])
    assert passes[0] == 2 and len(passes) <= 10
    assert fitted[1].coefficients[1] == 0
    for fit, used in zip(fitted, ([0, 1, 2, 3, 4], [0, 2, 3, 4])):
        p = 1 / (1 + np.exp(-(x @ fit.coefficients.toArray() + fit.intercept)))
        standard = (x[:, used] - x[:, used].mean(0)) / x[:, used].std(0)
        assert np.abs(np.append(standard.T @ (y - p), (y - p).sum())).max() < 1e-5
