"""The full training run against an independent maximum-likelihood solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlake.operators import evaluation
from creditlake.plans import training
from creditlake.sources.tables import loan_records


def newton_logistic(x: np.ndarray, y: np.ndarray, iterations: int = 60) -> np.ndarray:
    """Maximum-likelihood probabilities by Newton's method on standardised columns.

    Constant columns are dropped and the Hessian is pseudo-inverted, so the
    collinear one-hot blocks do not matter: only probabilities are compared.
    """
    return newton_fit(x, y, iterations)[0]


def newton_fit(x: np.ndarray, y: np.ndarray, iterations: int = 60) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities, weights on standardised kept columns, and the kept-column mask."""
    sd = x.std(axis=0)
    keep = sd > 0
    z = (x[:, keep] - x[:, keep].mean(axis=0)) / sd[keep]
    z = np.hstack([np.ones((len(z), 1)), z])
    w = np.zeros(z.shape[1])
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-(z @ w)))
        grad = z.T @ (y - p)
        hess = (z * (p * (1 - p))[:, None]).T @ z
        w = w + np.linalg.pinv(hess, rcond=1e-12) @ grad
    return 1.0 / (1.0 + np.exp(-(z @ w))), w[1:], keep


@pytest.fixture(scope="module")
def run(spark, data_dir, scratch):
    run = training.train(spark, loan_records(spark, f"{data_dir}/sf0.01"), f"{scratch}/training")
    yield run
    run.release()


def test_probabilities_match_maximum_likelihood(run):
    rows = run.train.select(vector_to_array("features").alias("f"), "label").collect()
    x = np.array([r.f for r in rows], dtype=float)
    y = np.array([r.label for r in rows], dtype=float)
    mle = newton_logistic(x, y)
    ours = np.array(
        [
            r.p
            for r in run.model.transform(run.train)
            .select(vector_to_array("probability")[1].alias("p"))
            .collect()
        ]
    )
    assert np.max(np.abs(ours - mle)) < 1e-3


def test_metrics_agree_with_own_predictions(run):
    metrics = {r.metric: r.value for r in run.metrics().collect()}
    exact = evaluation.auc_exact(run.scored, F.col("margin")).first().auc
    assert abs(metrics["AUC"] - exact) < 0.002
    acc = run.scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert metrics["Accuracy"] == pytest.approx(acc)


def test_slot_names_match_weights(run):
    coef = run.coefficients().collect()
    assert len(coef) == len(run.model.coefficients)
    assert [r.feature for r in coef][:8] == [
        "person_age",
        "person_income",
        "person_emp_length",
        "loan_amnt",
        "loan_int_rate",
        "loan_percent_income",
        "cb_person_cred_hist_length",
        "is_home_owner",
    ]


def test_saved_state_scores_like_the_run(run, spark, scratch):
    state_dir = f"{scratch}/state"
    training.save_state(spark, run.model, run.state, state_dir)
    saved = training.load_state(spark, state_dir)
    again = saved.model.transform(run.test).select(vector_to_array("probability")[1].alias("p")).collect()
    first = run.model.transform(run.test).select(vector_to_array("probability")[1].alias("p")).collect()
    assert [r.p for r in again] == [r.p for r in first]


def test_replay_reproduces_the_run(run, spark, data_dir, scratch):
    state_dir = f"{scratch}/state_replay"
    training.save_state(spark, run.model, run.state, state_dir)
    saved = training.load_state(spark, state_dir)
    again = training.replay(spark, loan_records(spark, f"{data_dir}/sf0.01"), f"{scratch}/replay", saved)
    try:
        first = sorted((r.application_id, r.batch_id, r.p_default) for r in run.scored.collect())
        second = sorted((r.application_id, r.batch_id, r.p_default) for r in again.scored.collect())
        assert first == second
        exact = [evaluation.auc_exact(r.scored, F.col("margin")).first().auc for r in (run, again)]
        assert exact[0] == exact[1]
        binned = [dict(m.collect()) for m in (run.metrics(), again.metrics())]
        assert binned[0]["Accuracy"] == binned[1]["Accuracy"]
        # The binned evaluator groups sorted points per partition, so it may move slightly.
        assert abs(binned[0]["AUC"] - binned[1]["AUC"]) < 0.002
    finally:
        again.release()


def test_numeric_weight_signs_match_maximum_likelihood(run):
    rows = run.train.select(vector_to_array("features").alias("f"), "label").collect()
    x = np.array([r.f for r in rows], dtype=float)
    y = np.array([r.label for r in rows], dtype=float)
    _, w, keep = newton_fit(x, y)
    full = np.zeros(x.shape[1])
    full[keep] = w
    ours = run.model.coefficients.toArray()
    for slot in range(8):
        if abs(full[slot]) > 0.05:
            assert np.sign(ours[slot]) == np.sign(full[slot]), (slot, ours[slot], full[slot])
