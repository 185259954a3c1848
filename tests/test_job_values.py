"""Values that jobs return, recomputed in plain Python from the tables or from other results."""

from __future__ import annotations

from collections import Counter
from math import exp

import pytest
from pyspark.sql import functions as F

from creditlake.plans import layer_jobs, model_jobs, record_jobs, score_jobs
from creditlake.schema import CATEGORY_COLUMNS


def test_schema_report(spark, data_dir):
    root = f"{data_dir}/odd"
    fields = spark.read.parquet(f"{root}/loan_records.parquet").schema.fields
    got = [tuple(r)[:3] for r in record_jobs.schema_report(spark, root).orderBy("position").collect()]
    first = got[0][0]
    assert got == [(i + first, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]


def test_bronze_jobs_store_the_parsed_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    want = layer_jobs.csv_scan(spark, root)
    stored = layer_jobs.bronze_ingest(spark, root)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    row = layer_jobs.bronze_sink(spark, root, out_dir=f"{scratch}/bronze").first()
    assert row.rows_written == want.count() == spark.read.parquet(row.location).count()


def test_one_hot_marks_each_value(spark, data_dir):
    root = f"{data_dir}/odd"
    records = spark.read.parquet(f"{root}/loan_records.parquet").select("application_id", "batch_id", *CATEGORY_COLUMNS).collect()
    expected = Counter()
    ranks = {}
    for c in CATEGORY_COLUMNS:
        count = Counter(r[c] for r in records if r[c] is not None)
        ranks[c] = {v: i for i, v in enumerate(sorted(count, key=lambda v: (-count[v], v.encode())))}
    for r in records:
        blocks = [tuple(float(i == ranks[c].get(r[c])) for i in range(len(ranks[c]))) for c in CATEGORY_COLUMNS]
        expected[(r.application_id, r.batch_id, *blocks)] += 1
    got = Counter((r[0], r[1], *map(tuple, r[2:])) for r in layer_jobs.one_hot(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holdout_evaluation(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    row = score_jobs.holdout_evaluation(spark, root).first()
    rows = [r for r in spark.read.parquet(f"{root}/loan_scores.parquet").collect() if r.label is not None]
    cells = Counter((r.label, int(r.prediction)) for r in rows)
    assert (row.tn, row.fp, row.fn, row.tp) == tuple(cells[c] for c in ((0, 0), (0, 1), (1, 0), (1, 1)))
    assert row.accuracy == pytest.approx((row.tn + row.tp) / len(rows))
    assert row.f1_default == pytest.approx(2 * row.tp / (2 * row.tp + row.fp + row.fn))
    assert row.auc_exact == pytest.approx(score_jobs.auc_exact(spark, root).first().auc)
    assert row.auc_binned == pytest.approx(row.auc_exact, abs=0.005)


def test_weights_scores_and_published_tables_agree(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    weights = {r.term: r.weight for r in model_jobs.logistic_fit(spark, root).collect()}
    table = model_jobs.coefficient_table(spark, root).orderBy("slot").collect()
    assert len(weights) == len(table) + 1
    assert all(weights[r.feature] == pytest.approx(r.coefficient, rel=1e-6) for r in table)
    sizes = {r.feature: r.abs_coefficient for r in model_jobs.abs_coefficient(spark, root).collect()}
    assert sizes == {r.feature: abs(r.coefficient) for r in table}
    exported = model_jobs.coefficients_export(spark, root).orderBy("rank").collect()
    assert [r.abs_coefficient for r in exported] == sorted(sizes.values(), reverse=True)

    intercept = next(w for t, w in weights.items() if t not in sizes)
    features = {(r.application_id, r.batch_id): r.features for r in layer_jobs.assemble_features(spark, root).collect()}
    scored = model_jobs.score_new_applications(spark, root).collect()
    assert len(scored) == spark.read.parquet(f"{root}/loan_records.parquet").count()
    for r in scored[:500]:
        margin = intercept + sum(w.coefficient * x for w, x in zip(table, features[r.application_id, r.batch_id]))
        assert r.p_default == pytest.approx(1 / (1 + exp(-margin)), abs=1e-6) and r.prediction == (r.p_default > 0.5)

    metrics = {r.metric: r.value for r in model_jobs.publish_results(spark, root, out_dir=f"{scratch}/publish").collect()}
    published = spark.read.parquet(f"{scratch}/publish/published/predictions")
    right = published.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    trained = {r.metric: r.value for r in model_jobs.train_evaluate(spark, root).collect()}
    assert metrics["Accuracy"] == pytest.approx(right) == pytest.approx(trained["Accuracy"])


def test_two_runs_over_one_input_at_once(spark, data_dir):
    from concurrent.futures import ThreadPoolExecutor

    root = f"{data_dir}/sf0.001"
    with ThreadPoolExecutor(2) as pool:
        first, second = pool.map(lambda _: model_jobs.train_evaluate(spark, root).collect(), range(2))
    assert [r.value for r in first] == pytest.approx([r.value for r in second], abs=1e-4)
