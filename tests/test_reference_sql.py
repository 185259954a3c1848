"""Each job with reference SQL returns exactly what the SQL computes.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from creditlake.plans import application_jobs, layer_jobs, model_jobs, portfolio_jobs, record_jobs, score_jobs
from creditlake.plans.reference_sql import reference_sql
from tests.compare import assert_same, assert_same_types

JOBS = {
    "application_history": application_jobs.application_history,
    "bureau_match": application_jobs.bureau_match,
    "layer_changes": application_jobs.layer_changes,
    "stale_scores": application_jobs.stale_scores,
    "accuracy": score_jobs.accuracy,
    "approval_cutoffs": portfolio_jobs.approval_cutoffs,
    "auc_exact": score_jobs.auc_exact,
    "box_outliers": record_jobs.box_outliers,
    "box_stats": record_jobs.box_stats,
    "calibration_by_band": score_jobs.calibration_by_band,
    "cast_columns": record_jobs.cast_columns,
    "category_vocabulary": layer_jobs.category_vocabulary,
    "class_names": score_jobs.class_names,
    "class_report": score_jobs.class_report,
    "column_rules": record_jobs.column_rules,
    "confusion_matrix": score_jobs.confusion_matrix,
    "default_rate_by_category": record_jobs.default_rate_by_category,
    "default_rate_by_branch": record_jobs.default_rate_by_branch,
    "intake_latency_by_batch": record_jobs.intake_latency_by_batch,
    "fill_category": record_jobs.fill_category,
    "fill_numeric": record_jobs.fill_numeric,
    "impute_median": record_jobs.impute_median,
    "income_share_by_status": record_jobs.income_share_by_status,
    "interest_rate_by_status": record_jobs.interest_rate_by_status,
    "logistic_score": model_jobs.logistic_score,
    "membership_flag": record_jobs.membership_flag,
    "metric_summary": score_jobs.metric_summary,
    "metrics_export": score_jobs.metrics_export,
    "missing_value_report": record_jobs.missing_value_report,
    "parquet_scan": layer_jobs.parquet_scan,
    "portfolio_trends": portfolio_jobs.portfolio_trends,
    "positive_probability": score_jobs.positive_probability,
    "predictions_export": score_jobs.predictions_export,
    "preview": record_jobs.preview,
    "project_columns": record_jobs.project_columns,
    "quantile": record_jobs.quantile,
    "report_averages": score_jobs.report_averages,
    "roc_curve": score_jobs.roc_curve,
    "roc_thinned": score_jobs.roc_thinned,
    "silver_build": layer_jobs.silver_build,
    "string_index": layer_jobs.string_index,
}

SQL = reference_sql()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_same(JOBS[name](spark, root), SQL[name], root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_reference_sql_types(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    assert_same_types(JOBS[name](spark, root), SQL[name], root)
