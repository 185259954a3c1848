"""What training refuses, and what saved state does to new rows."""

from __future__ import annotations

import pytest

from creditlake.operators import profiling
from creditlake.plans import training
from creditlake.plans.layers import build_silver
from creditlake.sources.tables import loan_records


def test_a_bad_label_on_either_side_stops_training(spark, data_dir, scratch):
    records = loan_records(spark, f"{data_dir}/sf0.001")
    for key in (1, 2, 3, 4):
        # Made up for the test: one loan with an outcome that does not exist.
        bad = records.limit(1).selectExpr("* except (application_id, loan_status)", f"{key}L application_id", "2 loan_status")
        with pytest.raises(ValueError, match="labels must be 0 or 1"):
            training.train(spark, records.unionByName(bad), f"{scratch}/bad-label-{key}")


def test_saved_fill_of_nothing_fills_nothing(spark, data_dir):
    records = loan_records(spark, f"{data_dir}/sf0.001")
    missing = records.where("person_emp_length is null").count()
    silver, fill = build_silver(records, fill=None)
    assert missing and fill is None and silver.where("person_emp_length is null").count() >= missing


def test_tables_with_nulls_in_other_columns_differ(spark):
    one = spark.createDataFrame([(1, None, 7)], "a int, b int, c int")
    other = spark.createDataFrame([(None, 1, 7)], "a int, b int, c int")
    assert not profiling.reconcile(spark, one, other).first().content_match
    assert profiling.reconcile(spark, one, one).first().content_match
