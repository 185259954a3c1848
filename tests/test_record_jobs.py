"""Record jobs whose answers are a band rather than one value, on real tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from creditlake.plans import record_jobs
from creditlake.sources.tables import loan_records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_within_rank_band(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    row = record_jobs.approx_quantile(spark, root).first()
    values = loan_records(spark, root).select("person_emp_length").where(
        F.col("person_emp_length").isNotNull() & ~F.isnan("person_emp_length")
    )
    n = values.count()
    assert row.n == n
    below = values.where(F.col("person_emp_length") < row.median).count()
    at_or_below = values.where(F.col("person_emp_length") <= row.median).count()
    target, slack = math.ceil(n / 2), 0.25 * n
    # Some rank r with below < r <= at_or_below must lie within the band.
    assert below + 1 <= target + slack and at_or_below >= target - slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_and_sample_shares(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sides = record_jobs.train_test_split(spark, root)
    n = sides.count()
    assert n == loan_records(spark, root).count()
    train = sides.where(F.col("side") == "train").count()
    assert abs(train / n - 0.7) <= 3 / math.sqrt(n)
    kept = record_jobs.bernoulli_sample(spark, root).count()
    assert abs(kept / n - 0.1) <= 3 * math.sqrt(0.09 / n)


def test_draws_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = {tuple(r) for r in record_jobs.train_test_split(spark, root).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        b = {tuple(r) for r in record_jobs.train_test_split(spark, root).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b


def test_inconsistency_removal_keeps_one_consistent_version(spark, data_dir):
    root = f"{data_dir}/odd"
    kept = record_jobs.inconsistency_removal(spark, root)
    assert kept.count() == kept.select("application_id").distinct().count()
    bad = kept.where(
        ((F.col("person_age") < 18) | (F.col("person_age") > 100))
        | (F.col("person_emp_length") > F.col("person_age"))
    )
    assert bad.count() == 0
    assert kept.columns == loan_records(spark, root).columns
