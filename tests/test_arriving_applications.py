"""Tables kept by a stream: late and repeated records, a repeated micro-batch, a history without outcomes."""

from __future__ import annotations

import datetime

import pytest

from creditlake.plans.training import fit_on_history
from creditlake.sources.tables import loan_records
from creditlake.streaming import applications


def at(day: int, hour: int = 12) -> datetime.datetime:
    return datetime.datetime(2024, 3, day, hour, tzinfo=datetime.UTC)


def test_counts_close_after_ten_days(spark, scratch):
    # application, batch, applied, received, status
    rows = [
        (1, 5, at(1), at(2), 1), (1, 5, at(1), at(2), 1), (1, 9, at(1), at(20), 0), (2, 5, at(1), at(11, 23), 1), (3, 5, at(1), at(12, 0), 1),
        (4, 6, at(2), at(3), None), (5, 7, at(2), at(2, 13), 0), (5, 6, at(2), at(2, 13), 1), (6, 7, at(9), at(30), 1),
    ]
    records = spark.createDataFrame(rows, "application_id long, batch_id long, applied_at timestamp, received_at timestamp, loan_status int")
    for _ in range(2):
        for batch in (9, 7, 6, 5):
            applications.first_records(records.where(f"batch_id = {batch}")).write.mode("append").parquet(f"{scratch}/firsts")
    got = {(r.day.day, r.loans, r.defaults, r.late) for r in applications.count_defaults(spark, f"{scratch}/firsts").collect()}
    assert got == {(1, 2, 2, 1), (2, 2, 1, 0), (9, 0, 0, 1)}


def test_history_without_a_model(spark, data_dir, scratch):
    records = loan_records(spark, f"{data_dir}/sf0.001")
    assert fit_on_history(records.where("loan_status = 0 or loan_status is null"), f"{scratch}/none") is None
    rows = applications.scored(None)(records).collect()
    assert len(rows) == records.select("application_id").distinct().count() and {r.p_default for r in rows} == {r.prediction for r in rows} == {None}
    with pytest.raises(ValueError):
        fit_on_history(records.selectExpr("* except (loan_status)", "2 loan_status"), f"{scratch}/none")
