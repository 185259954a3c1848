"""Files larger than a task's share are read in parts, and still have their header checked."""

from __future__ import annotations

import pytest

from creditlake.schema import RAW_SCHEMA
from creditlake.sources.csv_text import read_csv_files
from creditlake.streaming.ingest import ingest_available, landed_rows

HEADER = ",".join(RAW_SCHEMA.fieldNames())


def test_large_files_are_split(spark, scratch):
    import os

    folder = f"{scratch}/large"
    os.makedirs(f"{folder}/landing")
    # Made up for the test: two files of many parts, one with a header inside and carriage returns.
    for name, end in (("a", "\n"), ("b", "\r\n")):
        rows = [f"{i % 80},{i},RENT,{i % 9}.0,{name * 20},A,{i},11.5,{i % 2},0.1,Y,3" for i in range(4000)]
        with open(f"{folder}/landing/{name}.csv", "w", newline="") as file:
            file.write(end.join([HEADER, *rows[:2000], HEADER, "", *rows[2000:]]) + end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 30000)
    try:
        got = ingest_available(spark, f"{folder}/landing", f"{folder}/bronze", f"{folder}/checkpoint")
        whole = read_csv_files(spark, f"{folder}/landing", RAW_SCHEMA)
        assert got.count() == 8000 and got.drop("file_name").exceptAll(whole).count() == 0
        assert len(got.inputFiles()) > 10 and got.select("file_name").distinct().count() == 2
        with open(f"{folder}/landing/c.csv", "w") as file:
            file.write("\n".join([HEADER.replace("person_age,person_income", "person_income,person_age"), *rows]))
        with pytest.raises(Exception, match="unexpected header"):
            ingest_available(spark, f"{folder}/landing", f"{folder}/bronze", f"{folder}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert landed_rows(spark, f"{folder}/landing").isStreaming
