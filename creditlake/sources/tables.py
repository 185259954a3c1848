"""Loading the loan tables from a folder of Parquet files.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``loan_records``  the loan file as parsed, one row per delivered record
* ``loan_scores``   scored applications exported by a scoring run
* ``intake_lines``  raw CSV text as received, one row per line
* ``bureau_loans``  loans as a credit bureau reports them, without application number
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.sources.storage import read_layer

LOAN_RECORDS = "loan_records"
LOAN_SCORES = "loan_scores"
INTAKE_LINES = "intake_lines"
BUREAU_LOANS = "bureau_loans"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; a missing table raises ``FileNotFoundError``."""
    return read_layer(spark, table_path(root, name))


def loan_records(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, LOAN_RECORDS)


def loan_scores(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, LOAN_SCORES)


def intake_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, INTAKE_LINES)


def bureau_loans(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, BUREAU_LOANS)
