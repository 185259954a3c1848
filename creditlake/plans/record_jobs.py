"""Jobs over the loan record table: cleaning, sampling, medians and reports.

Each job takes the session and the folder holding the tables and returns a
DataFrame over all rows of ``loan_records`` (copies included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.dates import utc_date
from creditlake.operators import cleaning, consistency, distribution, drift, profiling, quantiles, rules, sampling
from creditlake.plans.layers import build_silver, prepare_gold
from creditlake.schema import (
    DOUBLE_COLUMNS,
    EMPLOYMENT_COLUMN,
    HOUSING_COLUMN,
    INT_COLUMNS,
    LOAN_COLUMNS,
    PROFILED_CATEGORIES,
    RECORD_KEY,
    STATUS_COLUMN,
    ZERO_FILL_COLUMNS,
)
from creditlake.sources.storage import job_dir, read_layer, write_layer
from creditlake.sources.tables import loan_records


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """The seven numeric loan columns pinned to int or double; bad text becomes null."""
    typed = cleaning.cast_columns(loan_records(spark, root))
    return typed.select(*RECORD_KEY, *INT_COLUMNS, *DOUBLE_COLUMNS)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Employment length with gaps (null, NaN) filled by the table-wide lower median."""
    records = loan_records(spark, root)
    fill = quantiles.median_value(records, EMPLOYMENT_COLUMN)
    return cleaning.fill_value(records, EMPLOYMENT_COLUMN, fill).select(*RECORD_KEY, EMPLOYMENT_COLUMN)


def fill_category(spark: SparkSession, root: str) -> DataFrame:
    """Housing status with null replaced by OTHER."""
    return cleaning.fill_category(loan_records(spark, root)).select(*RECORD_KEY, HOUSING_COLUMN)


def membership_flag(spark: SparkSession, root: str) -> DataFrame:
    """Home-owner flag: 1 for exactly OWN or MORTGAGE, else 0."""
    flagged = cleaning.membership_flag(loan_records(spark, root))
    return flagged.select(*RECORD_KEY, HOUSING_COLUMN, "is_home_owner")


def fill_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The seven numeric features after the casts, with null and NaN set to 0."""
    typed = cleaning.cast_columns(loan_records(spark, root))
    return cleaning.fill_numeric(typed, ZERO_FILL_COLUMNS).select(*RECORD_KEY, *ZERO_FILL_COLUMNS)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Model columns as stored, target renamed to label."""
    cols = ["application_id", *ZERO_FILL_COLUMNS, STATUS_COLUMN]
    return cleaning.project_columns(loan_records(spark, root), cols, {STATUS_COLUMN: "label"})


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its side, train (70%) or test, from a hash of its key."""
    sided = sampling.assign_sides(loan_records(spark, root), RECORD_KEY, 0.7, 42)
    return sided.select(*RECORD_KEY, "side")


def bernoulli_sample(spark: SparkSession, root: str) -> DataFrame:
    """About 10% of records, drawn from a hash of each key independently of the split."""
    sample = sampling.bernoulli_sample(loan_records(spark, root), RECORD_KEY, 0.1, 42)
    return sample.select(*RECORD_KEY, "branch_code", STATUS_COLUMN)


def quantile(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median of employment length and the count of values used."""
    return quantiles.lower_median(loan_records(spark, root), EMPLOYMENT_COLUMN)


def approx_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Median of employment length within a relative rank error of 0.25."""
    return quantiles.approx_median(loan_records(spark, root), EMPLOYMENT_COLUMN, 0.25)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five records by application and batch."""
    records = loan_records(spark, root)
    return (
        records.select(*RECORD_KEY, "branch_code", "loan_grade", STATUS_COLUMN)
        .orderBy(*RECORD_KEY)
        .limit(5)
    )


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, NaN and unparseable values per raw loan column, before silver fills them."""
    return profiling.missing_value_report(loan_records(spark, root), LOAN_COLUMNS, INT_COLUMNS, DOUBLE_COLUMNS)


def default_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Default rate of every value (null included) of each categorical column."""
    return profiling.default_rate_by_category(loan_records(spark, root), PROFILED_CATEGORIES, STATUS_COLUMN)


def default_rate_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Loans, defaults and default rate per originating branch."""
    return profiling.default_rate_by(loan_records(spark, root), "branch_code", STATUS_COLUMN)


def intake_latency_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per intake batch: rows, rows arriving over 20 days after application, largest delay."""
    return profiling.arrival_delays(loan_records(spark, root), "batch_id", late_days=20.0)


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Position, name, type and nullability of each stored column."""
    return profiling.schema_report(loan_records(spark, root))


def column_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the columns the distribution and training steps read are present."""
    expected = ["loan_int_rate", STATUS_COLUMN, "person_age", "person_income", "loan_percent_income"]
    return profiling.column_check(loan_records(spark, root), expected)


def _gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold's row rules for the rate and share columns (labels known).

    Neither column depends on the employment fill or the category encoding,
    so only the casts and the gold fills are applied.
    """
    typed = cleaning.cast_columns(loan_records(spark, root))
    return prepare_gold(typed).where(F.col("label").isNotNull())


BOX_VARIABLES = ["loan_int_rate", "loan_percent_income"]


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of interest rate and income share per outcome, all rows."""
    stats = distribution.box_stats(_gold_rows(spark, root), BOX_VARIABLES, "label")
    return stats.select("variable", "label", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Interest-rate and income-share values beyond the whiskers, per outcome."""
    return distribution.box_outliers(_gold_rows(spark, root), BOX_VARIABLES, "label", keep=["application_id"])


def _by_status(spark: SparkSession, root: str, column: str) -> DataFrame:
    records = cleaning.cast_columns(loan_records(spark, root))
    rows = cleaning.fill_numeric(records, [column]).withColumn("label", F.col(STATUS_COLUMN))
    stats = distribution.box_stats(rows, [column], "label")
    return stats.select(
        "label", "n", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def interest_rate_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of interest rate for repaid and defaulted loans."""
    return _by_status(spark, root, "loan_int_rate")


def income_share_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the share of income committed, for repaid and defaulted loans."""
    return _by_status(spark, root, "loan_percent_income")


def inconsistency_removal(spark: SparkSession, root: str) -> DataFrame:
    """Silver without inconsistent records: one current version per application, no impossible values."""
    silver, _ = build_silver(loan_records(spark, root))
    kept, _ = consistency.split_inconsistent(silver)
    return kept


def input_drift(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Month by month, how far the values of each numeric column lie from all earlier ones.

    The sketch of each month is kept under ``out_dir``. A later run over records of new months adds
    theirs and compares with the sketches of earlier runs; a month that arrives again is replaced.
    """
    typed = cleaning.cast_columns(loan_records(spark, root))
    location = out_dir or job_dir(spark, "input_drift", root)
    month = F.trunc(utc_date(F.col("received_at")), "month")
    sketches = drift.monthly_sketches(typed, month, ZERO_FILL_COLUMNS)
    # The month is kept inside the files too, with its type.
    write_layer(sketches.withColumn("received", F.col("month").cast("string")), location, ["received"])
    return drift.drift(read_layer(spark, location).drop("received"))


def column_rules(spark: SparkSession, root: str) -> DataFrame:
    """Loan columns that, alone or in twos, determine another one in the applications' latest records."""
    latest = consistency.current_versions(loan_records(spark, root).select(*RECORD_KEY, *LOAN_COLUMNS), order=("batch_id",))
    return rules.column_rules(latest, LOAN_COLUMNS)
