"""Jobs that follow applications: their versions, changes between layers, and the bureau's reports."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.dates import utc_date
from creditlake.functions.numbers import null_nan, strip_space
from creditlake.operators.changes import changes
from creditlake.operators.cleaning import cast_columns
from creditlake.operators.consistency import split_inconsistent
from creditlake.operators.matching import agreeing_pairs
from creditlake.operators.versions import validity_periods, versions_at
from creditlake.plans.layers import build_silver
from creditlake.schema import LOAN_COLUMNS, RECORD_KEY, STATUS_COLUMN
from creditlake.sources.tables import bureau_loans, loan_records, loan_scores

# Columns that a bureau report and a loan record share, in groups that few loans of a day agree in.
# A match may disagree in one column less than there are groups.
MATCH_GROUPS = [
    ["person_income", "person_home_ownership"],
    ["loan_amnt", "loan_grade", "cb_person_cred_hist_length", "cb_person_default_on_file"],
    ["loan_int_rate", "person_emp_length", "person_age", "loan_intent"],
]
MATCH_TEXT = ["person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file"]
MATCH_FRACTIONS = ["person_emp_length", "loan_int_rate"]


def application_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of an application's record with the period in which it was the valid one."""
    return validity_periods(loan_records(spark, root)).select("application_id", "batch_id", "valid_from", "valid_to", *LOAN_COLUMNS)


def stale_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored applications, and whether what was known at scoring time has been corrected since.

    A score is also stale when no record had arrived by then. The outcome is no input of a score.
    """
    scored = loan_scores(spark, root).groupBy("application_id").agg(F.first("scored_at").alias("scored_at"))
    inputs = [c for c in LOAN_COLUMNS if c != STATUS_COLUMN]
    found = versions_at(scored, "scored_at", loan_records(spark, root), inputs)
    unchanged = F.col("batch_then").isNotNull() & F.col("then").eqNullSafe(F.col("now"))
    return found.select("application_id", "scored_at", F.col("batch_then").alias("scored_batch"), F.col("batch_now").alias("current_batch"), (~unchanged).alias("stale"))


def consistent_layer(records: DataFrame, before: datetime.datetime) -> DataFrame:
    """The consistent application records among those received before an instant, as delivered."""
    known = records.where(F.col("received_at") < F.lit(before))
    # What decides between versions is the same in silver; the other columns are kept as delivered.
    own = [*RECORD_KEY, "received_at"]
    delivered = known.withColumn("delivered", F.struct(*[c for c in records.columns if c not in own]))
    kept, _ = split_inconsistent(build_silver(delivered)[0], [*own, "delivered"])
    return kept.select(*[c if c in own else f"delivered.{c}" for c in records.columns])


def layer_changes(spark: SparkSession, root: str, old: int = 2024, new: int = 2025) -> DataFrame:
    """Records to remove from the consistent layer of the start of year ``old``, and to add, to get that of ``new``."""
    records = loan_records(spark, root)
    layers = [consistent_layer(records, datetime.datetime(year, 1, 1, tzinfo=datetime.UTC)) for year in (old, new)]
    return changes(*layers)


def _comparable(rows: DataFrame) -> list[Column]:
    """The shared columns with missing values null and text without case and surrounding space."""
    plain = [c for group in MATCH_GROUPS for c in group if c not in MATCH_TEXT + MATCH_FRACTIONS]
    return [*plain, *[F.lower(strip_space(F.col(c))).alias(c) for c in MATCH_TEXT], *[null_nan(F.col(c)).alias(c) for c in MATCH_FRACTIONS]]


def bureau_match(spark: SparkSession, root: str) -> DataFrame:
    """The application behind each loan that the bureau reports, where one agrees best."""
    reports, records = bureau_loans(spark, root), cast_columns(loan_records(spark, root), [], ["loan_int_rate"])
    reported = reports.select("report_id", F.col("opened_on").alias("day"), *_comparable(reports))
    applied = records.select("application_id", utc_date(F.col("applied_at")).alias("day"), *_comparable(records))
    pairs = agreeing_pairs(reported, applied, MATCH_GROUPS, "day").groupBy("report_id", "application_id").agg(F.max("agreement").alias("agreement"))
    best = pairs.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.max("agreement").alias("agreement"),
        F.max(F.struct("agreement", "application_id")).alias("last"), F.max(F.struct("agreement", -F.col("application_id"))).alias("first"),
    )
    # Only one application has the highest agreement when it is both the first and the last of these.
    alone = F.when(F.col("last.application_id") == -F.col("first.col2"), F.col("last.application_id"))
    matched = reports.select("report_id", F.col("loan_status").alias("bureau_status")).join(best, "report_id", "left")
    return matched.select("report_id", alone.alias("application_id"), F.col("agreement").cast("int").alias("agreement"), F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "bureau_status")
