"""Jobs that look at the portfolio as a whole: trends, approval cutoffs, and a test over years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.arrays import entry
from creditlake.functions.dates import utc_date
from creditlake.functions.numbers import null_nan
from creditlake.operators import evaluation
from creditlake.operators.cumulative import descending_running_sums
from creditlake.operators.model import check_binary_labels, fit_logistic, score
from creditlake.plans.layers import build_gold, build_silver, fit_state
from creditlake.schema import LABEL_COLUMN
from creditlake.sources.storage import job_dir, materialize, read_layer, write_layer
from creditlake.sources.tables import loan_records, loan_scores


def cleaned_category(c: Column) -> Column:
    """A category in upper case without white space; UNKNOWN when nothing is left."""
    text = F.upper(F.regexp_replace(c, r"(?U)\s", ""))
    return F.when(F.length(text) > 0, text).otherwise("UNKNOWN")


def portfolio_trends(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Loans, amounts and default rate by month, intent and grade, with subtotals (null: all values).

    Every application counts once, as its latest batch delivered it. The table
    is stored for the reporting tool and returned.
    """
    records = loan_records(spark, root).select("application_id", "batch_id", "applied_at", "loan_intent", "loan_grade", "loan_amnt", "loan_status")
    latest = records.groupBy("application_id").agg(F.max_by(F.struct("applied_at", "loan_intent", "loan_grade", "loan_amnt", "loan_status"), "batch_id").alias("r")).select("r.*")
    loans = latest.select(
        F.trunc(utc_date(F.col("applied_at")), "month").alias("month"), cleaned_category(F.col("loan_intent")).alias("intent"),
        cleaned_category(F.col("loan_grade")).alias("grade"), F.coalesce("loan_amnt", F.lit(0)).cast("bigint").alias("amount"), "loan_status",
    )
    month, intent, grade = (F.col(c) for c in ("month", "intent", "grade"))
    known, defaults = F.count("loan_status"), F.count_if(F.col("loan_status") == 1)
    trends = loans.groupingSets([[month, intent, grade], [month, intent], [month, grade], [month]], month, intent, grade).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount"), known.alias("known"), defaults.alias("defaults"), F.try_divide(defaults, known).alias("default_rate")
    )
    location = out_dir or job_dir(spark, "portfolio_trends", root)
    write_layer(trends, location)
    return read_layer(spark, location)


def approval_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """What approving every application up to each default probability would lend and lose."""
    amounts = loan_records(spark, root).where("loan_amnt is not null").groupBy("application_id").agg(F.max_by("loan_amnt", "batch_id").cast("bigint").alias("amount"))
    scores = loan_scores(spark, root)
    once = scores.groupBy("application_id").agg(F.first(F.struct("label", null_nan(entry(scores["probability"], 2)).alias("cutoff"))).alias("s")).select("application_id", "s.*")
    used = once.where("label is not null and cutoff is not null").join(amounts, "application_id")
    bad = F.col("label") == 1
    columns = {"approved": F.count(F.lit(1)), "defaults": F.count_if(bad), "amount_lent": F.sum("amount"), "amount_defaulted": F.sum(F.when(bad, F.col("amount")).otherwise(0))}
    steps = materialize(used.groupBy("cutoff").agg(*[c.alias(n) for n, c in columns.items()]))
    totals = steps.agg(*[F.sum(n).alias(f"all_{n}") for n in columns])
    sums = descending_running_sums(steps, "cutoff", list(columns)).join(F.broadcast(totals))
    up_to = {n: (F.col(f"all_{n}") - F.col(f"cum_{n}") + F.col(n)).cast("bigint") for n in columns}
    return sums.select(
        "cutoff", up_to["approved"].alias("approved"), (up_to["approved"] / F.col("all_approved")).alias("approved_share"), up_to["defaults"].alias("defaults"),
        (up_to["defaults"] / up_to["approved"]).alias("default_rate"), up_to["amount_lent"].alias("amount_lent"), up_to["amount_defaulted"].alias("amount_defaulted"),
    )


def backtest_by_year(spark: SparkSession, root: str) -> DataFrame:
    """For each year but the first: a model of what was known before it, tested on its applications.

    Fill, vocabularies and model come from the records applied for and received
    before the year. One fit a year; only counts and metrics leave the cluster.
    """
    records = loan_records(spark, root).where("loan_status is not null").withColumn("year", F.year(utc_date(F.col("applied_at")))).withColumn("received", F.year(utc_date(F.col("received_at"))))
    check_binary_labels(records, "loan_status")
    years = sorted(r.year for r in records.select("year").distinct().collect())
    rows, work = [], job_dir(spark, "backtest_by_year", root)
    for year in years[1:]:
        known, later = records.where((F.col("year") < year) & (F.col("received") < year)), records.where(F.col("year") == year)
        outcomes = {r.loan_status: r["count"] for r in known.groupBy("loan_status").count().collect()}
        tested, defaults = later.agg(F.count(F.lit(1)), F.count_if(F.col("loan_status") == 1)).first()
        accuracy = auc = None
        if len(outcomes) == 2:
            fill, vocabulary = fit_state(known)
            training, state = build_gold(build_silver(known, fill=fill)[0], fill, vocabulary)
            write_layer(training.select("features", LABEL_COLUMN), f"{work}/{year}")
            model = fit_logistic(read_layer(spark, f"{work}/{year}"))
            test, _ = build_gold(build_silver(later, fill=fill)[0], fill, vocabulary, encoder=state.encoder)
            scored = materialize(score(model, test, keep=[LABEL_COLUMN]).select(LABEL_COLUMN, "margin", "prediction"))
            accuracy = evaluation.accuracy(scored).first()["accuracy"]
            auc = evaluation.auc_exact(scored, F.col("margin")).first()["auc"]
        rows.append((year, sum(outcomes.values()), tested, defaults, accuracy, auc))
    return spark.createDataFrame(rows, "year int, trained bigint, tested bigint, defaults bigint, accuracy double, auc double")
