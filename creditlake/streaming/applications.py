"""Tables about applications that a stream of loan records keeps up to date.

Each micro-batch appends one row for each of its applications, and readers take the row that counts
among all those of an application: its first record for the daily counts, its latest for the scores.
Which one counts depends on the records alone, so a micro-batch that is appended again after a stop
changes nothing, and the checkpoint is all the progress there is to keep. An update costs as much as
its own records, however large the table has become.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.dates import utc_date
from creditlake.plans.training import SavedState, score_records
from creditlake.schema import LABEL_COLUMN, RECORD_KEY, STATUS_COLUMN

KEY = RECORD_KEY[0]
# Days after an application's own day until its day is closed.
OPEN_DAYS = 10


def arriving_records(spark: SparkSession, landing_dir: str, schema, files_per_trigger: int = 100) -> DataFrame:
    """Loan records of the Parquet files that land in ``landing_dir``, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def append_batches(stream: DataFrame, rows: Callable[[DataFrame], DataFrame], table: str, checkpoint_dir: str) -> None:
    """Append ``rows`` of every micro-batch that has arrived to ``table``, then stop."""

    def append(batch: DataFrame, _: int) -> None:
        rows(batch).write.mode("append").parquet(table)

    stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def first_records(records: DataFrame) -> DataFrame:
    """Each application's record that was received first, of several the one of the lowest batch."""
    order = F.struct("received_at", "batch_id")
    first = records.groupBy(KEY).agg(F.min_by(F.struct("received_at", "batch_id", "applied_at", STATUS_COLUMN), order).alias("first"))
    return first.select(KEY, "first.*")


def count_defaults(spark: SparkSession, table: str) -> DataFrame:
    """``(day, loans, defaults, late)`` from the ``first_records`` appended to ``table``.

    An application counts once, on the UTC day it was made. One that was received after its day was
    closed is late and in neither ``loans`` nor ``defaults``, so these two never change again.
    """
    firsts = first_records(spark.read.parquet(table)).withColumn("day", utc_date(F.col("applied_at")))
    late = utc_date(F.col("received_at")) > F.date_add("day", OPEN_DAYS)
    return firsts.groupBy("day").agg(
        F.count_if(~late).alias("loans"), F.count_if(~late & (F.col(STATUS_COLUMN) == 1)).alias("defaults"), F.count_if(late).alias("late")
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each application's score from the record of its highest batch."""
    columns = [c for c in scores.columns if c != KEY]
    return scores.groupBy(KEY).agg(F.max_by(F.struct(*columns), "batch_id").alias("latest")).select(KEY, "latest.*")


def scored(saved: SavedState | None) -> Callable[[DataFrame], DataFrame]:
    """A function from loan records to their latest scores; without a model these are null."""

    def rows(records: DataFrame) -> DataFrame:
        if saved is None:
            unknown = F.lit(None).cast("double")
            return latest_scores(records.select(*RECORD_KEY, F.col(STATUS_COLUMN).alias(LABEL_COLUMN), unknown.alias("p_default"), unknown.alias("prediction")))
        return latest_scores(score_records(saved, records, [*RECORD_KEY, LABEL_COLUMN]))

    return rows
