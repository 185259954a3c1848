"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows to take from ``old`` (``change`` removed) and to add to it (added) to get ``new``.

    Both have the same columns. Rows are compared as a whole, null and NaN equal to themselves, and a
    row that one table holds more often appears that many times. Rows are counted before they are
    shuffled, and no key is needed.
    """
    sides = old.withColumn("_count", F.lit(-1)).unionByName(new.withColumn("_count", F.lit(1)))
    surplus = sides.groupBy(*old.columns).agg(F.sum("_count").alias("_count")).where("_count <> 0")
    change = F.when(F.col("_count") < 0, "removed").otherwise("added")
    return surplus.select(F.explode(F.array_repeat(change, F.abs("_count").cast("int"))).alias("change"), *old.columns)
