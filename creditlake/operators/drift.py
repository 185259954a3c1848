"""Whether new values still resemble all earlier ones, from one small sketch a month.

A month's values are summarised once by a quantile sketch that can be merged. Each month is compared
with the merged sketches of the months before it, so no record is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.numbers import null_nan

# Ranks are within 0.3% of the values at this size, and a sketch stays near 15 kB.
SKETCH_SIZE = 1000
# Points by which two distributions are compared; each stands for an equal share of the values.
POINTS = 500


def monthly_sketches(rows: DataFrame, month: Column, columns: Sequence[str]) -> DataFrame:
    """``(month, column, n, sketch)`` for every month with rows; null and NaN are left out."""
    long = rows.select(month.alias("month"), *[null_nan(F.col(c).cast("double")).alias(c) for c in columns]).unpivot("month", list(columns), "column", "value")
    return long.groupBy("month", "column").agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def drift(sketches: DataFrame) -> DataFrame:
    """``(month, column, n, median, distance)`` from ``monthly_sketches``.

    ``distance`` is the largest difference between the share of the month's values and of all
    earlier values up to any number, within 0.01. It is null when either side has no values.
    """
    before = Window.partitionBy("column").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    both = sketches.withColumns({"earlier": F.kll_merge_agg_double("sketch").over(before), "n_earlier": F.coalesce(F.sum("n").over(before), F.lit(0))})
    ranks = F.lit([(i + 0.5) / POINTS for i in range(POINTS)])

    def points(sketch: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))

    median = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    summary = both.select("month", "column", "n", median.alias("median"))
    compared = both.where("n > 0 and n_earlier > 0").select("month", "column", F.explode(F.concat(
        F.transform(points("sketch", "n"), lambda x: F.struct(x.alias("x"), F.lit(1).alias("share"))),
        F.transform(points("earlier", "n_earlier"), lambda x: F.struct(x.alias("x"), F.lit(-1).alias("share"))),
    )).alias("p"))
    steps = compared.groupBy("month", "column", "p.x").agg(F.sum("p.share").alias("step"))
    gap = F.sum("step").over(Window.partitionBy("month", "column").orderBy("x"))
    largest = steps.withColumn("gap", F.abs(gap)).groupBy("month", "column").agg((F.max("gap") / POINTS).alias("distance"))
    return summary.join(largest, ["month", "column"], "left")
