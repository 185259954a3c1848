"""Box-plot statistics (Tukey) per group, on all rows.

One pass over the data builds a value histogram per (variable, group): rows
are counted per distinct value with map-side combine, so a hot group costs one
counter per distinct value per task. Quartiles (linear interpolation between
sorted values, position p*(n-1)), fences (Q1 - 1.5 IQR, Q3 + 1.5 IQR) and
whiskers come from that histogram, the quartiles from its running sums; outlier
rows come from a join of the data with the per-group whiskers.

Whiskers: the lower one is the smallest value at or above the lower fence but
never above Q1; the upper one the largest at or below the upper fence but never
below Q3. Outliers lie strictly beyond the whiskers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions.numbers import null_nan
from creditlake.operators.cumulative import descending_running_sums
from creditlake.sources.storage import materialize

VARIABLE = "variable"
VALUE = "value"


def long_values(df: DataFrame, columns: Sequence[str], group: str, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., group, variable, value)``, one row per input row and column; null values left out."""
    long = df.select(*keep, group, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [*keep, group], list(columns), VARIABLE, VALUE
    )
    return long.withColumn(VALUE, null_nan(F.col(VALUE))).where(
        F.col(VALUE).isNotNull() & F.col(group).isNotNull()
    )


def histogram(long: DataFrame, group: str) -> DataFrame:
    """``(variable, group, value, freq)``, computed once: all statistics are taken from it."""
    return materialize(long.groupBy(VARIABLE, group, VALUE).agg(F.count(F.lit(1)).alias("freq")))


def box_stats_from_histogram(hist: DataFrame, group: str) -> DataFrame:
    """Per (variable, group): n, mean, q1, median, q3, whiskers and outlier count."""
    totals = hist.groupBy(VARIABLE, group).agg(
        F.sum("freq").alias("n"), (F.sum(F.col(VALUE) * F.col("freq")) / F.sum("freq")).alias("mean")
    )
    sums = descending_running_sums(hist, VALUE, ["freq"], by=[VARIABLE, group]).join(totals, [VARIABLE, group])
    # Rows up to and with each value, in ascending order.
    up_to = F.col("n") - F.col("cum_freq") + F.col("freq")

    def at(position: Column) -> Column:
        return F.min(F.when(up_to > position, F.col(VALUE)))

    def quantile(p: float) -> Column:
        place = (F.col("n") - 1) * F.lit(p)
        low = at(F.floor(place))
        return low + (at(F.ceil(place)) - low) * F.first(place - F.floor(place))

    quart = sums.groupBy(VARIABLE, group).agg(
        F.first("n").cast("bigint").alias("n"),
        F.first("mean").alias("mean"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = quart.withColumns({"_lf": F.col("q1") - 1.5 * iqr, "_uf": F.col("q3") + 1.5 * iqr})
    v, freq = F.col(VALUE), F.col("freq")
    # One pass over the histogram gives the whisker ends and, for both ways a
    # whisker can fall (at a data value or held at the box edge), the counts
    # of values beyond it.
    ends = (
        hist.join(fenced.select(VARIABLE, group, "q1", "q3", "_lf", "_uf"), [VARIABLE, group])
        .groupBy(VARIABLE, group)
        .agg(
            F.min(F.when(v >= F.col("_lf"), v)).alias("_lo"),
            F.max(F.when(v <= F.col("_uf"), v)).alias("_hi"),
            F.sum(F.when(v < F.col("_lf"), freq).otherwise(0)).alias("_below_fence"),
            F.sum(F.when(v < F.col("q1"), freq).otherwise(0)).alias("_below_box"),
            F.sum(F.when(v > F.col("_uf"), freq).otherwise(0)).alias("_above_fence"),
            F.sum(F.when(v > F.col("q3"), freq).otherwise(0)).alias("_above_box"),
        )
    )
    low_at_data = F.col("_lo").isNotNull() & (F.col("_lo") <= F.col("q1"))
    high_at_data = F.col("_hi").isNotNull() & (F.col("_hi") >= F.col("q3"))
    outliers = F.when(low_at_data, F.col("_below_fence")).otherwise(F.col("_below_box")) + F.when(
        high_at_data, F.col("_above_fence")
    ).otherwise(F.col("_above_box"))
    return fenced.join(ends, [VARIABLE, group], "left").select(
        VARIABLE,
        group,
        "n",
        "mean",
        "q1",
        "median",
        "q3",
        F.when(low_at_data, F.col("_lo")).otherwise(F.col("q1")).alias("lower_whisker"),
        F.when(high_at_data, F.col("_hi")).otherwise(F.col("q3")).alias("upper_whisker"),
        F.coalesce(outliers, F.lit(0)).cast("bigint").alias("outliers"),
    )


def box_stats(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Box statistics of each column per group value (rows with a null group left out)."""
    return box_stats_from_histogram(histogram(long_values(df, columns, group), group), group)


def box_outliers(df: DataFrame, columns: Sequence[str], group: str, keep: Sequence[str] = ()) -> DataFrame:
    """The rows whose value lies strictly beyond its group's whiskers, one per row and column."""
    long = long_values(df, columns, group, keep)
    stats = box_stats_from_histogram(histogram(long, group), group)
    fences = stats.select(VARIABLE, group, "lower_whisker", "upper_whisker")
    return (
        # One row per variable and group: joined by key, a group's rows would all be sorted in one task.
        long.join(F.broadcast(fences), [VARIABLE, group])
        .where((F.col(VALUE) < F.col("lower_whisker")) | (F.col(VALUE) > F.col("upper_whisker")))
        .select(VARIABLE, group, VALUE, *keep)
    )
