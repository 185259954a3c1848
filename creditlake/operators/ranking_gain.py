"""How much better one score ranks outcomes than another, and how sure that is.

The AUC is the mean, over positives, of the share of negatives that each one outscores. Its sampling
error follows from how much these shares vary between rows, so the bounds need no resampling: one
pass of running sums per score gives every row's share.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.operators.cumulative import descending_running_sums
from creditlake.sources.storage import materialize


def _with_share(rows: DataFrame, score: str, positives: int, negatives: int) -> DataFrame:
    """``rows`` with ``won_<score>``: the share of the other class that each ranks right against, ties one half."""
    counts = materialize(rows.groupBy(score).agg(F.sum(F.when(F.col("label") == 0, F.col("rows")).otherwise(0)).alias("neg"), F.sum(F.when(F.col("label") == 1, F.col("rows")).otherwise(0)).alias("pos")))
    sums = descending_running_sums(counts, score, ["neg", "pos"])
    below = (F.lit(negatives) - F.col("cum_neg") + F.col("neg") / 2) / F.lit(negatives)
    above = (F.col("cum_pos") - F.col("pos") / 2) / F.lit(positives)
    shares = sums.select(score, below.alias("_below"), above.alias("_above"))
    return rows.join(shares, score).withColumn(f"won_{score}", F.when(F.col("label") == 1, F.col("_below")).otherwise(F.col("_above"))).drop("_below", "_above")


def ranking_gain(rows: DataFrame, model: str, other: str, confidence: float = 0.95) -> DataFrame:
    """``(ranking, value, lower, upper)``: the AUC of both scores, and ``gain``, the first minus the second.

    ``rows`` have a ``label`` of 0 or 1 and both scores, none missing. ``lower`` and ``upper`` bound
    the central part of the value over samples of the same size. All are null without both labels.
    """
    counted = materialize(rows.groupBy("label", model, other).agg(F.count(F.lit(1)).alias("rows")))
    found = {r.label: r.n for r in counted.groupBy("label").agg(F.sum("rows").alias("n")).collect()}
    schema = "ranking string, value double, lower double, upper double"
    if len(found) < 2:
        return rows.sparkSession.createDataFrame([(name, None, None, None) for name in ("model", other, "gain")], schema)
    size = F.when(F.col("label") == 1, F.lit(float(found[1]))).otherwise(F.lit(float(found[0])))
    shares = _with_share(_with_share(counted, model, found[1], found[0]), other, found[1], found[0])
    values = {"model": F.col(f"won_{model}"), other: F.col(f"won_{other}"), "gain": F.col(f"won_{model}") - F.col(f"won_{other}")}

    def moment(value: Column, power: int) -> Column:
        """The sum over both classes of the class's mean, or of the variance of its mean."""
        return F.sum(F.col("rows") * value / size if power == 1 else F.col("rows") * value * value / (size * size))

    # Both classes have the same mean: the value itself.
    means = shares.agg(*[(moment(v, 1) / 2).alias(name) for name, v in values.items()]).first()
    errors = shares.agg(*[F.sqrt(moment(v - F.lit(means[name]), 2)).alias(name) for name, v in values.items()]).first()
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return rows.sparkSession.createDataFrame([(name, means[name], means[name] - z * errors[name], means[name] + z * errors[name]) for name in values], schema)
