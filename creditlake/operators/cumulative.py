"""Running sums in descending key order without a single-partition window.

An unpartitioned window (``Window.orderBy(...)``) moves every row to one task.
Here rows (already one per distinct key) are cut into range buckets whose
boundaries are computed once on the driver from an approximate quantile summary
and then used as literals, so a retry recomputes the very same buckets. Each
bucket takes its own running sum in a partitioned window, and the totals of the
higher buckets, a table with one row per bucket, are broadcast and added.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _bucketed(df: DataFrame, key: str) -> DataFrame:
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = {c for c in df.approxQuantile(key, probs, 1.0 / (4 * buckets)) if math.isfinite(c)}
    splits = [-math.inf, *sorted(cuts or {0.0}), math.inf]
    ascending = Bucketizer(splits=splits, inputCol=key, outputCol="_asc", handleInvalid="keep")
    top = len(splits) - 2
    return (
        ascending.transform(df)
        .withColumn(_B, (F.lit(top) - F.col("_asc")).cast("int"))
        .drop("_asc")
    )


def descending_running_sums(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    with_next: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows with key >= this row's key.

    ``df`` must hold one row per distinct, non-null key, or one for each key and
    ``by``, whose values are not null and have sums of their own. With ``with_next`` also
    add ``next_<v>``: ``v`` of the row with the next lower key (null for the last).
    """
    b = _bucketed(df, key)
    per_bucket = b.groupBy(*by, _B).agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in values],
        *([F.max_by(v, key).alias(f"_first_{v}") for v in values] if with_next else []),
    )
    # One row per bucket (and group): totals of every higher bucket, and the next bucket's first row.
    order = Window.partitionBy(*by).orderBy(_B)
    offsets = per_bucket.select(
        *by,
        _B,
        *[
            F.coalesce(
                F.sum(f"_tot_{v}").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias(f"_off_{v}")
            for v in values
        ],
        *([F.lead(f"_first_{v}").over(order).alias(f"_nextb_{v}") for v in values] if with_next else []),
    )
    joined = b.join(offsets, [*by, _B])
    within = Window.partitionBy(*by, _B).orderBy(F.desc(key))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {f"cum_{v}": F.sum(v).over(running) + F.col(f"_off_{v}") for v in values}
    if with_next:
        cols.update(
            {f"next_{v}": F.coalesce(F.lead(v).over(within), F.col(f"_nextb_{v}")) for v in values}
        )
    out = joined.withColumns(cols)
    drop = [_B] + [f"_off_{v}" for v in values] + ([f"_nextb_{v}" for v in values] if with_next else [])
    return out.drop(*drop)
