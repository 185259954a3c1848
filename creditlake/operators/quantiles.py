"""Medians for imputation.

Both forms are single aggregates with map-side partial aggregation, so the
shuffle carries one small state per task, never the rows:

* ``lower_median`` is exact: the value at position ceil(n/2) of the sorted
  values (``percentile_disc``). Its state is a count per distinct value, which
  suits a column with few distinct values such as years of employment.
* ``approx_median`` uses a Greenwald-Khanna summary whose size depends only on
  the relative rank error, so it suits any column; with error e it returns an
  observed value whose rank is within e*n of the median rank.

Null and NaN are ignored by both.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.numbers import null_nan

_V = "_median_input"


def _values(df: DataFrame, column: str) -> DataFrame:
    return df.select(null_nan(F.col(column).try_cast("double")).alias(_V))


def lower_median(df: DataFrame, column: str) -> DataFrame:
    """One row: ``n`` values used and their exact lower ``median`` (null when n is 0)."""
    return _values(df, column).agg(
        F.count(_V).alias("n"),
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {_V})").cast("double").alias("median"),
    )


def approx_median(df: DataFrame, column: str, relative_error: float = 0.25) -> DataFrame:
    """One row: ``n`` and an observed value within ``relative_error * n`` ranks of the median."""
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    return _values(df, column).agg(
        F.count(_V).alias("n"),
        F.percentile_approx(_V, 0.5, accuracy).cast("double").alias("median"),
    )


def median_value(df: DataFrame, column: str, relative_error: float = 0.0) -> float | None:
    """The median as a Python number (exact lower median when the error is 0)."""
    frame = lower_median(df, column) if relative_error <= 0 else approx_median(df, column, relative_error)
    row = frame.first()
    return None if row is None or row["median"] is None else float(row["median"])
