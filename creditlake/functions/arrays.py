"""Access to class-probability pairs and margins stored as arrays or ML vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_array(df: DataFrame, name: str) -> Column:
    """The column as ``array<double>``, converting an ML vector when needed."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.ArrayType):
        return F.col(name).cast("array<double>")
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(name))


def entry(c: Column, position: int) -> Column:
    """Entry ``position`` (counted from one) of an array, null when it is too short."""
    return F.try_element_at(c, F.lit(position))


def positive_probability(df: DataFrame, name: str = "probability") -> Column:
    """P(default): the second entry of a probability pair, null when absent."""
    return entry(as_array(df, name), 2)


def margin(df: DataFrame, name: str = "raw_prediction") -> Column:
    """The margin w.x + b: the second entry of a raw-prediction pair."""
    return entry(as_array(df, name), 2)
