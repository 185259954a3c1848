"""Row-preserving cleaning steps: casts, fills, flags and projections.

None of these drops a row; each returns one output row per input row, so they
are all narrow transformations that Spark fuses into the scan's stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.numbers import to_double, to_int, zero_missing
from creditlake.schema import (
    DOUBLE_COLUMNS,
    HOME_OWNER_FLAG,
    HOME_OWNER_VALUES,
    HOUSING_COLUMN,
    HOUSING_FILL,
    INT_COLUMNS,
    ZERO_FILL_COLUMNS,
)


def cast_columns(
    df: DataFrame,
    int_columns: Sequence[str] = INT_COLUMNS,
    double_columns: Sequence[str] = DOUBLE_COLUMNS,
) -> DataFrame:
    """Pin column types in place; text that is not a plain number becomes null.

    To int, fractions are cut toward zero and out-of-range values or NaN become
    null; to double, NaN stays NaN. Columns keep their positions.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {c: to_int(F.col(c), types[c]) for c in int_columns}
    changes.update({c: to_double(F.col(c), types[c]) for c in double_columns})
    return df.withColumns(changes)


def fill_value(df: DataFrame, column: str, value) -> DataFrame:
    """Replace null (and NaN in a fractional column) with ``value``; None fills nothing."""
    if value is None:
        return df
    dtype = df.schema[column].dataType
    c = F.col(column)
    missing = c.isNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        missing = missing | F.isnan(c)
    return df.withColumn(column, F.when(missing, F.lit(value).cast(dtype)).otherwise(c))


def fill_category(df: DataFrame, column: str = HOUSING_COLUMN, value: str = HOUSING_FILL) -> DataFrame:
    """Null category becomes ``value``; every other value is kept exactly."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def membership_flag(
    df: DataFrame,
    column: str = HOUSING_COLUMN,
    values: Iterable[str] = HOME_OWNER_VALUES,
    flag: str = HOME_OWNER_FLAG,
) -> DataFrame:
    """``flag`` is 1 when ``column`` equals one of ``values`` exactly, else 0 (null too)."""
    hit = F.col(column).isin(list(values))
    return df.withColumn(flag, F.when(hit, F.lit(1)).otherwise(F.lit(0)))


def fill_numeric(df: DataFrame, columns: Sequence[str] = ZERO_FILL_COLUMNS) -> DataFrame:
    """Null and NaN in the numeric columns become 0 of each column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: zero_missing(F.col(c), types[c]) for c in columns})


def project_columns(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Keep ``columns`` in the given order, renaming those listed in ``renames``."""
    renames = dict(renames or {})
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])
