"""Inspection and data-quality reports over a loan layer.

Schema checks read only the schema; the value reports are one aggregate scan
each, with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.numbers import to_double, to_int


def schema_report(df: DataFrame) -> DataFrame:
    """``(position, name, data_type, nullable)`` per column, from the schema alone."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, name string, data_type string, nullable boolean"
    )


def column_check(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """``(name, present)`` per expected name, in list order; names match exactly."""
    have = set(df.columns)
    return df.sparkSession.createDataFrame(
        [(n, n in have) for n in expected], "name string, present boolean"
    )


class MissingColumnsError(ValueError):
    """A step needs columns that its input does not have."""


def require_columns(df: DataFrame, needed: Sequence[str], step: str = "this step") -> None:
    """Stop before ``step`` runs when any needed column is missing."""
    missing = [n for n in needed if n not in set(df.columns)]
    if missing:
        raise MissingColumnsError(f"{step} needs missing columns {missing}; present: {df.columns}")


def missing_value_report(
    df: DataFrame,
    columns: Sequence[str],
    int_columns: Sequence[str] = (),
    double_columns: Sequence[str] = (),
) -> DataFrame:
    """``(column, rows, nulls, nan, unparseable)`` per column in one scan.

    ``nan`` counts NaN in float and double columns. ``unparseable`` counts text
    values that the silver casts turn into null (``NA``, empty, ``12,5``); it is 0
    for columns that are not cast from text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        dtype = types[c]
        aggs.append(F.count_if(col.isNull()).alias(f"null{i}"))
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            aggs.append(F.count_if(F.isnan(col)).alias(f"nan{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan{i}"))
        if isinstance(dtype, T.StringType) and (c in int_columns or c in double_columns):
            parsed = to_int(col, dtype) if c in int_columns else to_double(col, dtype)
            aggs.append(F.count_if(col.isNotNull() & parsed.isNull()).alias(f"bad{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"bad{i}"))
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', _rows, null{i}, nan{i}, bad{i}" for i, c in enumerate(columns)
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {stack}) as (column, rows, nulls, nan, unparseable)"
    ).select(
        "column",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "nan", "unparseable")],
    )


def default_rate_by_category(df: DataFrame, columns: Sequence[str], status: str = "loan_status") -> DataFrame:
    """``(column, value, loans, defaults, default_rate)`` per value of each column.

    Values are compared exactly as stored and null is a value of its own; rows
    with a null status are left out. One scan: the columns are unpivoted and
    counted per (column, value) with partial aggregation.
    """
    rows = df.where(F.col(status).isNotNull()).select(
        F.col(status).cast("int").alias("_status"), *[F.col(c).cast("string").alias(c) for c in columns]
    )
    long = rows.unpivot(["_status"], list(columns), "column", "value")
    return (
        long.groupBy("column", "value")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("_status") == 1).alias("defaults"),
        )
        .select(
            "column",
            "value",
            F.col("loans").cast("bigint").alias("loans"),
            F.col("defaults").cast("bigint").alias("defaults"),
            (F.col("defaults") / F.col("loans")).alias("default_rate"),
        )
    )


def default_rate_by(df: DataFrame, group: str, status: str = "loan_status") -> DataFrame:
    """``(group, loans, defaults, default_rate)`` per value of one column.

    Rows with a null status are left out. Partial aggregation makes a hot
    value (a branch holding a large share of all loans) cost one counter per task.
    """
    return (
        df.where(F.col(status).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col(status) == 1).alias("defaults"))
        .select(
            group,
            F.col("loans").cast("bigint").alias("loans"),
            F.col("defaults").cast("bigint").alias("defaults"),
            (F.col("defaults") / F.col("loans")).alias("default_rate"),
        )
    )


def arrival_delays(
    df: DataFrame, group: str, applied: str = "applied_at", received: str = "received_at", late_days: float = 20.0
) -> DataFrame:
    """``(group, rows, late_rows, late_share, max_delay_days)`` per value of ``group``.

    The delay is the time from application to arrival, in days; a row is late
    when it arrives more than ``late_days`` after its application.
    """
    delay = (F.unix_micros(F.col(received)) - F.unix_micros(F.col(applied))) / F.lit(86_400_000_000.0)
    return (
        df.select(group, delay.alias("_delay"))
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > late_days).alias("late_rows"),
            F.max("_delay").alias("max_delay_days"),
        )
        .select(
            group,
            F.col("rows").cast("bigint").alias("rows"),
            F.col("late_rows").cast("bigint").alias("late_rows"),
            (F.col("late_rows") / F.col("rows")).alias("late_share"),
            "max_delay_days",
        )
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: row count and two order-insensitive 64-bit row-hash sums.

    Two tables with the same schema are equal as multisets of rows exactly when
    their fingerprints agree, up to a hash collision (two independent 64-bit
    hashes summed as exact decimals). One scan, no shuffle of rows.
    """
    # The hash passes over nulls, so each column also says whether it is null.
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    h1 = F.xxhash64(F.lit("fp1"), *cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("fp2"), *cols).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(h1), F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce(F.sum(h2), F.lit(0).cast("decimal(38,0)")).alias("h2"),
    )


def _shape(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def reconcile(spark: SparkSession, source: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``(exists, rows_source, rows_stored, schema_match, content_match)`` for a written layer."""
    src = fingerprint(source).first()
    if stored is None:
        return spark.createDataFrame(
            [(False, int(src["rows"]), None, False, False)],
            "exists boolean, rows_source bigint, rows_stored bigint, schema_match boolean, content_match boolean",
        )
    schema_match = _shape(source) == _shape(stored)
    dst = fingerprint(stored).first()
    content = schema_match and src["rows"] == dst["rows"] and src["h1"] == dst["h1"] and src["h2"] == dst["h2"]
    return spark.createDataFrame(
        [(True, int(src["rows"]), int(dst["rows"]), schema_match, bool(content))],
        "exists boolean, rows_source bigint, rows_stored bigint, schema_match boolean, content_match boolean",
    )
