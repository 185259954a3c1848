"""CSV parsing over a table of text lines.

Raw files often land as lines in a table (one row per line, with the file and
line number) or as text files read line by line. Parsing them with DataFrame
expressions keeps the work distributed line by line: the only global steps are
finding the header (one distinct value) and, when types are inferred, a
one-row aggregate that decides each column's type.

Rules, applied to every file:

* a line ending in a carriage return ends there;
* line 1 names the columns; blank lines and lines equal to the header are not data;
* fields split at commas, a double-quoted field loses its quotes, an empty field
  is null, missing trailing fields are null and extra fields are dropped
  (Spark's CSV parser through ``from_csv``);
* inferred types: int when every non-null field is an integer in int range,
  double when every one is a decimal number, otherwise string (also for a
  column with no values at all);
* against a given schema, a field that does not parse as its column's type is
  null and the other fields of the row are kept.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.numbers import (
    PLAIN_DECIMAL,
    PLAIN_INTEGER,
    text_to_double,
    text_to_int_strict,
)

TEXT = "_text"


def strip_line_end(c: Column) -> Column:
    """Drop the carriage return of a CRLF line ending."""
    return F.regexp_replace(c, "\r$", "")


def header_fields(header: str) -> list[str]:
    """Column names from a header line."""
    return next(csv.reader([header]))


def find_header(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> str:
    """The header text shared by all files (line 1 of each).

    Raises when there is no header or when files disagree on it: rows of files
    with different layouts cannot be put in one table by position.
    """
    found = (
        lines.where(F.col(line_no_col) == 1)
        .select(strip_line_end(F.col(line_col)).alias("h"))
        .distinct()
        .limit(2)
        .collect()
    )
    if not found:
        raise ValueError("no header line (line 1) in the input")
    if len(found) > 1:
        raise ValueError(f"files disagree on their header: {found[0].h!r} vs {found[1].h!r}")
    return found[0].h


def data_lines(
    lines: DataFrame,
    header: str,
    line_col: str = "line",
    line_no_col: str | None = "line_no",
) -> DataFrame:
    """Lines that carry data, with the cleaned text in ``_text``."""
    out = lines.withColumn(TEXT, strip_line_end(F.col(line_col)))
    cond = ~F.col(TEXT).rlike(r"^\s*$") & (F.col(TEXT) != F.lit(header))
    if line_no_col is not None:
        cond = cond & (F.col(line_no_col) != 1)
    return out.where(cond)


def split_fields(data: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Split ``_text`` into one string column per name (CSV quoting honoured)."""
    ddl = ", ".join(f"`{n}` string" for n in names)
    parsed = F.from_csv(F.col(TEXT), ddl, {"mode": "PERMISSIVE"}).alias("_row")
    cols = [F.col(k) for k in (keep or [])]
    return data.select(*cols, parsed).select(*(keep or []), *[F.col("_row")[n].alias(n) for n in names])


def infer_types(fields: DataFrame, names: list[str]) -> dict[str, T.DataType]:
    """Decide int, double or string for each column in one aggregate pass."""
    aggs = []
    for i, n in enumerate(names):
        f = F.col(n)
        aggs += [
            F.count(f).alias(f"n{i}"),
            F.bool_and(f.isNull() | (f.rlike(PLAIN_INTEGER) & f.try_cast("int").isNotNull())).alias(f"i{i}"),
            F.bool_and(f.isNull() | f.rlike(PLAIN_DECIMAL)).alias(f"d{i}"),
        ]
    row = fields.agg(*aggs).first()
    types: dict[str, T.DataType] = {}
    for i, n in enumerate(names):
        if row[f"n{i}"] and row[f"i{i}"]:
            types[n] = T.IntegerType()
        elif row[f"n{i}"] and row[f"d{i}"]:
            types[n] = T.DoubleType()
        else:
            types[n] = T.StringType()
    return types


def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.IntegerType):
        return text_to_int_strict(c)
    if isinstance(dtype, T.DoubleType):
        return text_to_double(c)
    return c.try_cast(dtype)


def parse_lines(
    lines: DataFrame,
    schema: T.StructType | None = None,
    *,
    line_col: str = "line",
    line_no_col: str = "line_no",
    keep: list[str] | None = None,
    header: str | None = None,
) -> DataFrame:
    """Parse a table of CSV lines into typed rows.

    ``lines`` has one row per line with its line number within its file. Without
    ``schema`` the column types are inferred over all files; with it, fields are
    read against the given types and nothing is inferred. ``keep`` lists input
    columns (such as the file name) carried to the output ahead of the fields.
    """
    header = header if header is not None else find_header(lines, line_no_col, line_col)
    names = header_fields(header)
    fields = split_fields(data_lines(lines, header, line_col, line_no_col), names, keep)
    keep = keep or []
    if schema is None:
        types = infer_types(fields, names)
        return fields.select(
            *keep,
            *[
                (F.col(n).try_cast(types[n]) if not isinstance(types[n], T.StringType) else F.col(n)).alias(n)
                for n in names
            ],
        )
    by_name = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in names if n not in by_name]
    if missing:
        raise ValueError(f"header columns not in the given schema: {missing}")
    return fields.select(*keep, *[_typed(F.col(n), by_name[n]).alias(n) for n in names])


def problems(lines: DataFrame, schema: T.StructType, key: list[str], line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """What reading ``lines`` against ``schema`` loses or pads, one row per problem of a data line.

    ``key`` columns, then ``problem``: ``short`` or ``long`` for a line with too few or too many
    fields (``value`` is the line), ``unusable`` for a field that does not parse (``column`` and
    ``value`` name it).
    """
    header = find_header(lines, line_no_col, line_col)
    names = header_fields(header)
    by_name = {f.name: f.dataType for f in schema.fields}
    data = data_lines(lines, header, line_col, line_no_col)
    fields = F.length(F.regexp_replace(F.regexp_replace(F.col(TEXT), '"[^"]*"', ""), "[^,]", "")) + 1
    size = F.when(fields < len(names), F.lit("short")).when(fields > len(names), F.lit("long"))
    row = lambda problem, column, value: F.struct(problem.alias("problem"), column.alias("column"), value.alias("value"))
    no_column = F.lit(None).cast("string")
    found = [
        F.when(F.col(n).isNotNull() & _typed(F.col(n), by_name[n]).isNull(), row(F.lit("unusable"), F.lit(n), F.col(n)))
        for n in names
    ] + [F.when(F.col("_size").isNotNull(), row(F.col("_size"), no_column, F.col("_line")))]
    split = split_fields(data.withColumn("_size", size).withColumn("_line", F.col(TEXT)), names, [*key, "_size", "_line"])
    return split.select(*key, F.explode(F.filter(F.array(*found), lambda p: p.isNotNull())).alias("p")).select(*key, "p.*")


def read_csv_files(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files by the rules of ``parse_lines``, however large; a missing path raises.

    The first line of every file is its header; all files must have the same one.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    placed = lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    first = placed.where("block = 0").groupBy("file").agg(F.min_by("line", "place").alias("line"))
    header = find_header(first.withColumn("line_no", F.lit(1)))
    return parse_lines(placed, schema, line_no_col=None, header=header)
