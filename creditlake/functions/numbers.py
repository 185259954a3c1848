"""Strict number parsing as column expressions.

Raw loan fields arrive as text with tokens such as ``NA``, ``12,5`` or
``12.5%``. Spark's own string casts accept more than a plain number (Java
suffixes such as ``1.5d``, ``Infinity``) and, with ANSI mode on, fail the whole
job on a bad token. These helpers accept exactly a plain decimal number and
turn anything else into null, all inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def text_to_double(c: Column) -> Column:
    """Double from text holding a plain decimal number after trimming, else null."""
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def text_to_int_strict(c: Column) -> Column:
    """Int from text holding a plain integer in int range after trimming, else null.

    ``31.0`` and ``twenty-five`` both give null: this is the rule for a field read
    against an int schema, where a fraction means the field is not an int.
    """
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))


def to_double(c: Column, source: T.DataType) -> Column:
    """Pin a column to double. Text is parsed strictly; numbers widen; NaN stays NaN."""
    if isinstance(source, T.StringType):
        return text_to_double(c)
    if isinstance(source, _INTEGRAL + _FRACTIONAL):
        return c.cast("double")
    return c.try_cast("double")


def to_int(c: Column, source: T.DataType) -> Column:
    """Pin a column to int, cutting fractions toward zero.

    Text goes through the strict decimal parse first, so ``1e2`` gives 100 and
    ``NA`` gives null. Out-of-range values and NaN give null instead of wrapping
    around or failing the job.
    """
    if isinstance(source, T.IntegerType):
        return c
    if isinstance(source, T.StringType):
        return text_to_double(c).try_cast("int")
    if isinstance(source, (T.ByteType, T.ShortType)):
        return c.cast("int")
    if isinstance(source, T.LongType):
        return c.try_cast("int")
    if isinstance(source, _FRACTIONAL):
        return c.cast("double").try_cast("int")
    return c.try_cast("int")


def null_nan(c: Column) -> Column:
    """NaN becomes null, so that SQL aggregates and percentiles skip it."""
    return F.when(~F.isnan(c), c)


def zero_missing(c: Column, source: T.DataType) -> Column:
    """Null, and NaN for fractional types, become 0 of the column's type."""
    if isinstance(source, (T.FloatType, T.DoubleType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(source)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(source))
