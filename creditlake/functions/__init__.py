"""Column expressions used across the operators."""

from creditlake.functions.arrays import as_array, entry, margin, positive_probability
from creditlake.functions.labels import class_name, decimal_text, percent_text
from creditlake.functions.numbers import (
    null_nan,
    strip_space,
    text_to_double,
    text_to_int_strict,
    to_double,
    to_int,
    zero_missing,
)

__all__ = [
    "as_array",
    "class_name",
    "decimal_text",
    "entry",
    "margin",
    "null_nan",
    "percent_text",
    "positive_probability",
    "strip_space",
    "text_to_double",
    "text_to_int_strict",
    "to_double",
    "to_int",
    "zero_missing",
]
