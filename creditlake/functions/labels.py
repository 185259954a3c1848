"""Display helpers: class names and metric text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlake.schema import CLASS_NAMES


def class_name(c: Column, names: Mapping[int, str] = CLASS_NAMES) -> Column:
    """Readable name of an integer class; null for a class with no name."""
    pairs = []
    for key, value in sorted(names.items()):
        pairs += [F.lit(int(key)), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), c.cast("int"))


def percent_text(c: Column, decimals: int = 2) -> Column:
    """A share as a percentage, rounded half away from zero: 0.80125 -> '80.13%'; null stays null."""
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f%%", F.round(c * 100, decimals)))


def decimal_text(c: Column, decimals: int = 2) -> Column:
    """A number rounded half away from zero to fixed decimals: 0.7612 -> '0.76'; null stays null."""
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", F.round(c, decimals)))
