"""Versions of an application's record: what was known about it at which time.

An application is delivered again when it was corrected. Its valid record at an instant is the one
from the highest batch among those received by then. Copies within a batch are removed first, so one
application has at most one row per batch left, however often it was delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.schema import RECORD_KEY

KEY, BATCH, RECEIVED = *RECORD_KEY, "received_at"


def validity_periods(records: DataFrame) -> DataFrame:
    """``records`` that were ever valid, with ``valid_from`` and ``valid_to`` (excluded; null: still valid).

    A record that arrives no earlier than one from a higher batch is never valid.
    """
    later = Window.partitionBy(KEY).orderBy(F.col(BATCH).desc()).rowsBetween(Window.unboundedPreceding, -1)
    timed = records.dropDuplicates(RECORD_KEY).withColumns({"valid_from": F.col(RECEIVED), "valid_to": F.min(RECEIVED).over(later)})
    return timed.where("valid_to is null or valid_from < valid_to")


def versions_at(moments: DataFrame, time: str, records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``moments`` (one row per application) with its record valid at ``time`` and its current one.

    ``batch_then`` and ``batch_now`` are null when there is none; ``then`` and ``now`` hold the
    records' ``columns``.
    """
    versions = records.select(*RECORD_KEY, RECEIVED, *columns).dropDuplicates(RECORD_KEY)
    known = F.when(F.col(RECEIVED) <= F.col(time), F.col(BATCH))
    values = F.struct(*columns)
    found = moments.join(versions, KEY, "left").groupBy(*moments.columns)
    return found.agg(F.max(known).alias("batch_then"), F.max(BATCH).alias("batch_now"), F.max_by(values, known).alias("then"), F.max_by(values, BATCH).alias("now"))
