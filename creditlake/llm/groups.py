"""Joining rows to facts about their group, however many rows one group has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is dealt out in parts of about one PARTS-th of all rows.
PARTS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str) -> DataFrame:
    """``rows`` with the columns of the row of ``groups`` that has their ``key``, others left out.

    ``groups`` is a stored table with one row per key; ``members`` is its column with the number of
    rows of the group. Only groups above one PARTS-th of all rows are split, so fewer than PARTS + 1
    keys are broadcast and at most 2 * PARTS rows of ``groups`` are added.
    """
    total = groups.agg(F.sum(members)).first()[0] or 1
    cut = groups.withColumn("parts", F.floor(F.col(members) * F.lit(PARTS) / F.lit(total)) + 1)
    large = F.broadcast(cut.where("parts > 1").select(key, "parts"))
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("parts", F.lit(1)))
    dealt = rows.join(large, key, "left").withColumn("part", part).drop("parts")
    copies = cut.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    return dealt.join(copies, [key, "part"]).drop("part")
