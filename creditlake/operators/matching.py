"""Matching rows of two tables that share no key by how many of their columns agree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one table and day that a task compares at once.
ROWS = 200_000
#: Pairs whose columns are compared at once, unless one row has more.
PAIRS = 1 << 20


def value_codes(left: pa.Table, right: pa.Table, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each column as numbers that are equal where the values of both tables are; null is -1."""
    both = pa.concat_tables([left.select(columns), right.select(columns)], promote_options="permissive")
    codes = []
    for name in columns:
        values = both[name].combine_chunks()
        if pa.types.is_floating(values.type):
            values = pc.add(values, 0.0)  # Negative zero becomes zero.
        codes.append(values.dictionary_encode().indices.fill_null(-1).to_numpy())
    return np.array(codes)[:, : len(left)], np.array(codes)[:, len(left) :]


def equal_rows(one: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places at which two sets of codes are equal in all columns and not null."""
    def keys(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero((codes >= 0).all(0))
        key = np.zeros(len(at), np.uint64)
        for column in codes[:, at]:
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64)
        order = np.argsort(key)
        return at[order], key[order]

    (at, key), (places, sorted_keys) = keys(one), keys(other)
    first = np.searchsorted(sorted_keys, key)
    count = np.searchsorted(sorted_keys, key, "right") - first
    done, begin = np.cumsum(count), 0
    while begin < len(at):
        end = max(begin + 1, int(np.searchsorted(done, (done[begin - 1] if begin else 0) + PAIRS, "right")))
        n = count[begin:end]
        yield np.repeat(at[begin:end], n), places[np.arange(n.sum()) + np.repeat(first[begin:end] - np.cumsum(n) + n, n)]
        begin = end


def agreeing_pairs(left: DataFrame, right: DataFrame, groups: Sequence[Sequence[str]], day: str, days: int = 1) -> DataFrame:
    """Pairs at most ``days`` apart that disagree in fewer columns than there are ``groups``.

    ``groups`` deals the compared columns out; with fewer disagreements than groups, one group agrees
    entirely, so pairs are found by equality of the groups and none is missed. Each group
    should hold columns that few rows share. Null equals nothing. ``left`` and ``right`` hold the
    compared columns, the date ``day`` and keys with names of their own; the result has the keys and
    ``agreement``, the number of equal columns. A pair can appear once per group.

    Rows meet by day, so each row of ``right`` is moved once, whatever the number of groups. Days
    with many rows are dealt out to several tasks.
    """
    columns = [c for group in groups for c in group]
    near = left.withColumn(day, F.explode(F.array(*[F.date_add(day, i) for i in range(-days, days + 1)])))
    parts = lambda rows, name: rows.groupBy(day).agg(F.ceil(F.count("*") / ROWS).alias(name))
    shared = F.broadcast(parts(near, "_left_parts").join(parts(right, "_right_parts"), day))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return rows.withColumn("_row", F.xxhash64(*rows.columns)).join(shared, day).withColumn(own, F.pmod("_row", own)).withColumn(other, copies).drop("_row")

    keys = [[f for f in rows.schema.fields if f.name not in (*columns, day)] for rows in (left, right)]

    def compare(one: pa.Table, other: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        codes, others = value_codes(one, other, columns)
        for group in groups:
            chosen = [columns.index(c) for c in group]
            for i, j in equal_rows(codes[chosen], others[chosen]):
                agreement = sum(((a[i] == b[j]) & (a[i] >= 0)).astype(np.int64) for a, b in zip(codes, others))
                enough = agreement > len(columns) - len(groups)
                found.append((i[enough], j[enough], agreement[enough]))
        i, j, agreement = map(np.concatenate, zip(*found))
        pairs = [table[f.name].take(pa.array(at)) for table, at, fields in ((one, i, keys[0]), (other, j, keys[1])) for f in fields]
        return pa.table([*pairs, pa.array(agreement, pa.int32())], names=[*[f.name for fields in keys for f in fields], "agreement"])

    place = [day, "_left_parts", "_right_parts"]
    one, other = dealt(near, "_left_parts", "_right_parts"), dealt(right, "_right_parts", "_left_parts")
    shape = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for fields in keys for f in fields], "agreement int"])
    return one.groupBy(*place).cogroup(other.groupBy(*place)).applyInArrow(compare, shape)
