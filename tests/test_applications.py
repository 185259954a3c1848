"""Versions, changes and matches on rows that the shared tables don't have."""

from __future__ import annotations

import datetime
import random

import pytest

from creditlake.operators import matching
from creditlake.operators.changes import changes
from creditlake.operators.matching import agreeing_pairs
from creditlake.operators.versions import validity_periods, versions_at


def at(hour: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1, hour, tzinfo=datetime.UTC)


def test_versions_that_arrive_out_of_order(spark):
    rows = [(1, 10, at(1), 5.0), (1, 10, at(1), 5.0), (1, 30, at(3), float("nan")), (1, 20, at(4), 1.0), (1, 25, at(3), 2.0), (1, 40, at(9), float("nan")), (2, 10, at(2), None)]
    records = spark.createDataFrame(rows, "application_id long, batch_id long, received_at timestamp, x double")
    found = {(r.application_id, r.batch_id, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in validity_periods(records).collect()}
    assert found == {(1, 10, 1, 3), (1, 30, 3, 9), (1, 40, 9, None), (2, 10, 2, None)}
    moments = spark.createDataFrame([(1, at(8)), (2, at(1)), (3, at(1))], "application_id long, time timestamp")
    got = {r.application_id: r for r in versions_at(moments, "time", records, ["x"]).withColumn("same", versions_equal()).collect()}
    assert [(got[i].batch_then, got[i].batch_now, got[i].same) for i in (1, 2, 3)] == [(30, 40, True), (None, 10, False), (None, None, True)]


def versions_equal():
    from pyspark.sql import functions as F

    return F.col("then").eqNullSafe(F.col("now"))


@pytest.mark.parametrize("seed", range(3))
def test_changes_turn_the_old_table_into_the_new_one(spark, seed):
    draw = random.Random(seed)
    old, new = ([(draw.choice([None, 1, 2]), draw.choice([None, float("nan"), 0.5]), draw.choice("ab")) for _ in range(40)] for _ in range(2))
    tables = [spark.createDataFrame(rows, "a int, b double, change_ string") for rows in (old, new)]
    found = changes(*tables)
    removed, added = (found.where(f"change = '{c}'").drop("change") for c in ("removed", "added"))
    patched = tables[0].exceptAll(removed).unionAll(added)
    assert patched.exceptAll(tables[1]).count() == tables[1].exceptAll(patched).count() == 0
    assert removed.intersect(added).count() == 0 and changes(tables[0], tables[0]).count() == 0


def test_agreeing_pairs_equal_a_comparison_of_all(spark):
    draw, columns = random.Random(1), ["a", "b", "c", "d", "e"]
    one, other = ([(i, datetime.date(2024, 1, draw.randint(1, 6)), *[draw.choice([None, 1, 1, 1, 2]) for _ in columns]) for i in range(120)] for _ in range(2))
    shape = "day date, a int, b int, c int, d int, e int"
    found = agreeing_pairs(spark.createDataFrame(one, f"left long, {shape}"), spark.createDataFrame(other, f"right long, {shape}"), [["a", "b"], ["c"], ["d", "e"]], "day").distinct().collect()
    expected = {(a[0], b[0], n) for a in one for b in other for n in [sum(x is not None and x == y for x, y in zip(a[2:], b[2:]))] if n >= 3 and abs((a[1] - b[1]).days) <= 1}
    assert {(r.left, r.right, r.agreement) for r in found} == expected and expected


def test_agreeing_pairs_deal_out_days_with_many_rows(spark, monkeypatch):
    monkeypatch.setattr(matching, "ROWS", 7)
    monkeypatch.setattr(matching, "PAIRS", 5)
    draw = random.Random(2)
    one, other = ([(i, datetime.date(2024, 1, 1 + (i % 9 == 0)), draw.choice([None, -0.0, 0.0, 1.5]), draw.choice([None, "x", "y"])) for i in range(60)] for _ in range(2))
    other.append((60, None, 0.0, "x"))
    found = agreeing_pairs(spark.createDataFrame(one, "left long, day date, a double, b string"), spark.createDataFrame(other, "right long, day date, a double, b string"), [["a"], ["b"]], "day", days=0).distinct().collect()
    expected = {(a[0], b[0], n) for a in one for b in other if a[1] == b[1] for n in [sum(x is not None and x == y for x, y in zip(a[2:], b[2:]))] if n}
    assert sorted((r.left, r.right, r.agreement) for r in found) == sorted(expected) and expected
