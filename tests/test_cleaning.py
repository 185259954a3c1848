"""Casts, fills, flags and the silver/gold rules on small hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlake.functions.numbers import text_to_double, text_to_int_strict, to_double, to_int
from creditlake.operators import cleaning, quantiles
from creditlake.operators.encoding import feature_names
from creditlake.plans.layers import build_gold, build_silver
from creditlake.schema import LOAN_COLUMNS


def test_text_to_double_accepts_only_plain_numbers(spark):
    cases = {
        "11.49": 11.49,
        " 11.49": 11.49,
        "11.49\t": 11.49,
        "1.1490e1": 11.49,
        "+3": 3.0,
        "-2.5": -2.5,
        ".5": 0.5,
        "7.": 7.0,
        "NA": None,
        "": None,
        "12,5": None,
        "12.5%": None,
        "1.5d": None,
        "Infinity": None,
        "NaN": None,
        "abc": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", text_to_double(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_cast_to_int_truncates_and_nulls_out_of_range(spark):
    text = spark.createDataFrame([("25.7",), ("abc",), ("1e2",), ("-3.9",), ("3000000000",), (None,)], "s string")
    got = [r.v for r in text.select(to_int(F.col("s"), text.schema["s"].dataType).alias("v")).collect()]
    assert got == [25, None, 100, -3, None, None]

    big = spark.createDataFrame([(3000000000,), (7,)], "b bigint")
    assert [r.v for r in big.select(to_int(F.col("b"), big.schema["b"].dataType).alias("v")).collect()] == [None, 7]

    dbl = spark.createDataFrame([(float("nan"),), (25.7,), (-0.5,)], "d double")
    assert [r.v for r in dbl.select(to_int(F.col("d"), dbl.schema["d"].dataType).alias("v")).collect()] == [
        None,
        25,
        0,
    ]
    kept = [r.v for r in dbl.select(to_double(F.col("d"), dbl.schema["d"].dataType).alias("v")).collect()]
    assert math.isnan(kept[0]) and kept[1:] == [25.7, -0.5]


def test_strict_int_rejects_fractions(spark):
    df = spark.createDataFrame([("31",), ("31.0",), ("twenty-five",), (" 42 ",), ("NA",)], "s string")
    assert [r.v for r in df.select(text_to_int_strict(F.col("s")).alias("v")).collect()] == [31, None, None, 42, None]


# Six hand-made loan rows covering nulls, a lower-case housing value and a null label.
ROWS = [
    (1, 25, 50000, "RENT", 1.0, "EDUCATION", "B", 5000, "11.5", 0, 0.1, "N", 3),
    (2, 40, 80000, "OWN", 10.0, "EDUCATION", "A", 8000, "7.0", 0, 0.1, "N", 12),
    (3, 31, 40000, "MORTGAGE", None, "PERSONAL", "B", 12000, None, 1, 0.3, "Y", 5),
    (4, None, 30000, None, 2.0, "DEBTCONSOLIDATION", "G", 15000, "20.0", 1, 0.5, "Y", 2),
    (5, 52, None, "own", 4.0, None, "A", 2000, "6.5", 0, None, "N", None),
    (6, 28, 60000, "OTHER", None, "PERSONAL", "A", 6000, "9.0", None, 0.1, "N", 4),
]
SCHEMA = (
    "application_id bigint, person_age int, person_income bigint, person_home_ownership string, "
    "person_emp_length double, loan_intent string, loan_grade string, loan_amnt int, loan_int_rate string, "
    "loan_status int, loan_percent_income double, cb_person_default_on_file string, "
    "cb_person_cred_hist_length int"
)


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_lower_median_and_fill(records):
    assert quantiles.median_value(records, "person_emp_length") == 2.0
    silver, fill = build_silver(records)
    assert fill == 2.0
    got = {r.application_id: r.person_emp_length for r in silver.collect()}
    assert got[3] == 2.0 and got[6] == 2.0 and got[1] == 1.0


def test_fills_are_idempotent(records):
    once = cleaning.fill_numeric(cleaning.cast_columns(records))
    twice = cleaning.fill_numeric(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    cat = cleaning.fill_category(records)
    assert cat.where(F.col("person_home_ownership").isNull()).count() == 0


def test_membership_flag_is_exact(records):
    flagged = cleaning.membership_flag(records)
    got = [r.is_home_owner for r in flagged.orderBy("application_id").collect()]
    assert got == [0, 1, 1, 0, 0, 0]


def test_gold_vector_slots_and_values(records):
    silver, fill = build_silver(records)
    gold, state = build_gold(silver, fill, keep=["application_id"])
    assert state.vocabulary.labels["loan_intent"] == ["EDUCATION", "PERSONAL", "DEBTCONSOLIDATION"]
    assert state.vocabulary.labels["loan_grade"] == ["A", "B", "G"]
    assert state.vocabulary.labels["cb_person_default_on_file"] == ["N", "Y"]
    names = [n for _, n, _ in feature_names(gold)]
    assert len(names) == 16
    assert names[8:11] == ["loan_intent_vec_EDUCATION", "loan_intent_vec_PERSONAL", "loan_intent_vec_DEBTCONSOLIDATION"]
    rows = {
        r.application_id: (r.f, r.label)
        for r in gold.select("application_id", vector_to_array("features").alias("f"), "label").collect()
    }
    assert rows[3][0] == [31, 40000, 2, 12000, 0, 0.3, 5, 1, 0, 1, 0, 0, 1, 0, 0, 1]
    assert rows[5][0] == [52, 0, 4, 2000, 6.5, 0, 0, 0, 0, 0, 0, 1, 0, 0, 1, 0]
    assert rows[6][1] is None
    assert gold.count() == len(ROWS)


def test_unseen_category_gives_zero_block(spark, records):
    silver, fill = build_silver(records)
    _, state = build_gold(silver, fill)
    fresh = spark.createDataFrame([(7, 30, 1000, "RENT", 1.0, "VENTURE", "Z", 100, "5", 0, 0.1, "Q", 2)], SCHEMA)
    new_silver, _ = build_silver(fresh, fill=state.fill)
    gold, _ = build_gold(new_silver, state.fill, vocabulary=state.vocabulary)
    vec = gold.select(vector_to_array("features").alias("f")).first().f
    assert vec[8:] == [0.0] * 8


def test_silver_keeps_every_row_and_column(records):
    silver, _ = build_silver(records)
    assert silver.columns == records.columns
    assert silver.count() == records.count()
    assert set(LOAN_COLUMNS) <= set(silver.columns)
