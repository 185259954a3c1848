"""Property tests of the strict number parsing against Python's own parsing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlake.functions.numbers import text_to_double, text_to_int_strict

digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
sign = st.sampled_from(["", "+", "-"])
space = st.sampled_from(["", " ", "  ", "\t"])


@st.composite
def plain_decimal(draw) -> str:
    whole = draw(digits)
    frac = draw(st.one_of(st.just(""), digits.map(lambda d: "." + d)))
    exp = draw(st.one_of(st.just(""), st.tuples(st.sampled_from(["e", "E"]), sign, digits).map("".join)))
    return draw(space) + draw(sign) + whole + frac + exp[:4] + draw(space)


junk = st.sampled_from(["%", ",5", "d", "x", " 1", "NA", "..", "e"])


@settings(max_examples=5, deadline=None)
@given(st.lists(plain_decimal(), min_size=1, max_size=200), st.lists(st.tuples(plain_decimal(), junk), max_size=50))
def test_plain_decimals_parse_like_python(spark, good, bad):
    rows = [(s, float(s)) for s in good] + [(s.strip() + j, None) for s, j in bad]
    df = spark.createDataFrame(rows, "s string, want double")
    got = df.select("want", text_to_double(F.col("s")).alias("got")).collect()
    assert all(r.got == r.want for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(space, sign, digits, space).map("".join), min_size=1, max_size=200))
def test_plain_integers_parse_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(text_to_int_strict(F.col("s")).alias("v")).collect()]
    assert got == [int(v) if -(2**31) <= int(v) < 2**31 else None for v in values]
