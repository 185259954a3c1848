"""CSV parsing over a table of lines: headers, blanks, quotes, ragged rows, types."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from creditlake.sources.csv_text import parse_lines

HEADER = "a,b,c,d"
# Two made-up files: a CRLF file and one with a repeated header, a blank line,
# a quoted field, a short row and a row with extra fields.
LINES = [
    (1, 1, HEADER + "\r"),
    (1, 2, "1,2.5,x,7\r"),
    (1, 3, "2,3,\"y\",\r"),
    (2, 1, HEADER),
    (2, 2, "3,1e1,z,8"),
    (2, 3, ""),
    (2, 4, HEADER),
    (2, 5, "4,NA"),
    (2, 6, "5,6,w,9,EXTRA,more"),
    (2, 7, "5,6,w,9,EXTRA,more"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_id bigint, line_no int, line string")


def test_inferred_types_and_rows(lines):
    df = parse_lines(lines)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [
        ("a", T.IntegerType()),
        ("b", T.StringType()),
        ("c", T.StringType()),
        ("d", T.IntegerType()),
    ]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        (1, "2.5", "x", 7),
        (2, "3", "y", None),
        (3, "1e1", "z", 8),
        (4, "NA", None, None),
        (5, "6", "w", 9),
        (5, "6", "w", 9),
    ]


def test_given_schema_nulls_bad_fields_only(lines):
    schema = T.StructType(
        [
            T.StructField("a", T.IntegerType()),
            T.StructField("b", T.DoubleType()),
            T.StructField("c", T.StringType()),
            T.StructField("d", T.IntegerType()),
        ]
    )
    rows = sorted(tuple(r) for r in parse_lines(lines, schema, keep=["file_id"]).collect())
    assert rows == [
        (1, 1, 2.5, "x", 7),
        (1, 2, 3.0, "y", None),
        (2, 3, 10.0, "z", 8),
        (2, 4, None, None, None),
        (2, 5, 6.0, "w", 9),
        (2, 5, 6.0, "w", 9),
    ]


def test_headers_must_agree(spark):
    df = spark.createDataFrame([(1, 1, "a,b"), (2, 1, "a,c")], "file_id bigint, line_no int, line string")
    with pytest.raises(ValueError):
        parse_lines(df)


def test_missing_table_raises(spark, tmp_path):
    from creditlake.sources.tables import intake_lines

    with pytest.raises(FileNotFoundError):
        intake_lines(spark, str(tmp_path))
