"""The Spark CSV parse against a plain Python reading of the same rules."""

from __future__ import annotations

import csv
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from creditlake.plans import layer_jobs

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT_COLUMNS = {"person_age", "loan_status", "cb_person_cred_hist_length"}
TEXT_COLUMNS = {"person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file"}


def python_rows(path: str) -> tuple[list[str], list[list[str | None]]]:
    table = pq.read_table(path).to_pylist()
    table.sort(key=lambda r: (r["file_id"], r["line_no"]))
    header = next(r["line"] for r in table if r["line_no"] == 1).removesuffix("\r")
    names = next(csv.reader([header]))
    rows = []
    for r in table:
        text = r["line"].removesuffix("\r")
        if r["line_no"] == 1 or not text.strip() or text == header:
            continue
        fields = next(csv.reader([text]))[: len(names)]
        fields += [None] * (len(names) - len(fields))
        rows.append([f if f not in ("", None) else None for f in fields])
    return names, rows


def inferred(values: list[str | None]):
    present = [v for v in values if v is not None]
    if present and all(INTEGER.fullmatch(v) and -(2**31) <= int(v) < 2**31 for v in present):
        return int
    if present and all(DECIMAL.fullmatch(v) for v in present):
        return float
    return str


def convert(value: str | None, kind):
    if value is None:
        return None
    if kind is str:
        return value
    text = value.strip()
    if kind is int:
        return int(text) if INTEGER.fullmatch(text) and -(2**31) <= int(text) < 2**31 else None
    return float(text) if DECIMAL.fullmatch(text) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inferred_parse(spark, data_dir, folder):
    names, rows = python_rows(f"{data_dir}/{folder}/intake_lines.parquet")
    kinds = [inferred([r[i] for r in rows]) for i in range(len(names))]
    want = Counter(tuple(convert(v, k) for v, k in zip(r, kinds)) for r in rows)
    df = layer_jobs.csv_scan(spark, f"{data_dir}/{folder}")
    assert df.columns == names
    assert Counter(tuple(r) for r in df.collect()) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_with_schema(spark, data_dir, folder):
    names, rows = python_rows(f"{data_dir}/{folder}/intake_lines.parquet")
    kinds = [int if n in INT_COLUMNS else str if n in TEXT_COLUMNS else float for n in names]
    want = Counter(tuple(convert(v, k) for v, k in zip(r, kinds)) for r in rows)
    df = layer_jobs.csv_scan_with_schema(spark, f"{data_dir}/{folder}")
    assert Counter(tuple(r) for r in df.collect()) == want
