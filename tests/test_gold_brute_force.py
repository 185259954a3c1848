"""Gold feature vectors against a plain Python reading of the gold rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from creditlake.plans import layer_jobs

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
CATEGORIES = ["loan_intent", "loan_grade", "cb_person_default_on_file"]


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def rate(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if DECIMAL.fullmatch(t) else None


def python_gold(path: str) -> Counter:
    rows = pq.read_table(path).to_pylist()
    emp = sorted(r["person_emp_length"] for r in rows if not missing(r["person_emp_length"]))
    fill = emp[math.ceil(len(emp) / 2) - 1] if emp else None
    vocab = {}
    for c in CATEGORIES:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        vocab[c] = [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))]
    out = Counter()
    for r in rows:
        e = fill if missing(r["person_emp_length"]) else r["person_emp_length"]
        numeric = [
            r["person_age"],
            None if r["person_income"] is None else float(r["person_income"]),
            e,
            None if r["loan_amnt"] is None else float(r["loan_amnt"]),
            rate(r["loan_int_rate"]),
            r["loan_percent_income"],
            r["cb_person_cred_hist_length"],
        ]
        numeric = [0.0 if missing(v) else float(v) for v in numeric]
        housing = r["person_home_ownership"] if r["person_home_ownership"] is not None else "OTHER"
        numeric.append(1.0 if housing in ("OWN", "MORTGAGE") else 0.0)
        blocks = []
        for c in CATEGORIES:
            blocks += [1.0 if r[c] == v else 0.0 for v in vocab[c]]
        out[(r["application_id"], r["batch_id"], tuple(numeric + blocks))] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_vectors(spark, data_dir, folder):
    want = python_gold(f"{data_dir}/{folder}/loan_records.parquet")
    got = layer_jobs.assemble_features(spark, f"{data_dir}/{folder}").collect()
    assert Counter((r.application_id, r.batch_id, tuple(r.features)) for r in got) == want
