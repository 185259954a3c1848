"""Nearest neighbours against brute force, with several shards, equal vectors and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlake.llm import graph_search


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD", 700)
    monkeypatch.setattr(graph_search, "QUERIES", 40)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 1.5, (1500, 1))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors.astype(np.float32))]
    # Made up for the test: vectors that take no part, and two of another length.
    rows += [(2000, None, 0), (2020, [0.0] * 24, 0), (2040, [float("inf")] * 24, 0), (2060, [None] * 24, 0), (2080, [1.0, 1.0], 0), (2081, [2.0, 1.0], 0)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id long")
    got: dict[int, list] = {}
    for r in sorted(graph_search.nearest(docs, F.col("vec_id") % 20 == 0).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    exact = vectors.astype(np.float32).astype(float)
    hits = []
    for q in range(0, 1500, 20):
        scores = exact @ exact[q]
        true = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[i], i))[:20]
        found = [i for i, _ in got[q]]
        assert len(found) == 20 == len(set(found)) and q not in found
        assert [s for _, s in got[q]] == pytest.approx([scores[i] for i in found], abs=1e-12)
        hits.append(len({*true} & {*found}) / 20)
    assert np.mean(hits) >= 0.95
    assert got[2080] == [(2081, 3.0)] and not {2000, 2020, 2040, 2060} & set(got)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert graph_search.nearest(docs, F.lit(True)).count() == 0
