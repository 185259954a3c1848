"""The classifier on held-out rows of two made-up kinds of text, and on odd rows."""

from __future__ import annotations

import os

import numpy as np

from creditlake.llm import quality


def made_up(rng: np.random.Generator, good: bool) -> str:
    words = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(2, 9))) for _ in range(rng.integers(5, 60))]
    return " ".join(w if good else w.upper() + "!!" for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, made_up(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    odd = [(1000, None, None), (1001, "", None), (1002, "x " * 200_000, None), (1003, "a", 1), (1003, "a", 1)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, quality int").repartition(4)
    model = quality.fit(docs, docs.where("doc_id % 2 = 0 or doc_id >= 1000"))
    got = [(r.doc_id, r.quality, r.quality_score) for r in quality.scored(docs, model).collect()]
    assert len(got) == 605 and all(0 <= s <= 1 for *_, s in got)
    held_out = [(label, s) for i, label, s in got if i < 1000 and i % 2]
    assert np.mean([(s >= 0.5) == label for label, s in held_out]) > 0.95


def test_without_labels_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = quality.fit(docs, docs.selectExpr("*", "cast(null as int) quality"))
    assert quality.scored(docs, model).first().quality_score == 0.5
    assert quality.scored(docs.limit(0), model).count() == 0


def test_training_texts_stay_out_of_the_driver(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda documents: quality.Model(np.zeros(quality.BUCKETS, np.float32), float(os.getpid())))
    docs = spark.createDataFrame([(1, "a b", 1)], "doc_id long, text string, quality int")
    assert quality.fit(docs, docs).bias not in (0, os.getpid())
