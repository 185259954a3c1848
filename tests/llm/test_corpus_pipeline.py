"""The corpus pipeline end to end on made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("aeinrst"), rng.integers(3, 9)))
    good = [" ".join(word() for _ in range(90)) for _ in range(120)]
    passage = " ".join(word() for _ in range(60))
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(good)]
    rows += [(200 + i, f"{t.upper()}!! {'## ' * 60}", "en", "a", 1) for i, t in enumerate(good[:40])]
    rows += [(300 + i, good[i] + " more", None, None, None) for i in range(20)]
    rows += [(400 + i, f"{' '.join(word() for _ in range(80))} {passage} {word()}", "en", "b", 1) for i in range(10)] + [(500, None, "en", "a", 0), (501, "", "en", "a", 0)]
    # Made up for the test: a row delivered twice, and two different texts with one key, of which one has a near copy.
    rows += [rows[50], (30, " ".join(word() for _ in range(90)), "en", "a", 1), (600, good[30] + " more", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id < 200 or doc_id >= 300) quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        result = stage(spark, kept, str(tmp_path))
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{i}")
        kept = spark.read.parquet(f"{tmp_path}/{i}")
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if i == 0:
            assert not ids & set(range(200, 240)) and {*range(120), *range(300, 320), *range(400, 410)} <= ids
        if i == 1:
            assert not ids & set(range(300, 320)) and {*range(120), *range(400, 410)} <= ids
            assert kept.where("doc_id = 50").count() == 1 and kept.where("doc_id = 30").count() == 2 and 600 not in ids
        if i == 2:
            assert {r.text for r in kept.where("doc_id in (30, 50)").collect()} == {good[30], good[50], rows[-2][1]}
            assert not kept.where(kept.text.contains(passage[20:-20])).count() and {*range(120), *range(400, 410)} <= ids
    encoded = corpus_pipeline.encode(spark, kept, str(tmp_path))
    assert encoded.count() == kept.count() and encoded.where("n_tokens <> size(ids)").count() == 0
