"""The language model against a plain computation that backs off token by token."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlake.llm import likelihood, scratch


def plain_model(texts: list[list]) -> tuple[Counter, callable]:
    """Single counts, and the probability of a word after another one."""
    single = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    whole = single.total() + len(single) + 1
    seen = Counter(pairs.values())
    tail = 6 * seen[6] / seen[1]
    rate = {r: ((r + 1) * seen[r + 1] / (r * seen[r]) - tail) / (1 - tail) for r in range(1, 6)}
    rate = {r: x if 0 < x < 1 else 1 for r, x in rate.items()}
    after = defaultdict(dict)
    for (a, b), n in pairs.items():
        after[a][b] = n
    lower = lambda word: (single[word] + 1) / whole

    def probability(before, word) -> float:
        follow = after[before]
        if not follow:
            return lower(word)
        kept = {w: n * rate.get(n, 1) for w, n in follow.items()}
        total = sum(follow.values())
        total += sum(kept.values()) >= total - 1e-9
        if word in kept:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) * lower(word) / (1 - sum(map(lower, follow)))

    return single, probability


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "COUNTED", 500)
    rng = np.random.default_rng(5)
    vocabulary = ["the", "Of", "AND", *[f"w{i}" for i in range(300)]]
    weight = 1 / np.arange(1, 304)
    texts = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 80), p=weight / weight.sum()))) for i in range(200)]
    # Made up for the test: odd rows, equal rows and a repeated key.
    texts += [(200, None), (201, ""), (202, "only\there"), (203, "é É the"), (204, "the " * 9000), texts[5], texts[5], (None, None), (7, "of another text")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, word int").repartition(3)
    got = likelihood.text_likelihood(docs, F.col("doc_id") % 7 == 2).collect()
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    held_out = lambda i: i is not None and i % 7 == 2
    single, probability = plain_model([split(t) for i, t in texts if not held_out(i)])
    n, v = single.total(), len(single)
    assert sum(probability("the", w) for w in [*single, "never seen"]) == pytest.approx(1)
    want = []
    for i, text in texts:
        words = split(text)
        base, score = sum(log10((single[w] + 1) / (n + v + 1)) for w in words), sum(log10(probability(a, b)) for a, b in zip([None, *words], words))
        want.append((i or -1, len(words), held_out(i), sum(single[w] > 0 for w in words), n, base, score))
    got = sorted((-1 if r.doc_id is None else r.doc_id or -1, r.n_tokens, r.held_out, r.n_known, r.train_tokens, r.base_score, r.score) for r in got)
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_all_held_out_and_empty(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = likelihood.text_likelihood(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and np.isfinite(row.score)
    assert likelihood.text_likelihood(docs.limit(0), F.lit(True)).count() == 0


def test_stored_tables_are_small(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "new_folder", lambda spark, name: f"{tmp_path}/{name}")
    # Made up for the test: few pairs of these words occur twice.
    texts = np.random.default_rng(1).integers(0, 20_000, (400, 500))
    docs = spark.createDataFrame([(i, " ".join(map(str, t))) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    assert likelihood.text_likelihood(docs, F.lit(False)).count() == 400
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 15 * texts.size
