"""Removed bytes against a plain count of all windows."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from creditlake.llm import repeated_passages


def plain(texts: list[bytes], length: int) -> list[tuple]:
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        cut = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                cut[i : i + length] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~cut])
        out.append((len(t), int(cut.sum()), int((np.diff(np.append(0, cut.astype(int))) == 1).sum()), sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length", [400, 60])
def test_equals_a_plain_search(spark, length, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SORTED", 50)
    rng = np.random.default_rng(length)
    word = lambda n: " ".join("".join(rng.choice(list("aeinrstéü"), rng.integers(1, 9))) for _ in range(n))
    passages = [word(length // 3)[: length + extra] for extra in (-1, 0, 1, 40, 300)]
    texts: list = [None, "", "short", passages[2]]
    for i in range(60):
        parts = [word(int(rng.integers(0, 60)))]
        for _ in range(int(rng.integers(0, 4))):
            p = passages[rng.integers(5)]
            low = int(rng.integers(0, 30)) if i % 2 else 0
            parts += [p[low:], word(int(rng.integers(0, 30)))]
        texts.append("".join(parts))
    # Made up for the test: copies, a near copy, runs of one sign or word.
    texts += [texts[10], texts[10], texts[11][:-1] + "x", "=" * 1500, "of " * 700, "of " * 300 + "!" + "of " * 300, "ab" * 10 + "=" * 500]
    rows = [(i, t, 5, None) for i, t in enumerate(texts)] + [(4, texts[4], 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes_in int, row string").repartition(3)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages.without_repeats(docs, length).collect())
    ids = [r[0] for r in rows]
    assert got == sorted((i, *x) for i, x in zip(ids, plain([(t or "").encode() for _, t, *_ in rows], length)))


def test_no_task_sorts_all_edges_of_a_common_passage(spark, monkeypatch):
    sort_edges = repeated_passages.edge_repeats

    def bounded(core, *rest):
        assert len(core) <= 100
        return sort_edges(core, *rest)

    monkeypatch.setattr(repeated_passages, "SORTED", 50)
    monkeypatch.setattr(repeated_passages, "edge_repeats", bounded)
    rng = np.random.default_rng(3)
    word = lambda n: "".join(rng.choice(list("aeinrst "), n))
    footer, before = word(75), [word(9) for _ in range(3)]
    # Some texts share a few bytes more with others, before or after the footer.
    texts = [word(40) + (before[i % 3] if i % 4 == 0 else "") + footer[i % 5 == 0 :] + (before[i % 2] if i % 7 == 0 else "") + word(30) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages.without_repeats(docs, 60).collect())
    assert got == [(i, *x) for i, x in enumerate(plain([t.encode() for t in texts], 60))]


def test_text_stays_text(spark):
    passage = "é" * 30
    docs = spark.createDataFrame([(1, "a" + passage), (2, "b" + passage)], "doc_id long, text string")
    # 41-byte strings start and end inside characters, but all characters are covered.
    got = repeated_passages.without_repeats(docs, 41, characters=True)
    assert {r.text for r in got.collect()} == {"a", "b"} and got.schema["text"].dataType.simpleString() == "string"
    assert repeated_passages.whole_characters("éé".encode(), 1, 3) == (2, 2)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeats(docs).count() == 0
