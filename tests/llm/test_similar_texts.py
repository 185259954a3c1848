"""Components of similar texts against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from creditlake.llm import similar_texts


def grams(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(sets: dict, percent: int) -> dict:
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {k: top(k) for k in keys}


@pytest.mark.parametrize(("size", "percent", "group"), [(3, 90, 2000), (5, 80, 7)])
def test_equals_all_pairs(spark, monkeypatch, size, percent, group):
    monkeypatch.setattr(similar_texts, "GROUP", group)
    rng = np.random.default_rng(size)
    word = lambda: "".join(rng.choice(list("aeinrst"), rng.integers(2, 7)))
    shared, texts = [word() for _ in range(40)], [None, "", "One", "one", "one two", "ONE\ttwo", "two one"]
    for _ in range(25):
        base = [word() for _ in range(int(rng.integers(10, 150)))] + shared * int(rng.integers(0, 2))
        for _ in range(int(rng.integers(1, 9))):
            copy = list(base)
            for _ in range(int(rng.integers(0, 6))):
                copy[rng.integers(len(copy))] = word()
            texts.append(" ".join(copy))
    base = [word() for _ in range(120)]
    texts += [" ".join([*base[: i % 7], word(), *base[i % 7 + 1 :]]) for i in range(40)] + ["x " * 30_000, texts[20], texts[20]]
    docs = spark.createDataFrame([(i * 3 % 1009, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(docs, size, percent).collect()}
    sets = {i * 3 % 1009: grams(t, size) for i, t in enumerate(texts)}
    expected = components(sets, percent)
    assert got == {k: (len(s), expected[k]) for k, s in sets.items()}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts.similar_texts(docs).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_mark(percent):
    rng = np.random.default_rng(percent)
    compared = 0
    for _ in range(2000):
        one = np.unique(rng.integers(0, 1 << 64, rng.integers(1, 150), np.uint64))
        most = len(one) * (100 - percent) // percent + 1
        new = rng.integers(0, 1 << 64, rng.integers(0, most + 1), np.uint64)
        other = np.unique(np.append(rng.permutation(one)[rng.integers(0, most + 1) :], new))
        common = len(np.intersect1d(one, other))
        if 100 * common >= percent * (len(one) + len(other) - common) and not np.array_equal(one, other):
            compared += 1
            assert len(np.intersect1d(similar_texts.marks(one, percent), similar_texts.marks(other, percent)))
    assert compared > 300


def test_texts_ask_a_group_once_for_all_its_parts(spark):
    met = spark.range(60).selectExpr("1L mark", "id node", "100L n", "id part", "1L weight", "id % 2 group")
    asking = similar_texts.groups_to_ask(met, 90).collect()
    assert sorted((r.node, r.group) for r in asking) == [(i, g) for i in range(60) for g in (0, 1) if i < 58 + g]
