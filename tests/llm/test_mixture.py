"""Targets against iterated resharing, exact totals, and the shards of the mix."""

from __future__ import annotations

import re

import pytest

from creditlake.llm import mixture
from creditlake.llm.queries import source_mixture


def reshared(sizes: dict, weights=(3, 1, 2)) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        if not (full := {s for s in free if level * weight[s] > 2 * sizes[s]}):
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    return target


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = ["b", "a", None, "Z", "é", "hot", "hot", "hot", "hot"]
    # Made up for the test: one long document, empty and null texts, a repeated row.
    made = [(i, "w\tx  y\n" * (i % 37) if i % 11 else None, sources[i % 9], "extra") for i in range(900)]
    return [*made, (900, "long " * 30_000, "hot", None), (None, "no key", "a", ""), made[5], (901, "", "only empty", "")]


def test_targets_are_met_exactly(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string, source string, target string").write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mixture(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    source = {k: s for k, _, s, _ in rows}
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {s: sum(count(t) for _, t, x, _ in rows if x == s) for s in source.values()}
    expected = reshared(sizes)
    for s, size in sizes.items():
        own = [r for r in got if source[r.doc_id] == s]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(expected[s])
        assert abs(sum(r.taken for r in own) - expected[s]) <= 1
    texts = {k: count(t) for k, t, *_ in rows}
    assert all(r.size == texts[r.doc_id] and 0 <= r.taken <= 2 * r.size for r in got)
    assert sorted(map(str, got)) == sorted(map(str, source_mixture(spark, str(tmp_path)).collect()))


def test_mix_holds_the_taken_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixture.mixed(docs)
    assert got.columns == docs.columns
    total = got.select(mixture.word_count("text").alias("n")).groupBy().sum().first()[0]
    all_words = docs.select(mixture.word_count("text").alias("n")).groupBy().sum().first()[0]
    assert abs(total - 1.5 * all_words) <= 7
    assert mixture.mixed(docs.limit(0)).count() == 0


def test_shards_get_equal_numbers_of_blocks(spark):
    quotas = spark.createDataFrame([("a", 1000), ("b", 10), (None, 300), ("c", 0)], "source string, blocks long")
    dealt = mixture.split(quotas).collect()
    for source, blocks in [("a", 1000), ("b", 10), (None, 300), ("c", 0)]:
        assert sum(r.blocks for r in dealt if r.source == source) == blocks
    by_shard = [sum(r.blocks for r in dealt if r.shard == i) for i in range(1 << mixture.LEVELS)]
    assert sum(by_shard) == 1310 and max(by_shard) - min(by_shard) <= 1
    assert len({r.blocks for r in dealt if r.source == "a"}) > 1
