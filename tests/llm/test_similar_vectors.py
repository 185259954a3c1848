"""Vector links against all pairs, and components against a plain search."""

from __future__ import annotations

import numpy as np
import pytest

from creditlake.llm import similar_vectors
from creditlake.llm.components import components


def reach(ids, links) -> dict:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    rng = np.random.default_rng(2)
    links = [*map(tuple, rng.integers(0, 400, (250, 2)).tolist()), *[(1000 + i, 1001 + i) for i in range(60)], *[(2000, 2001 + i) for i in range(50)]]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in reach({x for p in links for x in p}, links).items() if i in got}
    assert {x for a, b in links if a != b for x in (a, b)} == set(got)


@pytest.mark.parametrize("block", [2000, 20])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(60, 16))
    vectors = [(c + rng.normal(size=16) * 0.12).tolist() for c in centre for _ in range(5)] + [centre[0].tolist()] * 40
    rows = [(i, v, int(i % 2), "x") for i, v in enumerate(vectors)]
    # Made up for the test: vectors that link with nothing, and one of another length.
    rows += [(900, None, 1, ""), (901, [0.0] * 16, 1, ""), (902, [None, *[1.0] * 15], 1, ""), (903, [float("nan")] * 16, 1, ""), (904, vectors[0], None, ""), (905, [1.0, 2.0], 0, "")]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n string")
    got = {r.vec_id: r for r in similar_vectors.near_duplicates(docs).collect()}
    assert len(got) == len(rows)
    m = np.array(vectors, np.float32).astype(float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    links = [(a, b) for a, b in zip(*np.nonzero(m @ m.T >= 0.93)) if a < b and a % 2 == b % 2]
    found = sum(r.n_links for r in got.values()) / 2
    assert 0.95 * len(links) <= found <= len(links)
    root = reach(range(len(vectors)), links)
    assert np.mean([got[i].component_id == root[i] for i in root]) > 0.95
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


@pytest.mark.parametrize("count", [1500, 6000, 15000])
def test_most_links_of_a_dense_cluster_are_found(spark, count):
    rng = np.random.default_rng(6)
    turned = lambda centre, cosine, n: centre * cosine**0.5 + (1 - cosine) ** 0.5 * similar_vectors.unit(rng.normal(size=(n, 64)))
    centre = similar_vectors.unit(rng.normal(size=(1, 64)))
    # A third of the vectors lie in one cluster, most of them just near enough; others have one partner.
    single = similar_vectors.unit(rng.normal(size=(count // 3, 64)))
    m = similar_vectors.unit(np.concatenate([turned(centre, 0.935, count // 3), single, turned(single, 0.9, count // 3)]))
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(m)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in similar_vectors.near_duplicates(docs).collect()}
    got = np.array([got[i] for i in range(len(m))])
    links = np.concatenate([(m[i : i + 500] @ m.T >= 0.93).sum(1) - 1 for i in range(0, len(m), 500)])
    assert (got <= links).all()
    cluster = np.arange(len(m)) < count // 3
    for part in (cluster, ~cluster):
        assert got[part].sum() >= 0.95 * links[part].sum() > 0


def test_no_rows(spark):
    docs = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors.near_duplicates(docs).count() == 0
