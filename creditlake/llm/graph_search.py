"""Approximate nearest neighbours by largest inner product, on a graph for each shard.

A point's neighbours are proposed by a greedy search for it on the graph so far. Of these, pruning
keeps the nearest and drops those that a kept one is clearly closer to, so edges lead in different
directions and a few hops reach any region. Queries run a beam search on every shard, in blocks.

Equal vectors are one point with their smallest keys. One more dimension makes all points equally
long, so the largest inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.scratch import stored
from creditlake.llm.vectors import comparable, matrix

#: Points of a shard, queries of a block, edges of a point, beam while building and while querying.
SHARD, QUERIES, DEGREE, BUILD_BEAM, BEAM = 8000, 512, 32, 64, 128
#: How many times closer to a kept neighbour than to the point a neighbour must be to be dropped.
RELAXED = 1.15


def search(points: np.ndarray, graph: np.ndarray, start: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` points found for each query, nearest first, and their inner products.

    Places without a point hold -1.
    """
    n, rows, step = len(queries), np.arange(len(queries))[:, None], 4
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True  # the place of missing edges, which are -1
    best = np.full((n, beam), -1)
    value = np.full((n, beam), -np.inf, np.float32)
    first = start[:beam]
    best[:, : len(first)], value[:, : len(first)] = first, queries @ points[first].T
    seen[:, first] = True
    order = np.argsort(-value, 1, kind="stable")
    best, value, done = best[rows, order], value[rows, order], np.zeros((n, beam), bool)
    while True:
        open_ = ~done & (best >= 0)
        active = np.flatnonzero(open_.any(1))
        if not len(active):
            return best, value
        pick = np.argsort(~open_[active], 1, kind="stable")[:, :step]
        own = active[:, None]
        at = np.where(open_[own, pick], best[own, pick], -1)
        done[own, pick] = True
        near = np.where(at[:, :, None] >= 0, graph[at], -1).reshape(len(active), -1)
        near = np.sort(near, 1)
        fresh = ~seen[own, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[own, near] = True
        scores = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], points[near]), -np.inf)
        every, values = np.hstack([best[active], np.where(fresh, near, -1)]), np.hstack([value[active], scores])
        top = np.argsort(-values, 1, kind="stable")[:, :beam]
        here = np.arange(len(active))[:, None]
        best[active], value[active] = every[here, top], values[here, top]
        done[active] = np.hstack([done[active], np.zeros_like(fresh)])[here, top]


def prune(points: np.ndarray, of: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each point in ``of`` from its candidates ``near``."""
    rows = np.arange(len(of))
    near = np.sort(np.where(near == of[:, None], -1, near), 1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    length = np.einsum("d,d->", points[0], points[0])
    own = np.where(near >= 0, 2 * (length - np.einsum("qd,qkd->qk", points[of], points[near])), np.inf)
    left, out = own.copy(), np.full((len(of), DEGREE), -1)
    for i in range(DEGREE):
        pick = left.argmin(1)
        alive = np.isfinite(left[rows, pick])
        if not alive.any():
            break
        kept = near[rows, pick]
        out[alive, i] = kept[alive]
        apart = 2 * (length - np.einsum("qd,qkd->qk", points[kept], points[near]))
        left[RELAXED**2 * apart <= own] = np.inf
        left[rows, pick] = np.inf
    return out


def build(points: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of every point (-1: none) and the points where searches start."""
    n, rng = len(points), np.random.default_rng(seed)
    graph = np.full((n, DEGREE), -1)
    order = rng.permutation(n)
    start = order[: min(n, 16)]
    at, size = 0, 64
    while at < n:
        new = order[at : at + size]
        # The first points are compared with each other; later ones search among those before.
        near = np.tile(new, (len(new), 1)) if at == 0 else search(points, graph, start, points[new], BUILD_BEAM)[0]
        graph[new] = prune(points, new, near)
        ends, begins = graph[new].ravel(), np.repeat(new, DEGREE)
        ends, begins = ends[ends >= 0], begins[ends >= 0]
        by_end = np.argsort(ends, kind="stable")
        ends, begins = ends[by_end], begins[by_end]
        to, first, count = np.unique(ends, return_index=True, return_counts=True)
        back = np.full((len(to), int(count.max(initial=0))), -1)
        back[np.repeat(np.arange(len(to)), count), np.arange(len(ends)) - np.repeat(first, count)] = begins
        for i in range(0, len(to), 1024):
            part = to[i : i + 1024]
            graph[part] = prune(points, part, np.hstack([graph[part], back[i : i + 1024]]))
        at, size = at + len(new), min(512, at + len(new))
    return graph, start


def nearest(rows: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, <key>, score``: up to ``k`` nearest rows found for each query row.

    Nearness is the inner product of the original vectors in double precision; ties go to the
    smaller key. A query does not find itself. Rows whose key is null or whose vector is null, zero
    or not finite take no part; only vectors of the same length are compared. Keys are unique
    integers; of equal rows one counts.
    """
    usable = comparable(rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")).where("id is not null"), "vector").distinct()
    by_vector = Window.partitionBy("vector").orderBy("id")
    # No query needs more than its k nearest and itself from one set of equal vectors.
    points = usable.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    points = stored(points, "points")
    longest, count = points.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.count("*")).first()
    shards = max(1, -(-count // SHARD))

    def index(group: pa.Table) -> pa.Table:
        vectors = matrix(group["vector"])
        rest = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
        graph, start = build(np.column_stack([vectors, rest]).astype(np.float32))
        return pa.table({"size": group["size"][:1], "shard": group["shard"][:1], "vectors": [vectors.tobytes()], "graph": [graph.astype(np.int32).tobytes()], "start": [start.tolist()], "ids": [group["ids"].to_pylist()]})

    sharded = points.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    indexes = stored(sharded.groupBy("size", "shard").applyInArrow(index, "size int, shard int, vectors binary, graph binary, start array<long>, ids array<array<long>>"), "vector-index")

    queries = usable.where("query").withColumn("size", F.size("vector"))
    asked = stored(queries, "vector-queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i] for c in ("size", "vectors", "graph", "start", "ids", "queries")}
                size, ids = row["size"].as_py(), row["ids"].as_py()
                vectors = np.frombuffer(row["vectors"].as_buffer(), np.float64).reshape(-1, size)
                graph = np.frombuffer(row["graph"].as_buffer(), np.int32).reshape(-1, DEGREE)
                asking = row["queries"].values
                wanted, of = matrix(asking.field("vector")), asking.field("id").to_pylist()
                found, _ = search(vectors.astype(np.float32), graph, np.array(row["start"].as_py()), wanted.astype(np.float32), BEAM)
                out = []
                for q, (own, near) in enumerate(zip(of, found)):
                    near = near[near >= 0]
                    scores = [float(np.dot(vectors[j], wanted[q])) for j in near]
                    out += sorted((-s, v, own) for s, j in zip(scores, near) for v in ids[j] if v != own)[:k]
                score, near, own = zip(*out) if out else ((), (), ())
                yield pa.record_batch([pa.array(own, pa.int64()), pa.array(near, pa.int64()), pa.array([-s for s in score], pa.float64())], names=["query_id", "id", "score"])

    # Every shard meets every block of queries, each pair under a key of its own.
    each_block, each_shard = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shards))
    pairs = indexes.withColumn("block", each_block).join(asked.withColumn("shard", each_shard), ["size", "shard", "block"]).select("size", "vectors", "graph", "start", "ids", "queries").repartition(shards * blocks)
    found = pairs.mapInArrow(answer, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
