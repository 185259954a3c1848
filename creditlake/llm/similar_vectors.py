"""Near-duplicate vectors through the order of their nearest reference points.

Every vector is described by its nearest pivots, in order. It is kept in the inverted list of the
first one and looks for near duplicates in the lists of all of them, among the vectors that share
enough of its pivots. Pivots lie apart from each other, so a dense cluster has few of them and its
members agree on them, however many they are. Lists longer than ``BLOCK`` are compared block against
block by separate tasks. Each task passes on counts and one link per vector to the smallest one it
hangs together with, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.components import components
from creditlake.llm.scratch import stored
from creditlake.llm.vectors import comparable, matrix

#: Nearest pivots that describe a vector, those that near duplicates must share, and vectors of one
#: list that a task compares at once.
NEAREST, SHARED, BLOCK = 8, 2, 4000
#: Most vectors that pivots are chosen from, and the cosine that two pivots stay below.
PIVOTS, APART = 4096, 0.85


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_out(vectors: np.ndarray) -> np.ndarray:
    """The unit vectors that are not too close to an earlier one."""
    kept, n = np.empty_like(vectors), 0
    for vector in vectors:
        if not n or (kept[:n] @ vector).max() < APART:
            kept[n] = vector
            n += 1
    return kept[:n]


def links_between(left: np.ndarray, right: np.ndarray, left_near: np.ndarray, right_near: np.ndarray, least: float) -> np.ndarray:
    """Which vectors share enough pivots and have a cosine of ``least`` or more."""
    # A bit for each pivot modulo 64: two pivots on one bit can only add candidates.
    bits = [np.bitwise_or.reduce(np.uint64(1) << (near % 64).astype(np.uint64), 1) for near in (left_near, right_near)]
    enough = min(SHARED, left_near.shape[1])
    common = np.bitwise_count(bits[0][:, None] & bits[1])
    # Pivots of one vector on the same bit hide how many are shared.
    full = [np.bitwise_count(b) == left_near.shape[1] for b in bits]
    return ((common >= enough) | ~(full[0][:, None] & full[1])) & (left @ right.T >= least)


def near_duplicates(rows: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per input row: key, ``n_links``, ``component_id`` and ``kept``.

    Rows link when their labels are equal and not null and the cosine of their vectors is ``least``
    or more. Null, zero and non-finite vectors link with nothing; nor do vectors of different
    length. Equal vectors are compared once and counted as often as they occur. Keys are integers;
    rows with the same key are separate vectors that share a component.
    """
    whole = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    usable = comparable(whole.where("label is not null and id is not null"), "vector")
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n")).withColumn("node", F.xxhash64("label", "vector")), "distinct-vectors")

    wanted = min(PIVOTS, max(64, int(4 * distinct.count() ** 0.5)))
    pivots = {}
    for row in distinct.orderBy("node").limit(wanted).select("vector").collect():
        pivots.setdefault(len(row.vector), []).append(row.vector)
    shared = rows.sparkSession.sparkContext.broadcast({k: spread_out(unit(np.array(v))) for k, v in pivots.items()})

    def describe(batches):
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                own = shared.value.get(int(length), np.eye(1, int(length)))
                near = np.argsort(-(unit(matrix(part.column(1))) @ own.T), 1, kind="stable")[:, :NEAREST]
                yield pa.record_batch([*part.columns, pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))], names=["label", "vector", "id", "n", "node", "near"])

    kind = distinct.schema["label"].dataType.simpleString()
    described = stored(distinct.mapInArrow(describe, f"label {kind}, vector array<double>, id long, n long, node long, near array<int>").withColumn("size", F.size("vector")), "described-vectors")
    lists = ["label", "size", "pivot"]
    asking = described.withColumn("pivot", F.explode("near"))
    # A list is cut into blocks of its own vectors and into blocks of those that ask it.
    home = F.col("pivot") == F.get("near", F.lit(0))
    cut = asking.groupBy(*lists).agg(F.ceil(F.count_if(home) / BLOCK).cast("int").alias("kept"), F.ceil(F.count("*") / BLOCK).cast("int").alias("asked"), F.count("*").alias("all"))
    cut = cut.where("kept > 0 and all > 1").drop("all")
    dealt = asking.join(cut, lists)
    block = lambda blocks: F.pmod("node", blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = [*lists, "own", "other", "asks", "id", "n", "node", "near", "vector"]
    askers = dealt.withColumn("asks", F.lit(True)).withColumn("other", block("asked")).withColumn("own", every("kept")).select(*columns)
    listed = dealt.where(home).withColumn("asks", F.lit(False)).withColumn("own", block("kept")).withColumn("other", every("asked")).select(*columns)

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids, n, node = (group[c].to_numpy() for c in ("id", "n", "node"))
        vectors, near = unit(matrix(group["vector"])), matrix(group["near"]).astype(np.int64)
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        links, root = np.zeros(len(ids)), np.arange(len(ids))
        # A vector of the list that also asks is one vector.
        place = dict(zip(node[right].tolist(), right.tolist()))
        for i in left.tolist():
            root[i] = place.get(node[i], i)
        firsts, first = np.unique(near[left, 0], return_inverse=True)
        # Where the listed vector asks the other's list too, each of them counts the link there.
        mutual = np.array([(near[right] == f).any(1) for f in firsts]).reshape(len(firsts), len(right))
        for at in range(0, len(left), 256):
            part = left[at : at + 256]
            found = links_between(vectors[part], vectors[right], near[part], near[right], least) & (node[part][:, None] != node[right])
            links[part] += found @ n[right]
            links[right] += n[part] @ (found & ~mutual[first[at : at + 256]])
            for i in np.flatnonzero(found.any(1)).tolist():
                joined = np.unique(np.append(root[right[found[i]]], root[part[i]]))
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        at = np.flatnonzero(links)
        alone = np.setdiff1d(np.flatnonzero(root != np.arange(len(ids))), at)
        at = np.concatenate([at, alone])
        return pa.table({"id": ids[at], "node": node[at], "links": links[at].astype(np.int64), "root": ids[root[at]]})

    compared = askers.unionByName(listed).groupBy(*lists, "own", "other").applyInArrow(compare, "id long, node long, links long, root long")
    found = stored(compared, "vector-links")
    reached = components(found.selectExpr("id a", "root b"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        distinct.join(links, "node", "left").join(reached, "id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component_id", "id").alias("component"))
    )
    return whole.join(nodes, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
