"""Texts whose sets of word n-grams overlap, joined through a token-group matrix.

Similar texts are partitioned into groups of bounded size, and each group keeps the union of its
texts' n-grams. A text can only be similar to a member of a group whose union holds almost all of
its n-grams, so only such groups are opened and their members compared. The matrix that decides
this counts the union's n-grams by hash column: what a text and a group can share is at most the
sum, over all columns, of the smaller of their two counts.

Which texts meet which groups comes from marks. Each text's n-grams are dealt out to columns by their
hash, and a mark stands for all n-grams of one column. Every n-gram that only one of two texts has
spoils one column at most, so similar texts agree in a column, and the fullest one in which they agree
is among the few fullest of both that get marks. A passage that other texts share seldom fills a
column alone, so it makes no marks equal, however many texts have it. Texts already connected are not
compared again, so a large group of near copies costs little more than its members. Equal sets are
one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.components import components
from creditlake.llm.groups import join_groups
from creditlake.llm.scratch import stored
from creditlake.llm.words import BASE, WHITE, Texts, in_small_batches, mix, shingles, slices

#: Texts of a group.
GROUP = 2000
#: N-grams of texts that one task compares with one group, unless one text has more.
ASKED = 1 << 20
#: Columns of the token-group matrix; counts fit in a byte.
COLUMNS, MOST = 512, 127


def gram_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches with the sorted distinct n-gram hashes of each text.

    A text with fewer words than an n-gram has one hash for all of them; without words it has none.
    """
    for batch in slices(batches):
        _, words, first = Texts(batch.column(1)).words(WHITE)
        grams, sets = shingles(words, size), []
        for low, high in zip(first[:-1], first[1:]):
            if high - low >= size:
                sets.append(np.unique(grams[low : high - size + 1]))
            else:
                sets.append(shingles(words[low:high], int(high - low)) if high > low else words[:0])
        yield batch, sets


def node_of(grams: np.ndarray) -> int | None:
    """One number for a set of n-grams; none for an empty set."""
    return int(mix(grams.sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]) if len(grams) else None


def marks(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two different sets have one in common if they are similar enough.

    The number of columns depends on the smaller set's size up to a factor of two, so a set is
    marked once for its own size and again for each lower class in which it may have a partner.
    """
    n, found = len(grams), [np.empty(0, np.uint64)]
    own = n.bit_length()
    for level in range(own, 0, -1):
        most = (1 << level) - 1
        if 100 * most < percent * n:
            break
        # N-grams that only one of two similar sets has, at most.
        differ = n * (100 - percent) // percent if level == own else (n + most) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        columns = most * (100 - percent) // percent * 4 // 3 + 8
        column = (grams >> np.uint64(32)) * np.uint64(columns) >> np.uint64(32)
        start = np.flatnonzero(np.diff(column, prepend=np.uint64(columns)))
        count, column, total = np.diff(start, append=n), column[start], np.add.reduceat(grams, start)
        if len(start) <= differ:
            empty = np.setdiff1d(np.arange(columns, dtype=np.uint64), column)
            count, column, total = (np.append(x, y) for x, y in ((count, 0 * empty.astype(np.int64)), (column, empty), (total, 0 * empty)))
        mark = mix(total + (column * np.uint64(64) + np.uint64(level)) * np.uint64(BASE))
        found.append(mark[np.lexsort((mark, count))[-differ - 1 :]])
    return np.concatenate(found)


def column_counts(grams: np.ndarray) -> list[int]:
    """How many of some distinct n-grams, given by half their hash, fall into each column, up to ``MOST``."""
    return np.minimum(np.bincount(grams.view(np.uint32) % COLUMNS, minlength=COLUMNS), MOST).tolist()


class Group:
    """Members' sets with their union, as places where each n-gram of the union occurs."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.sizes, self.owner = sizes, np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
        self.union, self.first = np.unique(tokens[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(tokens)))

    def similar(self, grams: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Members similar to a set; none without opening the group if its union holds too little."""
        at = np.minimum(np.searchsorted(self.union, grams), len(self.union) - 1)
        at = at[self.union[at] == grams]
        if 100 * len(at) < percent * size:
            return at[:0]
        count = self.count[at]
        places = np.arange(count.sum()) + np.repeat(self.first[at] - np.cumsum(count) + count, count)
        common = np.bincount(self.owner[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (size + self.sizes - common))


def members(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    grams = table["grams"].combine_chunks()
    return table["node"].to_numpy(), table["n"].to_numpy(), np.split(grams.flatten().to_numpy(), np.cumsum(grams.value_lengths().to_numpy())[:-1])


def groups_to_ask(met: DataFrame, percent: int) -> DataFrame:
    """``node, group`` for every text and each group in which a larger part has one of its marks.

    A group answers for all parts in it at once, however many of them meet there.
    """
    larger = met.groupBy("mark", "group").agg(F.max(F.struct("weight", "part")).alias("other"), F.min("n").alias("low"), F.max("n").alias("high"))
    sized = F.expr(f"own < other and high * 100 >= n * {percent} and n * 100 >= low * {percent}")
    return met.select("mark", "node", "n", F.struct("weight", "part").alias("own")).join(larger, "mark").where(sized).select("node", "group")


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: key, ``n_shingles`` and ``component_id``.

    Two texts link when the distinct ``size``-word n-grams they share are at least ``percent`` of
    those that either has. A-Z are lower-cased. ``component_id`` is the smallest key reachable by
    links; null and empty texts link with nothing. Rows with equal keys are separate texts.
    """
    texts = in_small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text")).select(F.xxhash64("key", "text").alias("row"), "text", "key")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in gram_sets(batches, size):
            yield pa.record_batch([
                batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(node_of, sets), pa.int64()),
            ], names=["row", "key", "n", "node"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in gram_sets(batches, size):
            found = [marks(s, percent) for s in sets]
            ends = np.append(0, np.cumsum([len(f) for f in found]))
            yield pa.record_batch([
                pa.array(map(node_of, sets), pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64))),
            ], names=["node", "n", "marks"])

    kind = docs.schema[key].dataType.simpleString()
    described = stored(texts.mapInArrow(describe, f"row long, key {kind}, n long, node long"), "described-texts")
    nodes = described.where("node is not null").groupBy("node").agg(F.min("row").alias("row"))
    marked = texts.select("row", "text").mapInArrow(mark, "node long, n long, marks array<long>").where("size(marks) > 0").dropDuplicates(["node"])
    marked = marked.select("node", "n", F.explode("marks").alias("mark"))
    # Most marks belong to one text. Where several have one, only texts of about equal size
    # can be similar: the next smaller or larger one must be near enough.
    by_size = Window.partitionBy("mark").orderBy("n", "node")
    near = (F.lag("n").over(by_size) * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.lead("n").over(by_size) * percent)
    texts_with = F.count("*").over(Window.partitionBy("mark"))
    meeting = stored(marked.withColumn("near", near).where("near").withColumn("texts", texts_with), "shared-marks")

    # A group holds texts with the same most common mark, so many similar texts are in few groups.
    common = meeting.groupBy("node").agg(F.max(F.struct("texts", "mark")).alias("common")).select("node", "common.mark")
    meeting = meeting.select("mark", "node", "n")
    partners = described.select("row", "node", "n").join(common, "node").join(nodes, ["node", "row"]).distinct()
    parts = partners.groupBy("mark").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    placed = partners.join(parts, "mark").select("row", "node", "n", F.xxhash64("mark", F.pmod(F.xxhash64("node"), "parts")).alias("group"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in gram_sets(batches, size):
            # Half of each hash tells the n-grams of two texts apart.
            short = [np.unique((s >> np.uint64(32)).astype(np.uint32).view(np.int32)) for s in sets]
            ends = np.append(0, np.cumsum([len(s) for s in short]))
            yield pa.record_batch([*batch.columns[2:], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(short))), pa.array(map(column_counts, short), pa.list_(pa.int8()))], names=["node", "n", "group", "grams", "columns"])

    sets = texts.select("row", "text").join(placed, "row").select("row", "text", "node", "n", "group").mapInArrow(sets_of, "node long, n long, group long, grams array<int>, columns array<tinyint>")
    sets = stored(sets, "gram-sets")

    def within(table: pa.Table) -> pa.Table:
        node, n, grams = members(table)
        links: list[tuple[int, int]] = []
        group, left = Group(grams, n), np.ones(len(node), bool)
        for i in range(len(node) if len(node) > 1 else 0):
            if left[i]:
                near = group.similar(grams[i], n[i], percent)
                left[near] = False
                links += [(int(node[i]), int(node[j])) for j in near if node[j] != node[i]]
        rows = [{"a": a, "b": b} for a, b in links]
        rows.append({"group": table["group"][0].as_py(), "least": int(n.min()), "most": int(n.max()), "columns": column_counts(group.union)})
        return pa.Table.from_pylist(rows, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("group", pa.int64()), ("least", pa.int64()), ("most", pa.int64()), ("columns", pa.list_(pa.int8()))]))

    def across(asked: pa.Table, table: pa.Table) -> pa.Table:
        # Rows without n-grams tell which members are connected already.
        links: list[tuple[int, int]] = []
        known = asked.filter(asked["grams"].is_null())
        asked = asked.filter(asked["grams"].is_valid())
        if len(asked) and len(table):
            node, n, grams = members(table)
            part_of = dict(zip(known["node"].to_pylist(), known["part"].to_pylist()))
            group, part = Group(grams, n), np.array([part_of[x] for x in node.tolist()])
            for q, size_, own in zip(*members(asked)):
                near = group.similar(own, size_, percent)
                # One link to each part already connected is enough.
                near = near[np.unique(part[near], return_index=True)[1]]
                links += [(int(q), int(node[j])) for j in near if node[j] != q]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    grouped = stored(sets.groupBy("group").applyInArrow(within, "a long, b long, group long, least long, most long, columns array<tinyint>"), "text-groups")
    links, matrix = grouped.where("a is not null").select("a", "b"), grouped.where("a is null").drop("a", "b")
    columns = sets.select("node", "n", "columns")
    for leaders in (True, False):
        connected = components(links).withColumnRenamed("id", "node").withColumnRenamed("component_id", "part")
        parts = placed.select("node", "group").join(connected, "node", "left").withColumn("part", F.coalesce("part", "node"))
        weight = parts.groupBy("part").agg(F.count("*").alias("weight"))
        parts = stored(parts.join(weight, "part"), "text-parts")
        met = meeting.join(parts, "node")
        open_ = met.groupBy("mark").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.max(F.struct("weight", "part", "group")).alias("top")).where("low <> high")
        if leaders:
            # First one text of each part asks the group of the largest part that it meets.
            asking = met.groupBy("mark", "part").agg(F.min("node").alias("node")).join(open_, "mark").where("part <> top.part").select("node", F.col("top.group").alias("group"))
        else:
            # Then every text of the smaller part asks, until no two parts that meet are left unasked.
            asking = groups_to_ask(met.join(open_.select("mark"), "mark"), percent)
        asking = asking.distinct().join(columns, "node").join(matrix.withColumnRenamed("columns", "union"), "group")
        shared_most = F.aggregate(F.zip_with("columns", "union", lambda x, y: F.least(x, y)), F.lit(0), lambda a, x: a + x)
        # N-grams missing in the columns: half hashes of one text may coincide, and counts end at MOST.
        slack = F.col("n") - F.aggregate("columns", F.lit(0), lambda a, x: a + x)
        asking = stored(asking.where((shared_most + slack) * 100 >= F.col("n") * percent).where(f"most * 100 >= n * {percent} and n * 100 >= least * {percent}").select("node", "group", "n"), "open-groups")
        # Texts that ask one group are dealt out to several tasks, and the group is repeated for each.
        load = stored(asking.groupBy("group").agg(F.count("*").alias("texts"), F.ceil(F.sum("n") / ASKED).alias("chunks")), "group-loads")
        dealt = join_groups(asking.select("node", "group"), load, "group", "texts").select("node", "group", F.pmod(F.xxhash64("node"), "chunks").alias("chunk"))
        asked = sets.select("node", "n", "grams").join(dealt, "node").select("group", "chunk", "node", "n", "grams", F.lit(None).cast("long").alias("part"))
        opened = load.select("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
        labels = parts.join(opened, "group").select("group", "chunk", "node", F.lit(None).cast("long").alias("n"), F.lit(None).cast("array<int>").alias("grams"), "part")
        there = sets.select("group", "node", "n", "grams").join(opened, "group").select("group", "chunk", "node", "n", "grams")
        left, right = (x.toDF(*x.columns) for x in (asked.unionByName(labels), there))
        new = left.groupBy("group", "chunk").cogroup(right.groupBy("group", "chunk")).applyInArrow(across, "a long, b long")
        links = stored(links.unionByName(new), "text-links")

    reached = components(links).withColumnRenamed("id", "node")
    whole = described.join(reached, "node", "left").withColumn("part", F.coalesce("component_id", "node")).select("key", "n", "part")
    least = whole.where("part is not null").groupBy("part").agg(F.min("key").alias("component"))
    return whole.join(least, "part", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))
