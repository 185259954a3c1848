"""Passages that occur more than once, removed byte by byte.

Suffixes are sorted by bucket-pointer refinement: suffixes with equal first q bytes share a bucket,
and buckets are refined by the bucket identifiers that stand further on, so each round doubles the
sorted length with the identifiers of the round before. To sort only what can repeat, the same step
is taken once at a large scale:

1. Each window of ``length`` bytes belongs to an anchor, the place with the least hash among its
   first bytes. Equal windows have their anchors at equal places. All windows of an anchor hold the
   anchor's *core*, the bytes that follow it. A core that occurs once ends the search there.
2. Where the whole surroundings of an anchor occur twice, so do all of its windows.
3. What remains are the edges of repeated passages. There the core is one symbol between the bytes
   before and after it, and the refinement sorts these short strings.

A core with very many edge strings, as a footer on a third of all texts has, is first split by the
bytes next to it, so that no task sorts all of its strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.scratch import stored
from creditlake.llm.words import Texts, in_small_batches, slices, span_hashes

#: Bytes whose hash decides on an anchor, and edge strings sorted together at least; a core with
#: more of them is split.
GRAM, SORTED = 16, 4000


def reach_of(length: int) -> int:
    """How many places a window's anchor is chosen from: a power of two, about a third of the window."""
    return 1 << (length // 3).bit_length() - 1


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Every anchor: place, first and last start of its windows, hash of its core and surroundings."""
    reach = reach_of(length)
    sums = texts.prefix_hashes()
    n = len(texts.bytes) - GRAM + 1
    empty = np.empty(0, np.int64)
    if n < length:
        return empty, empty, empty, empty, empty
    place = np.arange(n)
    least = span_hashes(sums, place, place + GRAM) & np.uint64(~((1 << 28) - 1) % (1 << 64)) | place.astype(np.uint64)
    step = 1
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    counts = np.maximum(texts.end - texts.start - length + 1, 0)
    start = np.arange(counts.sum()) + np.repeat(texts.start - np.cumsum(counts) + counts, counts)
    if not len(start):
        return empty, empty, empty, empty, empty
    at = (least[start] & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    at, first, last = at[new], start[new], start[np.append(new[1:], len(start)) - 1]
    of = np.searchsorted(texts.start, at, "right") - 1
    low, high = np.maximum(at - reach + 1, texts.start[of]), np.minimum(at + length, texts.end[of])
    core = span_hashes(sums, at, at + length + 1 - reach)
    around = span_hashes(sums, low, high) + ((at - low) * 2 * length + high - at).astype(np.uint64)
    return at, first, last, core.view(np.int64), around.view(np.int64)


def refine(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Bucket identifiers of the first ``depth`` symbols from every place of every row.

    ``depth`` is a power of two. Places without so many symbols after them are left out.
    """
    bucket, sorted_length = symbols, 1
    while sorted_length < depth:
        pairs = bucket[:, :-sorted_length] * (int(bucket.max()) + 1) + bucket[:, sorted_length:]
        bucket = np.unique(pairs, return_inverse=True)[1].reshape(pairs.shape)
        sorted_length *= 2
    return bucket


def edge_repeats(core: np.ndarray, before: list[bytes], after: list[bytes], first: np.ndarray, last: np.ndarray, reach: int) -> np.ndarray:
    """For each edge string and window start (as bytes before the anchor, from reach - 1 to 0),
    whether the same window occurs in another edge string."""
    side = reach - 1
    text = np.frombuffer(b"".join(x.rjust(side, b"\0") + y.ljust(side, b"\0") for x, y in zip(before, after)), np.uint8).reshape(-1, 2 * side).astype(np.int64)
    symbols = np.column_stack([text[:, :side], 256 + np.unique(core, return_inverse=True)[1], text[:, side:]])
    bucket = refine(symbols, reach)
    back = np.arange(side, -1, -1)
    own = (back <= first[:, None]) & (back >= last[:, None])
    count = np.bincount(bucket[own], minlength=int(bucket.max()) + 1)
    return own & (count[bucket] > 1)


def split_cores(edges: DataFrame, length: int) -> DataFrame:
    """Edge strings of cores that have too many, dealt to longer cores that have few.

    Windows that start ``low`` to ``high`` bytes before the anchor share the ``low`` bytes before the
    core and those after it that the window at ``high`` has. Each round halves this range. In the last
    one the core is the whole window, and where many are equal the result is the covered span.
    """
    width = reach_of(length)
    parts, low = [], F.lit(0)
    while width > 1:
        width //= 2
        halves = edges.withColumn("low", F.explode(F.array(low, low + width))).where(f"first >= low and last < low + {width}")
        shared = f"({reach_of(length) - width} - low)"
        # Bytes that went into the core are blanked, and those that no window of the half has are left out.
        halves = halves.withColumns({
            "core": F.expr(f"xxhash64(core, low, substring(before, -low, low), substring(after, 1, {shared}))"),
            "before": F.expr(f"concat(substring(before, 1 - low - {width}, {width - 1}), binary(repeat(' ', low)))"),
            "after": F.expr(f"concat(binary(repeat(' ', {shared})), substring(after, {shared} + 1, {width - 1}))"),
        })
        # At most one core in SORTED strings has so many.
        large = F.broadcast(stored(halves.groupBy("core").count().where(F.col("count") > SORTED).select("core"), "large-cores"))
        inside = halves.withColumn("first", F.least("first", F.col("low") + width - 1)).withColumn("last", F.greatest("last", "low"))
        parts.append(inside.join(large, "core", "left_anti").drop("low"))
        edges, low = stored(halves.join(large, "core", "left_semi"), "large-core-edges"), F.col("low")
        if edges.isEmpty():
            break
    begin = F.col("begin") - F.col("low")
    parts.append(edges.withColumns({"begin": begin, "end": begin + length, "core": F.lit(None).cast("long")}).drop("low"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``row, spans``: the parts of each text of ``docs`` (``row, text``) that repeated windows cover."""
    reach = reach_of(length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column(1))
            at, first, last, core, around = anchors(texts, length)
            of = np.searchsorted(texts.start, at, "right") - 1
            place = ((at - texts.start[of]) * reach + at - first) * reach + at - last
            yield pa.record_batch([batch.column(0).take(pa.array(of)), pa.array(place), pa.array(core), pa.array(around)], names=["row", "place", "core", "around"])

    by_core, by_around = Window.partitionBy("core"), Window.partitionBy("core", "around")
    found = (
        docs.mapInArrow(find, "row long, place long, core long, around long")
        .withColumn("same", F.count("*").over(by_around)).withColumn("number", F.row_number().over(by_around.orderBy("row", "place")))
        .withColumn("all", F.count("*").over(by_core)).withColumn("edges", F.count_if(F.col("same") == 1).over(by_core))
        .withColumn("strings", F.count_if(F.col("number") == 1).over(by_core))
        .where("all > 1")
    )
    at, first, last = (F.expr(x) for x in (f"place div {reach * reach}", f"place div {reach} % {reach}", f"place % {reach}"))
    # One row of each surroundings is enough to compare the edges with.
    marked = found.select("row", "core", at.alias("at"), first.cast("int").alias("first"), last.cast("int").alias("last"), (F.col("same") > 1).alias("whole"), ((F.col("number") == 1) & (F.col("edges") > 0)).alias("edge"), (F.col("strings") > SORTED).alias("large"))
    by_row = marked.groupBy("row").agg(F.collect_list(F.struct("at", "first", "last", "core", "whole", "edge", "large")).alias("anchors"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for row, text, own in zip(batch.column(0), batch.column(1), batch.column(2)):
                text, own = (text.as_py() or "").encode(), own.values
                at, first, last = (own.field(c).to_numpy() for c in ("at", "first", "last"))
                whole, edge, large = (own.field(c).to_numpy(zero_copy_only=False) for c in ("whole", "edge", "large"))
                begin, end = merged(at[whole] - first[whole], at[whole] - last[whole] + length)
                e = np.flatnonzero(edge)
                n, m = len(begin), len(e)
                far = length + 1 - reach
                yield pa.record_batch([
                    pa.array([row.as_py()] * (n + m), pa.int64()), pa.array(np.append(begin, at[e])), pa.array([*end, *[None] * m], pa.int64()),
                    pa.array([*[None] * n, *own.field("core").to_numpy()[e]], pa.int64()), pa.array([*[0] * n, *first[e]], pa.int32()), pa.array([*[0] * n, *last[e]], pa.int32()),
                    pa.array([*[None] * n, *[text[max(0, i - reach + 1) : i] for i in at[e]]], pa.binary()), pa.array([*[None] * n, *[text[i + far : i + length] for i in at[e]]], pa.binary()),
                    pa.array([*[False] * n, *large[e]], pa.bool_()),
                ], names=["row", "begin", "end", "core", "first", "last", "before", "after", "large"])

    pieces = docs.join(by_row, "row").select("row", "text", "anchors").mapInArrow(edges, "row long, begin long, end long, core long, first int, last int, before binary, after binary, large boolean")
    pieces = stored(pieces, "passage-pieces")
    large = pieces.where("large").drop("large")
    pieces = pieces.where("not large").drop("large")
    if not large.isEmpty():
        pieces = pieces.unionByName(split_cores(large, length))
    # Covered spans pass through; they are dealt by row, edges by core.
    dealt = pieces.repartition(F.coalesce("core", "row")).sortWithinPartitions("core")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeats(rows: pa.Table) -> pa.RecordBatch:
            at, first, last = (rows[c].to_numpy() for c in ("begin", "first", "last"))
            hit = edge_repeats(rows["core"].to_numpy(), rows["before"].to_pylist(), rows["after"].to_pylist(), first, last, reach)
            padded = np.pad(hit, ((0, 0), (1, 1))).astype(np.int8)
            change = np.diff(padded, axis=1)
            of, begin = np.nonzero(change == 1)
            end = np.nonzero(change == -1)[1] - 1
            return pa.record_batch([rows["row"].combine_chunks().take(pa.array(of)), pa.array(at[of] - reach + 1 + begin), pa.array(at[of] - reach + 1 + end + length)], names=["row", "begin", "end"])

        held: list[pa.Table] = []
        for batch in batches:
            ready = batch.filter(batch.column("end").is_valid())
            yield ready.select(["row", "begin", "end"])
            held.append(pa.Table.from_batches([batch.filter(batch.column("end").is_null())]))
            rows = pa.concat_tables(held)
            while len(rows) >= SORTED:
                core = rows["core"].to_numpy()
                change = np.flatnonzero(core[SORTED:] != core[SORTED - 1 : -1])
                if not len(change):
                    break
                yield repeats(rows.slice(0, SORTED + change[0]))
                rows = rows.slice(SORTED + change[0])
            held = [rows]
        if held and len(held[0]):
            yield repeats(held[0])

    return dealt.mapInArrow(sort, "row long, begin long, end long").groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that spans cover; spans that touch become one."""
    if not len(begin):
        return begin, end
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] > end[:-1])
    return begin[new], end[np.append(new[1:], True)]


def whole_characters(data: bytes, begin: int, end: int) -> tuple[int, int]:
    """The part of a span that starts and ends between characters."""
    while begin < end and data[begin] & 0xC0 == 0x80:
        begin += 1
    while end > begin and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return begin, end


def without_repeats(docs: DataFrame, length: int = 400, text: str = "text", characters: bool = False) -> DataFrame:
    """``docs`` without every byte that a repeated string of ``length`` bytes covers.

    A string repeats when it also starts anywhere else, in the same text or another; overlaps count,
    and all strings are judged on the input. Matches never cross texts. The text column becomes
    binary, since a cut may split a character; with ``characters`` it stays text, and a character
    that is not covered completely stays. Null texts become empty. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``. Rows that are equal in all
    columns count as separate texts with the same passages.
    """
    names = docs.columns
    numbered = in_small_batches(docs).withColumn("passage_row", F.xxhash64(*[F.col(c) for c in names]))
    spans = repeated_spans(numbered.select(F.col("passage_row").alias("row"), F.col(text).alias("text")), length).withColumnsRenamed({"row": "passage_row", "spans": "passage_spans"})
    joined = numbered.join(spans, "passage_row", "left").select(*names, "passage_spans")
    at = names.index(text)
    schema = docs.withColumn(text, F.lit("" if characters else b"")).select(*names, *[F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")], F.lit("").alias("kept_sha256")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            out = []
            for value, own in zip(batch.column(at), batch.column(len(names))):
                data = (value.as_py() or "").encode()
                begin, end = merged(*(own.values.field(c).to_numpy() for c in ("begin", "end"))) if own.is_valid else ((), ())
                if characters and len(begin):
                    begin, end = zip(*(whole_characters(data, a, b) for a, b in zip(begin, end)))
                kept = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)]))
                out.append((kept, len(data), len(data) - len(kept), len(begin), sha256(kept).hexdigest()))
            kept, size, removed, runs, digest = zip(*out)
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(kept, pa.binary()).cast(pa.string() if characters else pa.binary())
            yield pa.record_batch([*columns, pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digest)], names=schema.names)

    return joined.mapInArrow(cut, schema)
