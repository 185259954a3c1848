"""Katz back-off language model: the probability of whole texts.

A pair of words has its Good-Turing discounted share of what follows its first word; what the
discounts leave goes to all words not seen there, in proportion to their single counts, with a back-off
weight that makes the probabilities of every context add up to one exactly. Single counts are raised
by one and leave one more for words never seen.

Texts are gathered into bundles that keep their tokens as small numbers. No bundle holds the model:
each one adds what it has for its own words and pairs to the sums over all bundles, and gets those
sums back. So every distinct pair of a bundle moves once, without the texts it is from, and however
often a pair or a word occurs, it is one number in each bundle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.scratch import stored
from creditlake.llm.words import BASE, WHITE, Texts, mix, slices

#: Stands for the end of a text, which is also what comes before its first word.
END = 0
#: Tokens from which on a bundle takes no more texts.
COUNTED = 1 << 20
#: Counts up to this one are discounted.
DISCOUNTED = 5


def packed(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: the lowest byte of each, then the next, so that the ones alike stand together.

    Unsigned numbers must be sorted; what is kept of them is by how much each exceeds the one before.
    """
    if numbers.dtype == np.uint64:
        numbers = np.diff(numbers, prepend=np.uint64(0))
    planes = np.ascontiguousarray(numbers.reshape(-1, 1).view(np.uint8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that were ``packed``."""
    planes = np.frombuffer(pa.input_stream(pa.py_buffer(data), compression="zstd").read(), np.uint8)
    numbers = np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(numbers) if kind is np.uint64 else numbers


def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts (key, text, held_out): their distinct words, and each token's place among these."""
    def report() -> pa.RecordBatch:
        keys, marks, lengths, tokens = zip(*held)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        texts = [pa.concat_arrays(keys), pa.concat_arrays(marks)]
        numbers = [np.concatenate(lengths), words, places.astype(np.int32)]
        return pa.record_batch([
            *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in texts), *(pa.array([packed(x)]) for x in numbers),
        ], names=["keys", "held_out", "lengths", "words", "tokens"])

    held: list[tuple] = []
    for batch in slices(batches):
        _, words, first = Texts(batch.column(1)).words(WHITE)
        held.append((batch.column(0), batch.column(2), np.diff(first) + 1, np.insert(words, first[1:], END)))
        if sum(len(tokens) for *_, tokens in held) >= COUNTED:
            yield report()
            held = []
    if held:
        yield report()


class Bundle:
    """The words and pairs of a bundle's texts, and how often its training texts have each."""

    def __init__(self, row: dict):
        self.words, self.tokens = unpacked(row["words"], np.uint64), unpacked(row["tokens"], np.int32)
        lengths = unpacked(row["lengths"], np.int64)
        self.start = np.cumsum(lengths) - lengths
        size, training = len(self.words), np.repeat(~np.array(row["held_out"], bool), lengths)
        # Every text ends with END, the smallest word, so that comes before the first word of the next.
        pairs, self.pair = np.unique(np.append(0, self.tokens[:-1]) * np.int64(size) + self.tokens, return_inverse=True)
        self.before, self.word = np.divmod(pairs, size)
        self.word_counts = np.bincount(self.tokens[training], minlength=size)
        self.pair_counts = np.bincount(self.pair[training], minlength=len(pairs))

    def word_keys(self) -> np.ndarray:
        return self.words & ~np.uint64(1)

    def keys(self) -> np.ndarray:
        """Even numbers for the words, then odd ones for the pairs."""
        return np.append(self.word_keys(), mix(self.words[self.before] * np.uint64(BASE) + self.words[self.word]) | np.uint64(1))


def asked(bundle: int, keys: np.ndarray, values: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """A bundle's ``values`` for its ``keys``, dealt to ``parts`` by the size of the key."""
    order = np.argsort(keys)
    keys, values = keys[order], np.stack(values)[:, order].astype(float)
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    start = np.flatnonzero(np.diff(part, prepend=-1))
    pieces = [slice(a, b) for a, b in zip(start, np.append(start[1:], len(keys)))]
    return pa.record_batch([
        pa.array(np.full(len(start), bundle)), pa.array(part[start]), pa.array([packed(keys[p]) for p in pieces], pa.binary()), pa.array([packed(values[:, p]) for p in pieces], pa.binary()),
    ], names=["bundle", "part", "keys", "values"])


def answered(table: pa.Table, keys: np.ndarray) -> np.ndarray:
    """The sums that a bundle got for its ``keys``, a row for each of its values."""
    sums = np.concatenate([unpacked(s, float).reshape(-1, n) for s, n in zip(*(table.sort_by("part")[c].to_pylist() for c in ("sums", "n")))], 1)
    out = np.empty_like(sums)
    out[:, np.argsort(keys)] = sums
    return out


def found(keys: np.ndarray, counts: np.ndarray) -> list[float]:
    """All tokens, distinct words, and the pairs seen 1, 2, ... ``DISCOUNTED`` + 1 times."""
    pair = keys % np.uint64(2) == 1
    rare = np.bincount(np.minimum(counts[pair], DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)
    return [counts[~pair].sum(), np.count_nonzero(counts[~pair]), *rare[1:-1]]


def summed(asking: DataFrame, name: str) -> DataFrame:
    """Add up what all bundles gave for each key: ``bundle, part, n, sums`` in the order of its keys.

    One row of each part has what is ``found`` in the part's first sums.
    """
    def add(table: pa.Table) -> pa.Table:
        given = [unpacked(k, np.uint64) for k in table["keys"].to_pylist()]
        n = [len(g) for g in given]
        keys, place = np.unique(np.concatenate(given), return_inverse=True)
        values = np.concatenate([unpacked(v, float).reshape(-1, k) for v, k in zip(table["values"].to_pylist(), n)], 1)
        sums = np.stack([np.bincount(place, v) for v in values])
        answers = [packed(sums[:, p]) for p in np.split(place, np.cumsum(n)[:-1])]
        return pa.table({
            "bundle": table["bundle"], "part": table["part"], "n": n, "sums": pa.array(answers, pa.binary()),
            "found": pa.array([found(keys, sums[0]), *[None] * (len(n) - 1)], pa.list_(pa.float64())),
        })

    return stored(asking.groupBy("part").applyInArrow(add, "bundle long, part long, n long, sums binary, found array<double>"), name)


def discounts(seen: list[float]) -> np.ndarray:
    """The share that pairs seen 0, 1, ... times keep of their count, by Good-Turing; the last is for all above.

    ``seen`` has the numbers of pairs seen 1, 2, ... ``DISCOUNTED`` + 1 times. Nothing is discounted
    where these don't allow it.
    """
    seen, rates = [0, *seen], np.ones(DISCOUNTED + 2)
    if all(seen[1:]) and (tail := (DISCOUNTED + 1) * seen[-1] / seen[1]) < 1:
        for r in range(1, DISCOUNTED + 1):
            rate = ((r + 1) * seen[r + 1] / (r * seen[r]) - tail) / (1 - tail)
            rates[r] = rate if 0 < rate < 1 else 1.0
    return rates


def text_likelihood(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the texts that are not ``held_out``.

    Returns the key, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability from single counts plus one) and
    ``score`` (the model's). A null or empty text is its end alone. Rows with the same key are
    separate texts; equal rows are all counted and all returned.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    gathered = texts.mapInArrow(bundles, f"keys array<{kind}>, held_out array<boolean>, lengths binary, words binary, tokens binary")
    gathered = stored(gathered.withColumn("bundle", F.monotonically_increasing_id()), "text-bundles")
    parts = gathered.count() // 2 + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                bundle = Bundle(row)
                yield asked(row["bundle"], bundle.keys(), [np.append(bundle.word_counts, bundle.pair_counts)], parts)

    asking = "bundle long, part long, keys binary, values binary"
    counts = summed(gathered.drop("keys").mapInArrow(count, asking), "gram-counts")
    tokens, distinct, *seen = counts.agg(*(F.coalesce(F.sum(F.col("found")[i]), F.lit(0.0)) for i in range(DISCOUNTED + 3))).first()
    rates, whole = discounts(seen), tokens + distinct + 1

    def counted(texts: pa.Table, answers: pa.Table) -> tuple[Bundle, np.ndarray, np.ndarray, np.ndarray]:
        """A bundle, how often all training texts have its words and its pairs, and what the pairs keep."""
        bundle = Bundle(texts.select(["held_out", "lengths", "words", "tokens"]).to_pylist()[0])
        words, pairs = np.split(answered(answers, bundle.keys())[0], [len(bundle.words)])
        return bundle, words, pairs, rates[np.minimum(pairs, DISCOUNTED + 1).astype(int)]

    def follow(texts: pa.Table, answers: pa.Table) -> pa.Table:
        # A pair that several bundles have counts in each by its share, so once in all.
        bundle, words, pairs, keeps = counted(texts, answers)
        lost = bundle.pair_counts * (1 - keeps)
        seen = bundle.pair_counts / np.maximum(pairs, 1) * (words[bundle.word] + 1)
        values = [np.bincount(bundle.before, v, len(words)) for v in (lost, seen)]
        return pa.Table.from_batches([asked(texts["bundle"][0].as_py(), bundle.word_keys(), values, parts)])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        of_contexts = answers["contexts"].to_numpy()
        bundle, words, pairs, keeps = counted(texts, answers.filter(pa.array(~of_contexts)))
        lost, seen = answered(answers.filter(pa.array(of_contexts)), bundle.word_keys())
        # A word comes before another one as often as it occurs, since ends come before first words.
        # A context that loses nothing to discounts still leaves one count for other words.
        full = lost <= 1e-9
        total, left = words + full, np.where(full, 1, lost)
        single = np.log10((words + 1) / whole)
        weight = np.log10(left / total) - np.log10((whole - seen) / whole)
        known = np.log10(np.maximum(pairs * keeps, 1e-9) / total[bundle.before])
        scores = np.where(pairs > 0, known, weight[bundle.before] + single[bundle.word])
        of_texts = lambda values: np.add.reduceat(values, bundle.start)
        return pa.table({
            key: texts["keys"].combine_chunks().flatten(), "held_out": texts["held_out"].combine_chunks().flatten(),
            "n_tokens": np.diff(bundle.start, append=len(bundle.tokens)), "n_known": of_texts((words > 0).astype(np.int64)[bundle.tokens]),
            "train_tokens": np.full(len(bundle.start), int(tokens)), "base_score": of_texts(single[bundle.tokens]), "score": of_texts(scores[bundle.pair]),
        })

    by_bundle = lambda rows: rows.groupBy("bundle")
    counts = counts.drop("found")
    contexts = summed(by_bundle(gathered.drop("keys")).cogroup(by_bundle(counts)).applyInArrow(follow, asking), "context-sums").drop("found")
    answers = counts.withColumn("contexts", F.lit(False)).unionByName(contexts.withColumn("contexts", F.lit(True)))
    result = f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_bundle(gathered).cogroup(by_bundle(answers)).applyInArrow(score, result)
