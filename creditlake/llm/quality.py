"""Quality classifier: learned vectors of hashed words and character n-grams, averaged per document.

A document is the mean of the vectors of its words and of the three- and four-byte strings in and
around them, and of two marks, one for words that the same word follows and one for the others.
Two output rows and a softmax turn the mean into a probability. Vectors and output
rows are trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.words import BASE, WHITE, Texts, in_small_batches, slices

#: Hash buckets that share the vectors.
BUCKETS = 1 << 18
#: Labelled documents that training reads at most: those whose keys have the smallest hashes.
TRAINING_DOCUMENTS = 4000
DIMENSIONS, EPOCHS, RATE = 8, 12, 20.0


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature of several texts, and the index of its text."""
    start, words, first = texts.words(WHITE, lower=False)
    repeats = np.append(words[1:] == words[:-1], False).astype(np.uint64)[: len(words)]
    buckets, places = [words % np.uint64(BUCKETS), repeats], [start, start]
    white = WHITE[texts.bytes]
    signs = np.where(white, 32, texts.bytes).astype(np.uint64)
    for size in (3, 4):
        n = len(signs) - size + 1
        if n <= 0:
            continue
        inner = ~white[1 : n + 1]
        gram = signs[:n].copy()
        for i in range(1, size):
            gram = gram << np.uint64(8) | signs[i : n + i]
            if 1 < i < size - 1:
                inner &= ~white[i : n + i]
        at = np.flatnonzero(inner)
        buckets.append((gram[at] * np.uint64(BASE) + np.uint64(size)) * np.uint64(BASE) >> np.uint64(64 - BUCKETS.bit_length() + 1))
        places.append(at + 1)
    place = np.concatenate(places)
    return np.concatenate(buckets).astype(np.int64), np.searchsorted(texts.start, place, "right") - 1


@dataclass
class Model:
    """The softmax's log odds of class 1 are ``bias`` plus the mean of the features' ``weights``."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        bucket, text = features(Texts(column))
        n = len(column)
        mean = np.bincount(text, self.weights[bucket], n) / np.maximum(np.bincount(text, minlength=n), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -50, 50)))


def train(documents: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> Model:
    """Fit to documents given as distinct buckets, their shares, and the class 0 or 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(documents)):
            bucket, share, label = documents[i]
            rate = RATE * (1 - step / steps)
            mean = share @ vectors[bucket]
            odds = np.exp(output @ mean + bias - (output @ mean + bias).max())
            error = -odds / odds.sum()
            error[label] += 1
            back = error @ output
            output += 0.02 * rate * np.outer(error, mean)
            bias += 0.002 * rate * error
            vectors[bucket] += rate * np.sqrt(share)[:, None] * back * 0.05
            step += 1
    return Model((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """Train on the whole texts of up to ``TRAINING_DOCUMENTS`` keys that ``labels`` marks 0 or 1.

    Without a labelled document every score is 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("draw"))
    chosen = marked.orderBy("draw", "label").limit(TRAINING_DOCUMENTS)
    # The labels chosen are few by that limit, so the texts stay where they are.
    chosen = in_small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("draw", "text", "label")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bucket, of = features(Texts(batch.column(1)))
            pair, count = np.unique(of * BUCKETS + bucket, return_counts=True)
            ends = np.searchsorted(pair, np.arange(len(batch) + 1) * BUCKETS)
            lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
            yield pa.record_batch([batch.column(0), lists(pair % BUCKETS, pa.int32()), lists(count, pa.int32()), batch.column(2)], names=["draw", "bucket", "count", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = []
        for batch in batches:
            for bucket, count, label_ in zip(batch["bucket"], batch["count"], batch["label"].to_pylist()):
                count = count.values.to_numpy().astype(np.float32)
                if len(count):
                    documents.append((bucket.values.to_numpy(), count / count.sum(), label_))
        if documents:
            model = train(documents)
            yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    # Only the weights come to the driver, which has less memory than a task.
    rows = chosen.mapInArrow(counted, "draw long, bucket array<int>, count array<int>, label int").repartition(1).sortWithinPartitions("draw", "label")
    learnt = rows.mapInArrow(learn, "weights binary, bias double").collect()
    return Model(np.frombuffer(learnt[0].weights, np.float32), learnt[0].bias) if learnt else Model(np.zeros(BUCKETS, np.float32), 0.0)


def scored(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the probability of class 1.

    Null and empty texts get the score of a document without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            yield pa.record_batch([*batch.columns, pa.array(shared.value.score(batch.column(at)), pa.float64())], names=[*names, "quality_score"])

    return in_small_batches(docs).mapInArrow(run, docs.select("*", F.lit(0.0).alias("quality_score")).schema)


def remainder(key: str, parts: int) -> Column:
    """The checksum of a key's text, modulo ``parts``: a split that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts
