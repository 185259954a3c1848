"""Words and their hashes for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that are no part of a letter-and-digit word; all bytes of non-ASCII characters are.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE = 1 << 20
#: Bytes of the batches in which Spark sends texts to Python, and the setting that limits them.
BATCH, BATCH_BYTES = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"
BASE = 0x9E3779B97F4A7C15
LOWER = np.array([b + 32 * (65 <= b <= 90) for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte.
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i for i below at least n, modulo 2 ** 64."""
    return _powers(1 << max(SLICE + (SLICE >> 2), n).bit_length())


class Texts:
    """The UTF-8 bytes of several texts in one array, with a space before and after each."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        n = len(column)
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
        raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if n else np.empty(0, np.uint8)
        lengths = np.diff(offsets)
        #: First byte of each text, and the byte after its last.
        self.start = offsets[:-1] - offsets[0] + np.arange(1, n + 1)
        self.end = self.start + lengths
        self.bytes = np.full(len(raw) + n + 1, 32, np.uint8)
        self.bytes[np.arange(len(raw)) + np.repeat(np.arange(1, n + 1), lengths)] = raw

    def prefix_hashes(self) -> np.ndarray:
        """Sums from which ``span_hashes`` takes the hash of any span."""
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[self.bytes] * powers(len(self.bytes))[0][: len(self.bytes)], out=sums[1:])
        return sums

    def words(self, ends_word: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and hash of every word, and the first word of each text (with the count last)."""
        if lower:
            self.bytes = LOWER[self.bytes]
        inside = ~ends_word[self.bytes]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        start, end = edges[::2], edges[1::2]
        return start, span_hashes(self.prefix_hashes(), start, end), np.append(np.searchsorted(start, self.start), len(start))


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Equal spans have equal hashes wherever they stand; others almost surely differ."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` word hashes, runs across texts included."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + words[i : n + i]
    return mix(out)


def word_hashes(phrase: str) -> np.ndarray:
    """The hashes of a phrase's lower-case letter-and-digit words."""
    return Texts(pa.array([phrase])).words(NOT_ALNUM)[1]


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with a limit on the bytes that its session sends to Python at once.

    Spark's usual limit is a number of rows, so long texts would fill the memory of both processes.
    The setting stays, since Spark reads it when the result is used; one made before is kept.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, str(BATCH))
    return docs


def slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE`` bytes in the column ``text``."""
    for batch in batches:
        if not len(batch):
            continue
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + SLICE, "right")))
            yield batch.slice(at, to - at)
            at = to
