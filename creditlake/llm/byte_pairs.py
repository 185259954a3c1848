"""Byte-pair encoding of whole documents and decoding of their ids.

A word is held as two short contiguous lists: its parts and the merge rank of every pair of
neighbouring parts. The smallest rank is found by a scan, its boundary is deleted and the two
neighbouring ranks are refreshed, until no pair can be merged. Words too long for repeated
scans take the same merges in the same order from a heap.

A null or empty text has no ids. Columns other than the key and the text are ignored.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from creditlake.llm.pieces import Remembered, byte_letters, pieces
from creditlake.llm.words import in_small_batches

NEVER = 1 << 60
#: Parts up to which repeated scans are cheaper than a heap.
SHORT = 256


class BytePairs:
    """A byte-level vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, source: str):
        data = json.loads(source)
        vocab, letters = data["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.first = [vocab[x] for x in letters]
        self.rank: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for pair in data["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[left], vocab[right]] = len(self.made)
            self.made.append(vocab[left + right])
        byte_of = {x: i for i, x in enumerate(letters)}
        self.bytes_of = {i: bytes(byte_of[x] for x in token) for token, i in vocab.items() if i not in self.special.values()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.words = Remembered(lambda word: array("I", self.encode_word(word.encode())).tobytes())

    def encode_word(self, word: bytes) -> list[int]:
        parts = [self.first[b] for b in word]
        if len(parts) > SHORT:
            return self._encode_long(parts)
        rank, made = self.rank.get, self.made
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            parts[at] = made[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NEVER)
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        n, rank = len(parts), self.rank.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            least, i = heapq.heappop(heap)
            j = after[i] if parts[i] >= 0 else n
            if j >= n or rank((parts[i], parts[j])) != least:
                continue  # one of the two parts has been merged since
            parts[i], parts[j], after[i] = self.made[least], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := rank((parts[i], parts[after[i]]))) is not None:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := rank((parts[before[i]], parts[i]))) is not None:
                heapq.heappush(heap, (r, before[i]))
        return [x for x in parts if x >= 0]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the vocabulary's special tokens are recognised in it."""
        ids = array("I")
        for part in self.special_split.split(text) if any(x in text for x in self.special) else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.frombytes(b"".join(map(self.words.__getitem__, pieces(part))))
        return ids.tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def vocabulary(source: str) -> BytePairs:
    return BytePairs(source)


def encoded_digest(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode its ids again, and return the count and digests of both.

    One row per input row: the key, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas)
    and ``decoded_sha256`` (the decoded text in UTF-8).
    """
    source = _shared(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(source.value)
        decimal = [str(i) for i in range(max(pairs.bytes_of) + 1)]
        for batch in batches:
            rows = []
            for value in batch.column(1):
                ids = pairs.encode(value.as_py() or "")
                rows.append((len(ids), sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(), sha256(pairs.decode(ids).encode()).hexdigest()))
            n, ids_hash, text_hash = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())], names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return in_small_batches(docs).select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_ids(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``ids`` (array of int) and ``n_tokens`` of every row."""
    source = _shared(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(source.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [pairs.encode(value.as_py() or "") for value in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64())], names=[key, "ids", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return in_small_batches(docs).select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>, n_tokens long")


def _shared(docs: DataFrame, path: str):
    """The vocabulary file's text for the tasks: a few MB, whatever the input."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())
