"""Token ids of documents in binary files with keyed access.

A file holds one shard: consecutive documents in ascending key order. All numbers are little-endian.

========== ======================= ==========================================================
part       type                    content
========== ======================= ==========================================================
header     8 bytes, 4 x uint32     ``TOKENS01``, documents, distinct keys, buckets, bytes an id
keys       int64 x documents       keys in file order (0 for a null key; those come first)
ends       uint64 x documents      ids up to and with each document
pilots     int64 x buckets         what the hash index tries for each bucket
slots      2 x uint32 x keys       fingerprint of the slot's key, and its first document
payload    uint16 or uint32        the ids of all documents, one after another
========== ======================= ==========================================================

The index is a minimal perfect hash: every distinct key has a slot of its own and no slot is
empty. A key's bucket gives a pilot, which gives the slot; the fingerprint refuses other keys.
Shards are Spark output files, so retries and lost executors leave no half-written shard.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlake.llm.pieces import Remembered, byte_letters, pieces

MAGIC = b"TOKENS01"
HEADER = struct.Struct("<8s4I")
#: Bytes of ids after which a shard ends with the document at hand.
SHARD_BYTES = 4 << 20
KEYS_PER_BUCKET = 4


def mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """64 well-mixed bits for each key and seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hash_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pilots of the buckets, and the slot of each of the distinct keys.

    Full buckets are placed first, by trying pilots until all their keys fall on free slots. A
    bucket with one key takes any free slot, stored as a negative pilot, so every slot is used.
    """
    n = len(keys)
    buckets = max(1, -(-n // KEYS_PER_BUCKET))
    pilots, slots, free = np.zeros(buckets, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    bucket = (mixed(keys, 0) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    members = np.split(order, np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])
    single = []
    for b in sorted(range(buckets), key=lambda b: -len(members[b])):
        own = members[b]
        if len(own) == 1:
            single.append(b)
            continue
        first = 1
        while len(own):
            tries = np.arange(first, first + 64)
            at = (mixed(keys[own][None, :], tries[:, None]) % np.uint64(n)).astype(np.int64)
            good = free[at].all(1) & (np.diff(np.sort(at, 1), axis=1) > 0).all(1)
            if good.any():
                pick = int(good.argmax())
                pilots[b], slots[own] = tries[pick], at[pick]
                free[at[pick]] = False
                break
            first += 64
    for b, slot in zip(single, np.flatnonzero(free)):
        pilots[b], slots[members[b]] = -slot - 1, slot
    return pilots, slots


def shard_bytes(keys: list[int | None], documents: list[bytes], id_type: np.dtype) -> bytes:
    """A file's content; keys ascend, nulls first, and may repeat."""
    table = np.array([k or 0 for k in keys], np.int64)
    null = sum(k is None for k in keys)
    distinct, first = np.unique(table[null:], return_index=True)
    pilots, slots = hash_index(distinct)
    index = np.zeros((len(distinct), 2), np.uint32)
    index[slots, 0], index[slots, 1] = fingerprint(distinct), first + null
    ends = np.cumsum([len(d) // id_type.itemsize for d in documents], dtype=np.uint64)
    head = HEADER.pack(MAGIC, len(keys), len(distinct), len(pilots), id_type.itemsize)
    return b"".join([head, table.tobytes(), ends.tobytes(), pilots.tobytes(), index.tobytes(), *documents])


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """A file's content, read in place."""

    def __init__(self, content: bytes):
        magic, n, distinct, buckets, width = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEADER.size
        self.keys = np.frombuffer(content, np.int64, n, at)
        self.ends = np.frombuffer(content, np.uint64, n, at := at + 8 * n).astype(np.int64)
        self.pilots = np.frombuffer(content, np.int64, buckets, at := at + 8 * n)
        self.slots = np.frombuffer(content, np.uint32, 2 * distinct, at := at + 8 * buckets).reshape(-1, 2)
        #: Documents whose key is not null.
        self.keyed = n - int(self.slots[:, 1].min()) if distinct else 0
        self.ids = np.frombuffer(content, np.dtype(f"<u{width}"), int(self.ends[-1]) if n else 0, at + 8 * distinct)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, or -1, in constant time a key."""
        if not len(self.slots):
            return np.full(len(keys), -1)
        pilots = self.pilots[(mixed(keys, 0) % np.uint64(len(self.pilots))).astype(np.int64)]
        slots = np.where(pilots < 0, -pilots - 1, (mixed(keys, np.maximum(pilots, 0)) % np.uint64(len(self.slots))).astype(np.int64))
        return np.where(self.slots[slots, 0] == fingerprint(keys), self.slots[slots, 1].astype(np.int64), -1)

    def places(self) -> np.ndarray:
        """Every document's place by its key: null keys first, then what the index has for each
        distinct key, followed by the key's repeats."""
        null = len(self.keys) - self.keyed
        keys, first, repeats = np.unique(self.keys[null:], return_index=True, return_counts=True)
        found = self.find(keys)
        if (found < 0).any():
            raise ValueError("the index misses a key of the file")
        return np.concatenate([np.arange(null), np.repeat(found - first, repeats) + np.arange(self.keyed)])

    def document(self, at: int) -> np.ndarray:
        return self.ids[self.ends[at - 1] if at else 0 : self.ends[at]]


class Encoder:
    """The byte-level tokenizer of a file, which encodes each distinct word of a process once."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        self.kind = "H" if self.size <= 1 << 16 else "I"
        letters, model = byte_letters(), self.tokenizer.model
        self.words = Remembered(lambda word: array(self.kind, [t.id for t in model.tokenize("".join([letters[b] for b in word.encode()]))]).tobytes())

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self.special):
            return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.words.__getitem__, pieces(text)))


@lru_cache(1)
def encoder(source: str) -> Encoder:
    return Encoder(source)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and store the ids in ascending key order in a new folder.

    Keys are integers. A null text has only its end id; repeated keys stand next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(source.value)
        id_type = np.dtype(f"<u{array(tokens.kind).itemsize}")
        end, number = np.array([end_id], id_type).tobytes(), 0
        keys: list[int | None] = []
        documents: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            ids = sum(map(len, documents)) // id_type.itemsize
            content = shard_bytes(keys, documents, id_type)
            return pa.record_batch([pa.array([number], pa.int64()), pa.array([ids], pa.int64()), pa.array([content], pa.binary())], names=["number", "ids", "content"])

        for batch in batches:
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                documents.append(tokens.encode(value.as_py() or "") + end)
                keys.append(k)
                size += len(documents[-1])
                if size >= SHARD_BYTES:
                    yield shard()
                    keys, documents, size, number = [], [], 0, number + 1
        if keys:
            yield shard()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    shards = ordered.mapInArrow(encoded, "number long, ids long, content binary")
    # The text writer stores a string's bytes as they are, so each file is one shard and a line end.
    (shards.select(F.spark_partition_id().alias("part"), "number", "ids", F.col("content").cast("string"))
     .write.partitionBy("part", "number", "ids").text(folder))


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """One row per stored document: key, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    Every document is fetched by its key through the file's index."""
    of_path = {name: F.regexp_extract("path", rf"/{name}=(\d+)/", 1).cast("long").alias(name) for name in ("part", "number", "ids")}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    sizes = files.select(*of_path.values())
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("number")) - F.col("ids")
    starts = sizes.select("part", "number", within.alias("within")).join(parts.select("part", before.alias("before")), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, content in zip(*batch.columns):
                shard = Shard(content.as_py())
                n = len(shard.keys)
                at = shard.places()
                crc = [zlib.crc32(shard.document(i).astype("<u4")) for i in at.tolist()]
                lengths = np.diff(shard.ends, prepend=0)[at]
                yield pa.record_batch([pa.array([part.as_py()] * n, pa.int64()), pa.array([number.as_py()] * n, pa.int64()), pa.array(shard.keys, mask=np.arange(n) < n - shard.keyed), pa.array(shard.ends[at] - lengths), pa.array(lengths), pa.array(crc, pa.int64())], names=["part", "number", key, "at", "n_tokens", "ids_crc32"])

    rows = files.select(of_path["part"], of_path["number"], "content").mapInArrow(documents, f"part long, number long, `{key}` long, at long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "number"]).select(key, (F.col("before") + F.col("within") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def find_documents(spark: SparkSession, folder: str, keys: list[int], key: str = "doc_id") -> DataFrame:
    """Key and ``ids`` of the stored documents with one of a few keys, through the files' indexes."""
    wanted = np.array(sorted(set(keys)), np.int64)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard(content.as_py())
                at = shard.find(wanted)
                hit = [(k, i) for k, i in zip(wanted.tolist(), at.tolist()) if i >= 0 and shard.keys[i] == k]
                yield pa.record_batch([pa.array([k for k, _ in hit], pa.int64()), pa.array([shard.document(i).tolist() for _, i in hit], pa.list_(pa.int64()))], names=[key, "ids"])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(found, f"`{key}` long, ids array<long>")
