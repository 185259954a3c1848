"""Byte-pair ids against the tokenizers library, and token files read back."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creditlake.llm import byte_pairs, pieces, token_files
from creditlake.llm.queries import tokenizer_file
from creditlake.llm.scratch import new_folder
from creditlake.llm.words import BATCH, BATCH_BYTES, in_small_batches

# Made up for the test: odd spacing, special tokens, separators, other scripts, long runs.
TEXTS = [
    None, "", " ", "a", "It's  three   spaces\n\n and\t \ttabs ", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>",
    "\x1c\x1d a\x85b  c\x00", "café 中文 ١٢ \U0001f600‍", "ab" * 5000, "=" * 700 + " " * 700 + "z", "word " * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_ids_equal_the_library(library):
    with open(tokenizer_file(), encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    for text in TEXTS[1:]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert pairs.encode(text) == ids
        assert pairs.decode(ids) == library.decode(ids, skip_special_tokens=False)
    cut = library.encode("\U0001f600", add_special_tokens=False).ids[:1]
    assert pairs.decode(cut) == library.decode(cut, skip_special_tokens=False)


def test_digests_of_all_rows(spark, library):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids_sha256 string")
    got = {r.doc_id: r for r in byte_pairs.encoded_digest(docs, tokenizer_file()).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()
    assert byte_pairs.encoded_digest(docs.limit(0), tokenizer_file()).count() == 0


def test_token_files_hold_all_ids_in_key_order(spark, library, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 2000)
    rows = [(7 * i % 101, TEXTS[i % len(TEXTS)]) for i in range(90)] + [(None, "no key"), (7, "repeated key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = new_folder(spark, "files")
    token_files.write_token_files(docs, folder, tokenizer_file(), end_id=2)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    texts, start = dict(rows[:90]), 0
    for row in got:
        assert row.start == start
        start += row.n_tokens
        if row.doc_id not in (None, 7):
            ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
            assert row.n_tokens == len(ids) and row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    found = {r.doc_id: r.ids for r in token_files.find_documents(spark, folder, [14, 21, 5000]).collect()}
    assert found == {k: library.encode(texts[k] or "", add_special_tokens=False).ids + [2] for k in (14, 21)}


def test_remembered_pieces_fit_in_little_memory():
    made = Counter()

    def make(piece: str) -> bytes:
        made["often"] += piece == " often"
        return piece.encode()

    words = pieces.Remembered(make)
    tracemalloc.start()
    for i in range(700_000):
        assert words[f" rare{i}"] == b" rare%d" % i and words[" often"] == b" often"
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 60e6 and made["often"] == 1


def test_long_texts_are_sent_in_small_batches(spark):
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.unset(BATCH_BYTES)
    docs = spark.range(0, 300, 1, 1).selectExpr("id doc_id", "repeat('long text ', 10000) text")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([len(batch)]), pa.array([batch.nbytes])], names=["n", "size"])

    got = in_small_batches(docs).mapInArrow(sizes, "n long, size long").collect()
    assert sum(r.n for r in got) == 300 and max(r.size for r in got) < 2 * BATCH
    spark.conf.set(BATCH_BYTES, "1000000")
    assert in_small_batches(docs) is docs and spark.conf.get(BATCH_BYTES) == "1000000"
    spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)


def test_index_is_minimal_and_perfect():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 1000):
        keys = np.unique(rng.integers(-(1 << 62), 1 << 62, n))
        _, slots = token_files.hash_index(keys)
        assert sorted(slots) == list(range(len(keys)))


def test_documents_are_fetched_through_the_index():
    keys, documents = [None, 3, 5, 5, 9, 12], [np.full(i + 1, i, "<u2").tobytes() for i in range(6)]
    content = bytearray(token_files.shard_bytes(keys, documents, np.dtype("<u2")))
    assert token_files.Shard(bytes(content)).places().tolist() == list(range(6))
    # Swap the documents of two slots, then spoil a fingerprint.
    slots = token_files.HEADER.size + 16 * len(keys) + 8
    content[slots + 4 : slots + 8], content[slots + 12 : slots + 16] = content[slots + 12 : slots + 16], content[slots + 4 : slots + 8]
    assert token_files.Shard(bytes(content)).places().tolist() != list(range(6))
    content[slots] ^= 1
    with pytest.raises(ValueError):
        token_files.Shard(bytes(content)).places()


def test_empty_table(spark):
    folder = new_folder(spark, "files")
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, folder, tokenizer_file(), end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0
