"""The operators of this package over the tables of texts, vectors and web pages.

Every function takes the session and the folder that holds the tables as ``<name>.parquet``,
reads the whole table and returns one row per document, vector or page unless it says otherwise.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import byte_pairs, graph_search, licenses, likelihood, mixture, quality, similar_vectors, token_files, web_archive
from creditlake.llm import repeated_passages as repeats
from creditlake.llm import similar_texts as overlaps
from creditlake.llm.scratch import new_folder, stored

#: Quality scores from here on count as good: few good documents are worth losing.
KEEP_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-pair vocabulary and decode its ids again."""
    return byte_pairs.encoded_digest(table(spark, folder, "documents"), tokenizer_file())


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to indexed binary files and list what the files hold."""
    files = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), files, tokenizer_file(), end_id=2)
    return token_files.read_token_files(spark, files)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence phrases and notices in every document."""
    return licenses.license_mentions(table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> quality.Model:
    """Learn from the labelled documents, holding out those whose key's checksum is divisible by 5."""
    labels = table(spark, folder, "labels").where(quality.remainder("doc_id", 5) != 0).select("doc_id", "quality")
    return quality.fit(table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; ``predicted`` is 1 from ``KEEP_SCORE`` on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.scored(docs, quality_model(spark, folder)).select(
        "doc_id", (quality.remainder("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and into which shards they go."""
    docs = table(spark, folder, "documents")
    sizes = stored(mixture.with_blocks(docs.select("doc_id", "source", mixture.word_count("text").alias("size"))), "sizes")
    return mixture.drawn_words(sizes, mixture.plan(sizes)).select("doc_id", "size", "source_size", "target", "taken", "shards")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model of six sevenths of them."""
    return likelihood.text_likelihood(table(spark, folder, "documents"), quality.remainder("doc_id", 7) == 2)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vector's near duplicates of the same label and keep one vector of every group."""
    return similar_vectors.near_duplicates(table(spark, folder, "embeddings"), least=0.93)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return graph_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all passages of 400 bytes and more that occur more than once, and describe what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs, length=400).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose three-word shingles agree to 90 percent."""
    return overlaps.similar_texts(table(spark, folder, "documents"), size=3, percent=90)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, equal ones once, and list what the archive holds."""
    archive = new_folder(spark, "web-archive")
    web_archive.write_archive(table(spark, folder, "pages"), archive, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return web_archive.read_pages(spark, archive)
