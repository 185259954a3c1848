"""From raw documents to the token ids of a training corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables. Its result is stored and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import byte_pairs, mixture, quality, repeated_passages, similar_texts
from creditlake.llm.queries import KEEP_SCORE, quality_model, table, tokenizer_file
from creditlake.llm.scratch import stored

#: Bytes of a passage that may not occur twice: less than fifty words of any language here.
PASSAGE = 200


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.scored(docs, quality_model(spark, folder))
    return scored.where(F.col("quality_score") >= KEEP_SCORE).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 percent.

    Rows are told apart by all of their columns, since different texts may share a ``doc_id``. Rows
    equal in all columns are one document that was delivered more than once.
    """
    rows = docs.withColumn("document_row", F.xxhash64(*docs.columns))
    keyed = rows.select(F.struct("doc_id", "document_row").alias("document"), "text")
    groups = similar_texts.similar_texts(keyed, size=5, percent=80, key="document")
    others = groups.where("component_id <> document").select("document.document_row").distinct()
    return rows.dropDuplicates(["document_row"]).join(others, "document_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages that still occur more than once out of all documents."""
    cut = repeated_passages.without_repeats(docs, PASSAGE, characters=True)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share of the words."""
    return mixture.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in the mix."""
    return byte_pairs.encoded_ids(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
