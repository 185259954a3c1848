"""Category vocabularies, indices, one-hot blocks and the feature vector.

The vocabulary of every categorical column is fitted in one aggregate pass
(counts per value with map-side combine), ordered by falling row count with
ties in byte order. It is kept as a small table so it can be saved, inspected
and reapplied to new rows. Applying it uses stock MLlib stages built from that
table (``StringIndexerModel``, ``OneHotEncoderModel``, ``VectorAssembler``), so
the encoding runs JVM-side and can be saved and reloaded as a ``PipelineModel``.

Semantics: k categories map to indices 0..k-1; null and values unseen at fit
time map to k and get an all-zero block. Every one of the k categories keeps a
slot (no baseline is dropped). Slots are named ``<column>_vec_<value>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES


def fit_vocabulary(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``(column, value, idx, rows)`` for every non-null value of every column.

    One scan: the columns are unpivoted and counted per (column, value) with
    partial aggregation, so a hot value costs one counter per task. The ranking
    window runs over the distinct values only.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    rank = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("value"))
    return counts.select(
        "column", "value", (F.row_number().over(rank) - 1).cast("int").alias("idx"), "rows"
    )


class Vocabulary:
    """Fitted category labels per column, in index order."""

    def __init__(self, labels: dict[str, list[str]], columns: Sequence[str] | None = None):
        self.columns = list(columns or labels.keys())
        self.labels = {c: list(labels.get(c, [])) for c in self.columns}

    @classmethod
    def from_frame(cls, vocab: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> "Vocabulary":
        """Collect a vocabulary table: it names the vector's slots, which the driver holds anyway."""
        labels: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
        for row in vocab.where(F.col("column").isin(list(columns))).collect():
            labels[row["column"]].append((row["idx"], row["value"]))
        return cls({c: [v for _, v in sorted(items)] for c, items in labels.items()}, columns)

    @classmethod
    def load(cls, spark: SparkSession, location: str, columns: Sequence[str] = CATEGORY_COLUMNS) -> "Vocabulary":
        """Read a stored vocabulary table (``column, value, idx``) back for new rows."""
        return cls.from_frame(spark.read.parquet(location), columns)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The labels as a ``(column, value, idx)`` table (without counts)."""
        rows = [(c, v, i) for c in self.columns for i, v in enumerate(self.labels[c])]
        return spark.createDataFrame(rows, "column string, value string, idx int")

    def width(self) -> int:
        return sum(len(v) for v in self.labels.values())


def indexers(vocab: Vocabulary, suffix: str = "_index") -> list[StringIndexerModel]:
    """One StringIndexerModel per column; null and unseen values get index k."""
    return [
        StringIndexerModel.from_labels(
            vocab.labels[c], inputCol=c, outputCol=c + suffix, handleInvalid="keep"
        )
        for c in vocab.columns
    ]


def string_index(df: DataFrame, vocab: Vocabulary, suffix: str = "_index") -> DataFrame:
    """Add ``<column>_index`` doubles: the value's index, k for null or unseen."""
    return PipelineModel(stages=indexers(vocab, suffix)).transform(df)


def one_hot_encoder(indexed: DataFrame, vocab: Vocabulary) -> tuple[list[OneHotEncoderModel], list[str]]:
    """The encoder as a list of stages, and its block columns.

    A column without any value has no category to encode and no block; with no
    such column left there is no stage.
    """
    known = [c for c in vocab.columns if vocab.labels[c]]
    blocks = [c + "_vec" for c in known]
    return ([OneHotEncoder(inputCols=[c + "_index" for c in known], outputCols=blocks).fit(indexed)] if known else []), blocks


def block_array(df: DataFrame, column: str) -> Column:
    """A column's block as an array of doubles, empty when the column has no category."""
    return vector_to_array(F.col(column)) if column in df.columns else F.array().cast("array<double>")


def encoding_model(
    df: DataFrame,
    vocab: Vocabulary,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    features_col: str = "features",
) -> PipelineModel:
    """Indexers, one-hot encoder and assembler for ``df``'s schema, as one model.

    The encoder is fitted on an empty frame: the index columns carry their
    category count in metadata, so no data is scanned.
    """
    index = PipelineModel(stages=indexers(vocab))
    encoder, vec_cols = one_hot_encoder(index.transform(df.limit(0)), vocab)
    assembler = VectorAssembler(
        inputCols=list(numeric) + vec_cols, outputCol=features_col, handleInvalid="keep"
    )
    return PipelineModel(stages=[*index.stages, *encoder, assembler])


def one_hot_blocks(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``<column>_vec`` as arrays of doubles, one slot per category."""
    encoded = string_index(df, vocab)
    for stage in one_hot_encoder(encoded.limit(0), vocab)[0]:
        encoded = stage.transform(encoded)
    return encoded.withColumns({f"{c}_vec": block_array(encoded, f"{c}_vec") for c in vocab.columns})


def feature_names(df: DataFrame, features_col: str = "features") -> list[tuple[int, str, str]]:
    """``(slot, name, kind)`` for every slot, read from the vector's metadata."""
    meta = df.schema[features_col].metadata.get("ml_attr", {})
    attrs = meta.get("attrs", {})
    slots = []
    for kind, items in attrs.items():
        for a in items:
            slots.append((int(a["idx"]), a.get("name", f"slot_{a['idx']}"), kind))
    slots.sort()
    return slots


def feature_names_frame(df: DataFrame, features_col: str = "features") -> DataFrame:
    """The slot names of a vector column as a ``(slot, feature, kind)`` table."""
    return df.sparkSession.createDataFrame(
        feature_names(df, features_col), "slot int, feature string, kind string"
    )
