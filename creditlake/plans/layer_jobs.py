"""Jobs that read raw CSV lines or build, store and check the loan layers."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import encoding, profiling
from creditlake.plans.layers import (
    build_bronze,
    build_silver,
    fit_state,
    gold_as_arrays,
    gold_from_records,
    prepare_gold,
    run_layers,
)
from creditlake.schema import CATEGORY_COLUMNS, RAW_SCHEMA
from creditlake.sources.csv_text import parse_lines, problems
from creditlake.sources.storage import job_dir, path_exists, read_layer, sink, write_layer
from creditlake.sources.tables import intake_lines, loan_records


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV lines parsed with a header row and types inferred over all files."""
    return parse_lines(intake_lines(spark, root))


def csv_scan_with_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV lines parsed against the loan schema, with no inference pass."""
    return parse_lines(intake_lines(spark, root), RAW_SCHEMA)


def intake_problems(spark: SparkSession, root: str) -> DataFrame:
    """Everything that reading the raw CSV silently loses or pads, with file and line."""
    return problems(intake_lines(spark, root), RAW_SCHEMA, ["file_id", "line_no"])


def bronze_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw CSV and store it unchanged as bronze; returns the stored rows."""
    location = out_dir or job_dir(spark, "bronze", root)
    write_layer(build_bronze(intake_lines(spark, root)), location)
    return read_layer(spark, location)


def bronze_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store parsed CSV rows as bronze, replacing the last run; reports rows written."""
    return sink(build_bronze(intake_lines(spark, root)), out_dir or job_dir(spark, "bronze", root))


def silver_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Silver from loan records (employment fill, pinned types), stored and returned."""
    silver, _ = build_silver(loan_records(spark, root))
    location = out_dir or job_dir(spark, "silver", root)
    write_layer(silver, location)
    return read_layer(spark, location)


def silver_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store silver, replacing the last run; reports rows written."""
    silver, _ = build_silver(loan_records(spark, root))
    return sink(silver, out_dir or job_dir(spark, "silver", root))


def gold_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Gold from loan records, stored with slot names in the vector metadata.

    The fitted vocabularies are stored beside it (``<out>_vocabulary``); the rows
    are returned with ``features`` as an array of doubles.
    """
    location = (out_dir or job_dir(spark, "gold", root)).rstrip("/")
    gold, state = gold_from_records(loan_records(spark, root))
    write_layer(gold, location)
    write_layer(state.vocabulary.to_frame(spark), f"{location}_vocabulary")
    return gold_as_arrays(read_layer(spark, location))


def gold_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store gold with its slot names, replacing the last run; reports rows written."""
    gold, _ = gold_from_records(loan_records(spark, root))
    return sink(gold, out_dir or job_dir(spark, "gold", root))


def layered_etl(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raw CSV lines to stored bronze, silver and gold; returns stored gold."""
    gold, _ = run_layers(spark, build_bronze(intake_lines(spark, root)), out_dir or job_dir(spark, "layers", root))
    return gold_as_arrays(gold)


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """A stored loan layer with all rows, columns and types; a missing path raises."""
    return loan_records(spark, root)


def write_verify(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write loan records as a layer, read it back and reconcile it with the source."""
    source = loan_records(spark, root)
    location = out_dir or job_dir(spark, "write_verify", root)
    write_layer(source, location)
    stored = spark.read.parquet(location) if path_exists(spark, location) else None
    return profiling.reconcile(spark, source, stored)


def category_vocabulary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The fitted category vocabularies, saved for reuse on new rows."""
    vocab = encoding.fit_vocabulary(loan_records(spark, root), CATEGORY_COLUMNS)
    location = out_dir or job_dir(spark, "vocabulary", root)
    write_layer(vocab, location)
    return read_layer(spark, location)


def _vocabulary(records: DataFrame) -> encoding.Vocabulary:
    return encoding.Vocabulary.from_frame(encoding.fit_vocabulary(records, CATEGORY_COLUMNS), CATEGORY_COLUMNS)


def string_index(spark: SparkSession, root: str) -> DataFrame:
    """Index of each categorical value by falling frequency; null gets k."""
    records = loan_records(spark, root)
    indexed = encoding.string_index(records, _vocabulary(records))
    return indexed.select("application_id", "batch_id", *[f"{c}_index" for c in CATEGORY_COLUMNS])


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One indicator block per categorical column, one slot per category seen."""
    records = loan_records(spark, root)
    blocks = encoding.one_hot_blocks(records, _vocabulary(records))
    return blocks.select("application_id", "batch_id", *[f"{c}_vec" for c in CATEGORY_COLUMNS])


def encoding_pipeline(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit indexers, encoders and assembler once, save them, apply them to the same rows.

    The fitted ``PipelineModel`` is stored under the job's folder (``model``) so
    later runs can load it and encode new rows identically.
    """
    records = loan_records(spark, root)
    fill, vocab = fit_state(records)
    silver, _ = build_silver(records, fill=fill)
    prepared = prepare_gold(silver)
    model = encoding.encoding_model(prepared, vocab)
    location = out_dir or job_dir(spark, "encoding_pipeline", root)
    model.write().overwrite().save(f"{location}/model")
    encoded = model.transform(prepared)
    return encoded.select(
        "application_id",
        "batch_id",
        *[f"{c}_index" for c in CATEGORY_COLUMNS],
        *[encoding.block_array(encoded, f"{c}_vec").alias(f"{c}_vec") for c in CATEGORY_COLUMNS],
        vector_to_array(F.col("features")).alias("features"),
    )


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The gold feature vector of every record, as an array of doubles."""
    gold, _ = gold_from_records(loan_records(spark, root), keep=["application_id", "batch_id"])
    return gold_as_arrays(gold).select("application_id", "batch_id", "features")


def feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Slot, name and kind of every slot of the gold feature vector."""
    gold, _ = gold_from_records(loan_records(spark, root))
    return encoding.feature_names_frame(gold)
