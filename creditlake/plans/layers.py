"""Bronze, silver and gold: the layered ETL.

* bronze: the raw CSV parsed with a header and inferred types, unchanged;
* silver: employment length filled with the median, seven numeric columns
  pinned to int or double (text that is not a number becomes null);
* gold: housing status filled, home-owner flag, numeric gaps set to 0, the
  target renamed ``label`` (left null when unknown), one-hot blocks and one
  feature vector per row whose slot names travel in the column metadata.

No step drops a row. Each layer is written in overwrite mode and the next one
is built from the stored layer, so lineage is cut at every layer and a failed
stage never recomputes the raw parse. The fitted state (employment fill,
category vocabularies, the encoding pipeline) is returned to the caller so it
can be saved and reapplied to new rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators.cleaning import cast_columns, fill_category, fill_numeric, fill_value, membership_flag
from creditlake.operators.encoding import Vocabulary, encoding_model, fit_vocabulary
from creditlake.operators.quantiles import median_value
from creditlake.schema import CATEGORY_COLUMNS, EMPLOYMENT_COLUMN, LABEL_COLUMN, NUMERIC_FEATURES, STATUS_COLUMN
from creditlake.sources.csv_text import parse_lines
from creditlake.sources.storage import read_layer, write_layer


# Asks for the employment fill to be fitted; None means that there was nothing to fit.
FIT = "fit"
# Rank error of the employment median: the summary's size depends on it alone.
MEDIAN_ERROR = 1e-4


def build_bronze(lines: DataFrame) -> DataFrame:
    """Parse CSV lines (file, line number, text) with a header and inferred types."""
    return parse_lines(lines)


def build_silver(
    bronze: DataFrame, fill: float | str | None = FIT, relative_error: float = MEDIAN_ERROR
) -> tuple[DataFrame, float | None]:
    """Silver rows and the employment fill used.

    Without ``fill`` the median of the observed employment lengths is fitted,
    within ``relative_error`` of the median rank. When every value is missing
    nothing is filled, and a saved fill of None fills nothing either.
    """
    if fill == FIT:
        fill = median_value(bronze, EMPLOYMENT_COLUMN, relative_error)
    silver = cast_columns(fill_value(bronze, EMPLOYMENT_COLUMN, fill))
    return silver, fill


def prepare_gold(silver: DataFrame) -> DataFrame:
    """Gold's row rules before encoding: fills, flag and the label."""
    prepared = fill_numeric(membership_flag(fill_category(silver)))
    return prepared.withColumn(LABEL_COLUMN, F.col(STATUS_COLUMN).cast("int"))


@dataclass
class GoldState:
    """Fitted state of a gold build, reusable on new rows."""

    fill: float | None
    vocabulary: Vocabulary
    encoder: PipelineModel


def build_gold(
    silver: DataFrame,
    fill: float | None,
    vocabulary: Vocabulary | None = None,
    keep: Sequence[str] = (),
    encoder: PipelineModel | None = None,
) -> tuple[DataFrame, GoldState]:
    """Gold rows with ``features`` as an ML vector, and the fitted state.

    Without ``vocabulary`` it is fitted on ``silver``: every non-null value of
    each categorical column, by falling row count, ties in byte order. A saved
    ``encoder`` (with its vocabulary) is applied as it is.
    """
    prepared = prepare_gold(silver)
    if vocabulary is None:
        vocabulary = Vocabulary.from_frame(fit_vocabulary(prepared, CATEGORY_COLUMNS), CATEGORY_COLUMNS)
    if encoder is None:
        encoder = encoding_model(prepared, vocabulary)
    gold = encoder.transform(prepared).select(*keep, *NUMERIC_FEATURES, "features", LABEL_COLUMN)
    return gold, GoldState(fill, vocabulary, encoder)


def gold_as_arrays(gold: DataFrame) -> DataFrame:
    """Gold with ``features`` as ``array<double>`` for consumers outside MLlib."""
    return gold.withColumn("features", vector_to_array(F.col("features")))


def fit_state(records: DataFrame) -> tuple[float | None, Vocabulary]:
    """The employment fill and the category vocabularies.

    Silver leaves the categorical columns as they are, so fitting both on the
    records gives the same state as fitting the median on bronze and the
    vocabularies on silver.
    """
    vocabulary = Vocabulary.from_frame(fit_vocabulary(records, CATEGORY_COLUMNS), CATEGORY_COLUMNS)
    return median_value(records, EMPLOYMENT_COLUMN, MEDIAN_ERROR), vocabulary


def gold_from_records(records: DataFrame, keep: Sequence[str] = ("application_id",)) -> tuple[DataFrame, GoldState]:
    """Silver and gold rules applied to loan records in one plan (vector features)."""
    fill, vocabulary = fit_state(records)
    silver, _ = build_silver(records, fill=fill)
    return build_gold(silver, fill, vocabulary, keep=keep)


@dataclass
class LayerRun:
    bronze: str
    silver: str
    gold: str
    rows: int
    state: GoldState


def run_layers(spark: SparkSession, parsed: DataFrame, out_dir: str) -> tuple[DataFrame, LayerRun]:
    """Parsed CSV rows to stored bronze, silver and gold under ``out_dir``; returns stored gold.

    Each layer replaces the previous run, is built from the stored layer before
    it and is read back to check that it holds one row per data line.
    """
    bronze_path, silver_path, gold_path = (f"{out_dir}/{n}" for n in ("bronze", "silver", "gold"))
    write_layer(parsed, bronze_path)
    bronze = read_layer(spark, bronze_path)
    rows = bronze.count()

    fill, vocabulary = fit_state(bronze)
    silver, _ = build_silver(bronze, fill=fill)
    write_layer(silver, silver_path)
    silver = read_layer(spark, silver_path)

    gold, state = build_gold(silver, fill, vocabulary)
    write_layer(gold, gold_path)
    gold = read_layer(spark, gold_path)

    counts = {"silver": silver.count(), "gold": gold.count()}
    for layer, n in counts.items():
        if n != rows:
            raise RuntimeError(f"{layer} holds {n} rows but bronze holds {rows}")
    return gold, LayerRun(bronze_path, silver_path, gold_path, rows, state)
