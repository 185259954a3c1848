"""Training, evaluation, publishing and scoring of the default model.

One training run reads loan records, builds and stores gold, splits it 70/30
by a hash of each record's key, fits the logistic regression on the training
side and scores the test side once (the scored rows are persisted and every
report is derived from them). The fitted state (employment fill, vocabularies,
encoding pipeline, model) is saved so that later runs can score new records
without refitting.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.labels import decimal_text, percent_text
from creditlake.operators import distribution, evaluation
from creditlake.operators.encoding import Vocabulary
from creditlake.operators.model import (
    check_binary_labels,
    coefficient_table,
    fit_logistic,
    rank_coefficients,
    score,
    slot_names,
)
from creditlake.operators.profiling import require_columns
from creditlake.operators.quantiles import median_value
from creditlake.operators.sampling import train_test_split
from creditlake.plans.layers import GoldState, build_gold, build_silver, fit_state
from creditlake.schema import EMPLOYMENT_COLUMN, LABEL_COLUMN, RECORD_KEY, STATUS_COLUMN
from creditlake.sources.storage import materialize, path_exists, read_layer, write_layer, write_layers

# Columns the evaluation and distribution steps read from gold.
EVALUATION_COLUMNS = ["features", LABEL_COLUMN, "loan_int_rate", "loan_percent_income"]
# Stands for gold rows without a record key: a hash of the whole row.
ROW_KEY = ["_row"]
BOX_VARIABLES = ["loan_int_rate", "loan_percent_income"]


@dataclass
class TrainingRun:
    spark: SparkSession
    gold: DataFrame
    train: DataFrame
    test: DataFrame
    model: LogisticRegressionModel
    names: list[str]
    state: GoldState
    scored: DataFrame = field(repr=False)

    def coefficients(self) -> DataFrame:
        """``(slot, feature, coefficient)``."""
        return coefficient_table(self.spark, self.model, self.names)

    def ranked(self) -> DataFrame:
        """``(rank, feature, coefficient, abs_coefficient)``."""
        return rank_coefficients(self.coefficients())

    def predictions(self) -> DataFrame:
        """Test rows: ``application_id`` (or ``features``), ``label, prediction, p_repaid, p_default``."""
        scored = self.scored
        if "features" in scored.columns:
            features = vector_to_array("features").alias("features")
            return scored.select(features, LABEL_COLUMN, "prediction", "p_repaid", "p_default")
        return scored.select("application_id", LABEL_COLUMN, "prediction", "p_repaid", "p_default")

    def metrics(self, exact_auc: bool = False) -> DataFrame:
        """``(metric, value)``: accuracy and area under ROC of the margin on test rows."""
        acc = evaluation.accuracy(self.scored).first()["accuracy"]
        if exact_auc:
            auc = evaluation.auc_exact(self.scored, F.col("margin")).first()["auc"]
        else:
            auc = evaluation.auc_binned_value(self.scored, F.col("margin"))
        return self.spark.createDataFrame(
            [("Accuracy", acc), ("AUC", auc)], "metric string, value double"
        )

    def reports(self) -> dict[str, DataFrame]:
        """Every evaluation and explanation table of the run."""
        confusion = evaluation.confusion_matrix(self.scored)
        report = evaluation.class_report(confusion)
        counts = materialize(evaluation.score_counts(self.scored, F.col("p_default")))
        roc, thinned, auc = evaluation.roc_and_auc(counts)
        return {
            "confusion_matrix": confusion,
            "class_report": report,
            "report_averages": evaluation.report_averages(report),
            "roc_curve": roc,
            "roc_thinned": thinned,
            "auc_exact": auc,
            "coefficients": self.ranked(),
            "box_stats": distribution.box_stats(self.gold, BOX_VARIABLES, LABEL_COLUMN),
        }

    def release(self) -> None:
        self.scored.unpersist()


def train(spark: SparkSession, records: DataFrame, work_dir: str, seed: int = 42) -> TrainingRun:
    """Build and store gold from loan records, split it, fit and score the test side.

    Gold is written to ``<work_dir>/gold`` and reread, so the fit starts from
    stored Parquet rather than from the raw records' lineage.
    """
    fill, vocabulary = fit_state(records)
    silver, _ = build_silver(records, fill=fill)
    gold, state = build_gold(silver, fill, vocabulary, keep=RECORD_KEY)
    write_layer(gold, f"{work_dir}/gold")
    return train_on_gold(spark, read_layer(spark, f"{work_dir}/gold"), state, seed=seed)


def train_on_gold(
    spark: SparkSession, gold: DataFrame, state: GoldState, key: Sequence[str] = RECORD_KEY, seed: int = 42
) -> TrainingRun:
    """Split stored gold by a hash of ``key``, fit, and score the test side.

    Gold from raw CSV has no record key; ``ROW_KEY`` then splits by the whole
    row, and the scored rows carry their features instead.
    """
    require_columns(gold, EVALUATION_COLUMNS, "training")
    if key == ROW_KEY:
        gold = gold.withColumn(ROW_KEY[0], F.xxhash64(*[F.col(c) for c in gold.columns if c != "features"], vector_to_array("features")))
        keep = ["features", LABEL_COLUMN]
    else:
        keep = [*key, LABEL_COLUMN]
    names = slot_names(gold)

    known = gold.where(F.col(LABEL_COLUMN).isNotNull())
    check_binary_labels(known, LABEL_COLUMN)
    train_rows, test_rows = train_test_split(known, key, 0.7, seed)
    model = fit_logistic(train_rows)
    scored = score(model, test_rows, keep=keep).persist(StorageLevel.MEMORY_AND_DISK)
    return TrainingRun(spark, gold, train_rows, test_rows, model, names, state, scored)


def replay(spark: SparkSession, records: DataFrame, work_dir: str, saved: "SavedState", seed: int = 42) -> TrainingRun:
    """The run that produced ``saved``, rebuilt without fitting again.

    Gold is rebuilt with the saved fill and encoder and split by the same key
    hash, so the training and test rows and the model are those of the run that
    saved the state; only the test side is scored again.
    """
    silver, _ = build_silver(records, fill=saved.fill)
    gold, state = build_gold(silver, saved.fill, saved.vocabulary, keep=RECORD_KEY, encoder=saved.encoder)
    write_layer(gold, f"{work_dir}/gold")
    gold = read_layer(spark, f"{work_dir}/gold")
    require_columns(gold, EVALUATION_COLUMNS, "evaluation")
    known = gold.where(F.col(LABEL_COLUMN).isNotNull())
    train_rows, test_rows = train_test_split(known, RECORD_KEY, 0.7, seed)
    scored = score(saved.model, test_rows, keep=[*RECORD_KEY, LABEL_COLUMN]).persist(StorageLevel.MEMORY_AND_DISK)
    return TrainingRun(spark, gold, train_rows, test_rows, saved.model, slot_names(gold), state, scored)


def save_state(spark: SparkSession, model: LogisticRegressionModel, state: GoldState, state_dir: str) -> None:
    """Save the model, encoding pipeline, vocabularies and employment fill."""
    model.write().overwrite().save(f"{state_dir}/model")
    state.encoder.write().overwrite().save(f"{state_dir}/encoder")
    vocab = state.vocabulary
    write_layer(vocab.to_frame(spark), f"{state_dir}/vocabulary")
    settings = spark.createDataFrame(
        [(json.dumps({"fill": state.fill, "columns": vocab.columns}),)], "settings string"
    )
    write_layer(settings, f"{state_dir}/settings")


@dataclass
class SavedState:
    model: LogisticRegressionModel
    encoder: PipelineModel
    vocabulary: Vocabulary
    fill: float | None


def load_state(spark: SparkSession, state_dir: str) -> SavedState:
    """Load what ``save_state`` wrote; raises when nothing was saved there."""
    if not path_exists(spark, f"{state_dir}/model"):
        raise FileNotFoundError(f"no saved model under {state_dir}")
    settings = json.loads(read_layer(spark, f"{state_dir}/settings").first()["settings"])
    vocab = Vocabulary.from_frame(
        read_layer(spark, f"{state_dir}/vocabulary").withColumn("rows", F.lit(0)), settings["columns"]
    )
    return SavedState(
        LogisticRegressionModel.load(f"{state_dir}/model"),
        PipelineModel.load(f"{state_dir}/encoder"),
        vocab,
        settings["fill"],
    )


def fit_on_history(history: DataFrame, state_dir: str) -> SavedState | None:
    """Fit the default model on all labelled rows of ``history`` and save it with its state.

    Fill and vocabularies come from the unlabelled rows too. Returns what was saved, or None when
    the rows lack an outcome and there is nothing to fit.
    """
    known = history.where(F.col(STATUS_COLUMN).isNotNull())
    check_binary_labels(known, STATUS_COLUMN)
    if known.select(STATUS_COLUMN).distinct().count() < 2:
        return None
    spark = history.sparkSession
    fill, vocabulary = median_value(history, EMPLOYMENT_COLUMN), fit_state(history)[1]
    gold, state = build_gold(build_silver(known, fill=fill)[0], fill, vocabulary)
    write_layer(gold.select("features", LABEL_COLUMN), f"{state_dir}/gold")
    model = fit_logistic(read_layer(spark, f"{state_dir}/gold"))
    save_state(spark, model, state, state_dir)
    return load_state(spark, state_dir)


def score_records(saved: SavedState, records: DataFrame, keep: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Apply saved state to loan records: ``keep``, by default the record's key, ``p_default, prediction``.

    The saved employment fill and vocabularies are used (a value unseen at fit
    time gives an all-zero block); rows with a null status are scored too.
    """
    silver, _ = build_silver(records, fill=saved.fill)
    gold, _ = build_gold(silver, saved.fill, saved.vocabulary, keep=RECORD_KEY, encoder=saved.encoder)
    return score(saved.model, gold, keep=keep).select(*keep, "p_default", "prediction")


def publish(run: TrainingRun, out_dir: str) -> dict[str, str]:
    """Write predictions, metrics and ranked coefficients of one run for a reporting tool."""
    paths = {n: f"{out_dir}/{n}" for n in ("predictions", "metrics", "coefficients")}
    write_layers(
        {
            paths["predictions"]: run.predictions(),
            paths["metrics"]: display_metrics(run.metrics()),
            paths["coefficients"]: run.ranked().select("feature", "coefficient", "abs_coefficient", "rank"),
        }
    )
    return paths


def display_metrics(metrics: DataFrame) -> DataFrame:
    """Add ``display``: accuracy as a percentage, AUC with two decimals."""
    text = F.when(F.col("metric") == "Accuracy", percent_text(F.col("value"))).otherwise(
        decimal_text(F.col("value"))
    )
    return metrics.withColumn("display", text)

