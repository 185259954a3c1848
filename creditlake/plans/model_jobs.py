"""Jobs that fit, explain, publish and apply the default model.

``train_evaluate`` is the training run: it stores gold, fits on the training
side, writes every evaluation table of the test side and saves the fitted
state in a new folder under ``<output>/model/<input>``. The explanation jobs (weights, ranks,
risk factors) and ``score_new_applications`` reuse that saved state when it was
fitted on the same input files (same sizes and modification times) and run the
training first otherwise. ``logistic_fit`` always fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import importance
from creditlake.operators import model as lr
from creditlake.operators.cleaning import cast_columns
from creditlake.plans import training
from creditlake.plans.layers import build_gold, build_silver, fit_state, prepare_gold, run_layers
from creditlake.schema import CATEGORY_COLUMNS, EMPLOYMENT_COLUMN, HOME_OWNER_FLAG, HOUSING_COLUMN, LABEL_COLUMN, NUMERIC_FEATURES, RECORD_KEY
from creditlake.sources.csv_text import read_csv_files
from creditlake.sources.storage import job_dir, job_root, path_exists, read_layer, runs, write_layer, write_layers, write_run
from creditlake.sources.tables import LOAN_RECORDS, loan_records, table_path


def input_signature(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of ``path``, from one file-system summary.

    The summary is computed JVM-side in one call, however many files the table
    holds; rewriting, adding or removing data files changes it.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    modified = fs.getFileStatus(hpath).getModificationTime()
    return f"{path}|{summary.getFileCount()}|{summary.getLength()}|{modified}"


def _run(spark: SparkSession, root: str, out_dir: str | None = None) -> tuple[training.TrainingRun, str, str]:
    """Train on loan records and save the state in a folder of its own, its signature last."""
    work = out_dir or job_dir(spark, "train_evaluate", root)
    signature = input_signature(spark, table_path(root, LOAN_RECORDS))
    run = training.train(spark, loan_records(spark, root), work)
    state_dir = job_dir(spark, "model", root)
    training.save_state(spark, run.model, run.state, state_dir)
    write_layer(spark.createDataFrame([(signature,)], "signature string"), f"{state_dir}/signature")
    return run, work, state_dir


def _fresh(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest complete state fitted on the current input files, if any."""
    current = input_signature(spark, table_path(root, LOAN_RECORDS))
    for state_dir in runs(spark, job_root(spark, "model", root)):
        if path_exists(spark, f"{state_dir}/signature/_SUCCESS"):
            return state_dir if read_layer(spark, f"{state_dir}/signature").first()["signature"] == current else None
    return None


def _saved(spark: SparkSession, root: str) -> training.SavedState:
    """The saved state for this input, training first when it is missing or stale."""
    state_dir = _fresh(spark, root)
    if state_dir is None:
        run, _, state_dir = _run(spark, root)
        run.release()
    return training.load_state(spark, state_dir)


def _slot_names(saved: training.SavedState) -> list[str]:
    vocab = saved.vocabulary
    return NUMERIC_FEATURES + [f"{c}_vec_{v}" for c in vocab.columns for v in vocab.labels[c]]


def _coefficients(spark: SparkSession, root: str) -> DataFrame:
    saved = _saved(spark, root)
    return lr.coefficient_table(spark, saved.model, _slot_names(saved))


def factor_importance(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """For each loan column, the AUC on test rows of a model with all columns and of one without it.

    Gold is stored once and all models are fitted to the same training rows.
    """
    records, work = loan_records(spark, root), out_dir or job_dir(spark, "factor_importance", root)
    fill, vocabulary = fit_state(records)
    write_layer(build_gold(build_silver(records, fill=fill)[0], fill, vocabulary, keep=RECORD_KEY)[0], f"{work}/gold")
    gold = read_layer(spark, f"{work}/gold").where(F.col(LABEL_COLUMN).isNotNull())
    origin = {HOME_OWNER_FLAG: HOUSING_COLUMN}
    sources = [origin.get(n, n) if n in NUMERIC_FEATURES else n.partition("_vec_")[0] for n in lr.slot_names(gold)]
    return importance.importance(gold, sources, [*[origin.get(n, n) for n in NUMERIC_FEATURES], *CATEGORY_COLUMNS], RECORD_KEY)


def logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the fitted default model, one per slot plus the intercept."""
    run, _, _ = _run(spark, root)
    run.release()
    return lr.weights_frame(spark, run.model, run.names)


def coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    """Each fitted weight with its slot and slot name."""
    return _coefficients(spark, root)


def abs_coefficient(spark: SparkSession, root: str) -> DataFrame:
    """Each weight with its magnitude."""
    return lr.with_magnitude(_coefficients(spark, root)).select("feature", "coefficient", "abs_coefficient")


def rank_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """All weights ranked by falling magnitude, ties by slot."""
    return lr.rank_coefficients(_coefficients(spark, root))


def top_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest-magnitude weights, signed."""
    return lr.top_coefficients(lr.rank_coefficients(_coefficients(spark, root)), 10)


def risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """For each slot, whether the fitted weight raises or lowers default risk."""
    return lr.risk_factors(_coefficients(spark, root), CATEGORY_COLUMNS, {HOME_OWNER_FLAG: HOUSING_COLUMN})


def coefficients_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ranked weights with names and magnitudes, also written for a reporting tool."""
    ranked = lr.rank_coefficients(_coefficients(spark, root))
    table = ranked.select("feature", "coefficient", "abs_coefficient", "rank")
    location = out_dir or job_dir(spark, "coefficients_export", root)
    write_layer(table, location)
    return read_layer(spark, location)


# The fixed scorecard the scoring job applies to gold rows: weights by slot and intercept.
SCORECARD_WEIGHTS = {"loan_percent_income": 0.5, "loan_int_rate": 0.1, "cb_person_cred_hist_length": -0.02}
SCORECARD_INTERCEPT = -2.0


def logistic_score(spark: SparkSession, root: str) -> DataFrame:
    """Margin, class probabilities and predicted class of every gold row under a fixed model.

    The scorecard reads gold's numeric slots only, so gold's row rules are
    applied without encoding the categories; the employment median is fitted
    only when the scorecard weighs employment length.
    """
    records = loan_records(spark, root)
    if SCORECARD_WEIGHTS.get(EMPLOYMENT_COLUMN, 0):
        silver, _ = build_silver(records)
    else:
        silver = cast_columns(records)
    return lr.score_linear(prepare_gold(silver), SCORECARD_WEIGHTS, SCORECARD_INTERCEPT, keep=["application_id"])


def train_evaluate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split gold 70/30, fit, score the test side and report accuracy and AUC.

    Also writes, under the job's folder, the confusion matrix, class report and
    averages, both ROC curves, the exact AUC, the ranked coefficients and the
    box statistics of the same run.
    """
    run, work, _ = _run(spark, root, out_dir)
    try:
        write_layers({f"{work}/reports/{name}": table for name, table in run.reports().items()})
        metrics = run.metrics()
        write_layer(metrics, f"{work}/metrics")
    finally:
        run.release()
    return read_layer(spark, f"{work}/metrics")


def publish_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One training run published as predictions, metrics and ranked coefficients tables.

    The run saved for the current input is replayed (same model, same test rows)
    when there is one; otherwise the model is trained first.
    """
    if state_dir := _fresh(spark, root):
        work = out_dir or job_dir(spark, "publish_results", root)
        saved = training.load_state(spark, state_dir)
        run = training.replay(spark, loan_records(spark, root), work, saved)
    else:
        run, work, _ = _run(spark, root, out_dir)
    try:
        paths = training.publish(run, f"{work}/published")
    finally:
        run.release()
    return read_layer(spark, paths["metrics"])


def score_new_applications(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the saved state to loan records and store P(default) per record.

    The rows of this run are returned. ``latest_rows`` reads the stored scores of all runs, where
    this run replaces earlier ones for the batches that it scored.
    """
    saved = _saved(spark, root)
    run = write_run(training.score_records(saved, loan_records(spark, root)), out_dir or job_dir(spark, "scores", root))
    return read_layer(spark, run)


def results_from_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Raw CSV files to stored bronze, silver and gold, a model of that gold, and its published tables.

    Everything is stored under ``out_dir`` and replaces an earlier run there. Returns the published
    predictions; metrics and ranked coefficients lie beside them.
    """
    gold, layers = run_layers(spark, read_csv_files(spark, csv_path), out_dir)
    run = training.train_on_gold(spark, gold, layers.state, key=training.ROW_KEY)
    try:
        paths = training.publish(run, f"{out_dir}/published")
    finally:
        run.release()
    return read_layer(spark, paths["predictions"])
