"""How much each source column helps a model, measured by leaving it out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.evaluation import auc_exact
from creditlake.operators.model import check_binary_labels, fit_without, score
from creditlake.operators.sampling import train_test_split


def importance(gold: DataFrame, sources: Sequence[str], columns: Sequence[str], key: Sequence[str]) -> DataFrame:
    """``(column, auc, auc_without, loss)`` for each of ``columns``.

    ``sources`` names the column behind each slot of ``features``. Every model is fitted to the same
    training rows and ranks the same test rows; all values are null when either side lacks a class.
    """
    spark = gold.sparkSession
    check_binary_labels(gold)
    train, test = train_test_split(gold.select(*key, "features", "label"), key, 0.7, 42)
    both = all(side.select("label").distinct().count() == 2 for side in (train, test))
    left_out = [[i for i, source in enumerate(sources) if source == column] for column in (None, *columns)]
    fitted = [out for out in left_out if both and len(out) < len(sources)]
    # All models are fitted in the same passes over the training rows.
    models = iter(fit_without(train, fitted) if fitted else [])
    full, *without = [auc_exact(score(next(models), test, keep=["label"]), F.col("margin")).first()["auc"] if out in fitted else None for out in left_out]
    found = [(column, full, auc) for column, auc in zip(columns, without)]
    return spark.createDataFrame([(c, a, b, None if b is None else a - b) for c, a, b in found], "column string, auc double, auc_without double, loss double")
