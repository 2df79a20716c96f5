"""Out-of-fold predictions: every row is scored by a model that was not trained on it."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.columns import union_by_name
from shelfgap.workspace import run_in_parallel, materialize

NUM_FOLDS = 2


class Model(Protocol):
    """A trained model."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return the rows with prediction columns added."""

    def save(self, location: str) -> None:
        """Save the model to ``location``, which must not already exist."""


def cross_fit(
    df: DataFrame,
    train_fn: Callable[[DataFrame], Model],
    group_columns: Sequence[str],
    location: str,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return out-of-fold predictions, and save a model trained on all rows for scoring new data.

    Rows with the same ``group_columns`` values are assigned to the same fold. All models are trained in parallel.
    """
    fold_id = F.pmod(F.xxhash64(*group_columns), F.lit(num_folds))

    def predict_fold(fold: int) -> DataFrame:
        return train_fn(df.where(fold_id != fold)).predict(df.where(fold_id == fold))

    _, *predictions = run_in_parallel(
        df.sparkSession,
        lambda: train_fn(df).save(location),
        *(partial(predict_fold, fold) for fold in range(num_folds))
    )
    return materialize(union_by_name(predictions))
