"""Holdout evaluation: fit the rating model on a train split and score the test split."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewflow.functions.draws import SEED
from reviewflow.models.rating import ModelSettings, RatingModel
from reviewflow.operators.sampling import (
    IMBALANCE_THRESHOLD,
    TRAIN_FRACTION,
    balanced_class_weight,
    class_sizes,
    is_imbalanced,
    undersampling_filter,
    with_split,
)
from reviewflow.reporting import log_rows
from reviewflow.sources.scratch import materialize


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for the train/test split and for handling class imbalance in the train rows."""

    train_share: float = TRAIN_FRACTION
    seed: int = SEED
    imbalance_threshold: float = IMBALANCE_THRESHOLD
    weigh_classes: bool = False
    """Use a class-weighted loss and keep every row instead of undersampling."""


class HoldoutResult(NamedTuple):
    """A fitted model and the examples, annotated with their role in training or testing."""

    model: RatingModel
    rows: DataFrame


def train_and_score(
    examples: DataFrame,
    key_cols: Sequence[str],
    settings: ModelSettings,
    sampling: SamplingConfig = SamplingConfig(),
) -> HoldoutResult:
    """Split the examples by ``key_cols``, fit on the train rows and predict the test rows.

    Every example is returned with ``split`` and ``fitted`` (whether it was used for training).
    ``ml_prediction`` and ``confidence`` are set on test rows only. With class weighting, train rows
    also have ``class_weight``. Test rows are excluded from balancing, IDF and fitting.
    """
    counts = settings.count_terms(
        with_split(examples, key_cols, sampling.train_share, sampling.seed)
    )
    unused_cols = [name for name in settings.text_columns if name not in key_cols]
    counts = materialize(counts.drop(*unused_cols))
    train_df, test_df = (
        counts.where(col("split") == split) for split in ("train", "test")
    )

    model, train_df = fit_balanced(train_df, key_cols, settings, sampling)
    scored_df = model.classifier.predict(test_df).withColumn("fitted", lit(False))
    result_df = train_df.unionByName(scored_df, allowMissingColumns=True)
    return HoldoutResult(model, result_df.drop(*settings.count_columns))


def fit_balanced(
    train_df: DataFrame,
    key_cols: Sequence[str],
    settings: ModelSettings,
    sampling: SamplingConfig,
) -> HoldoutResult:
    """Fit on materialized term counts, with class weights or undersampling per ``sampling``."""
    class_counts = class_sizes(train_df, "rating")
    log_rows("Train rows per rating", ["rating", "n_rows"], class_counts.items())
    train_df = fit_df = train_df.withColumn("fitted", lit(True))
    weight_col = "class_weight" if sampling.weigh_classes else None
    if weight_col:
        train_df = fit_df = train_df.withColumn(
            weight_col, balanced_class_weight("rating", class_counts)
        )
    elif is_imbalanced(class_counts, sampling.imbalance_threshold):
        is_sampled = undersampling_filter(
            "rating",
            class_counts,
            key_cols,
            sampling.imbalance_threshold,
            sampling.seed,
        )
        train_df = train_df.withColumn("fitted", is_sampled)
        # Filter and materialize first, because the fit sizes its tasks by the remaining row count.
        fit_df = materialize(
            train_df.where("fitted").select("rating", *settings.count_columns)
        )
        class_counts = class_sizes(fit_df, "rating")
        log_rows(
            "Train rows after under-sampling",
            ["rating", "n_rows"],
            class_counts.items(),
        )
    return HoldoutResult(
        RatingModel.fit_counts(fit_df, settings, weight_col, class_counts), train_df
    )
