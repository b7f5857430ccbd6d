"""Cross-validated tuning of the rating model's hash bucket count and L2 penalty."""

from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from reviewflow.functions.draws import SEED, uniform_draw
from reviewflow.functions.term_vectors import term_vectors
from reviewflow.functions.text import words
from reviewflow.models.fold_models import Trial, fit_trials, predict_held_out
from reviewflow.models.rating import ModelSettings
from reviewflow.operators.metrics import classification_metrics
from reviewflow.sources.scratch import materialize


class Candidate(NamedTuple):
    """A hyperparameter combination and its cross-validation score."""

    n_buckets: int
    l2_penalty: float
    n_rows: int
    mean_f1: float | None


def cross_validate(
    train_df: DataFrame,
    key_columns: Sequence[str],
    settings: ModelSettings,
    bucket_counts: Sequence[int],
    penalties: Sequence[float],
    n_folds: int = 3,
    seed: int = SEED,
) -> list[Candidate]:
    """Run a grid search on shared folds and return candidates by descending mean weighted F1.

    Ties are broken by fewer buckets, then by the smaller penalty. Texts are stemmed once, and all
    fits share their passes over the data. Each fit computes IDF from its own training folds.
    """
    tf_df = _materialize_term_counts(
        train_df, key_columns, settings, bucket_counts, n_folds, seed
    )
    n_rows = tf_df.count()
    tf_columns = {
        n: [f"{name}_tf_{n}" for name in settings.text_columns] for n in bucket_counts
    }
    param_grid = dict.fromkeys(product(bucket_counts, penalties))
    trials = [Trial(*params, fold) for params in param_grid for fold in range(n_folds)]

    models = fit_trials(tf_df, tf_columns, trials, settings.max_iterations)
    scored_df = predict_held_out(tf_df, tf_columns, models)
    metrics = classification_metrics(
        scored_df, "rating", "ml_prediction", by=["trial"]
    ).collect()
    held_out_f1 = {trials[row.trial]: row.weighted_f1 for row in metrics}
    candidates = []
    for n_buckets, penalty in param_grid:
        scores = [
            f1 for trial, f1 in held_out_f1.items() if trial[:2] == (n_buckets, penalty)
        ]
        mean_f1 = fmean(scores) if scores else None
        candidates.append(Candidate(n_buckets, float(penalty), n_rows, mean_f1))
    return sorted(
        candidates, key=lambda c: (-(c.mean_f1 or 0), c.n_buckets, c.l2_penalty)
    )


def _materialize_term_counts(
    train_df: DataFrame,
    key_columns: Sequence[str],
    settings: ModelSettings,
    bucket_counts: Sequence[int],
    n_folds: int,
    seed: int,
) -> DataFrame:
    """Materialize ``rating``, ``fold`` and a ``c_tf_n`` vector per text column and bucket count."""
    fold = floor(uniform_draw(key_columns, "fold", seed) * n_folds).alias("fold")
    df = train_df.select("rating", fold, *settings.text_columns)
    for name in settings.text_columns:
        vectors = term_vectors(words(col(name), settings.stop_words), bucket_counts)
        df = df.withColumn(name, vectors).withColumns(
            {
                f"{name}_tf_{n_buckets}": col(name)[str(n_buckets)]
                for n_buckets in bucket_counts
            }
        )
    return materialize(df.drop(*settings.text_columns))
