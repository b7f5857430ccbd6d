"""Fit one rating model, or all cross-validation models, in shared passes over the data.

The rows are cached once, and one Spark job per iteration aggregates the gradients of all models.
Each model matches MLlib's IDF and logistic regression up to rounding error. However, MLlib's loss
becomes infinite when a very long text is misclassified, which causes many extra passes or stops the
fit early. The larger the corpus, the more likely it is to contain such a text.
"""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unwrap_udt

from reviewflow.models.lbfgs import Search, minimize
from reviewflow.models.softmax import MIN_ROWS_PER_TASK
from reviewflow.models.sparse import (
    to_coo_arrays,
    weighted_row_stats,
    build_tiles,
    sparse_matmul,
)
from reviewflow.operators.sampling import ClassSizes, class_sizes
from reviewflow.session import target_parallelism

MAX_ROWS_PER_TASK = 1_000_000
# Approximate limit on the partial results that a task or the driver merges in treeAggregate.
_FAN_IN = 16

type Sums = Iterable[tuple[Hashable, np.ndarray]]


class Trial(NamedTuple):
    """The hyperparameters and optional held-out fold of one model."""

    n_buckets: int
    l2_penalty: float
    held: int | None = None


class FoldModels(NamedTuple):
    """Per-trial weight matrices that map raw bucket counts to the logits of ``classes``.

    The last row of a trial's ``weights`` holds the intercepts. The intercept is negative infinity
    for a class that is missing from the trial's training data.
    """

    trials: Sequence[Trial]
    classes: np.ndarray
    weights: Mapping[int, np.ndarray]


def fit_trials(
    counts: DataFrame,
    vector_cols: Mapping[int, Sequence[str]],
    trials: Sequence[Trial],
    max_iterations: int,
    weight_col: str | None = None,
    class_counts: ClassSizes | None = None,
) -> FoldModels:
    """Fit each trial's IDF and logistic regression, excluding its held-out fold.

    ``counts`` must be materialized and contain ``rating``, ``fold`` and the term count columns in
    ``vector_cols``, which is keyed by number of buckets. ``weight_col`` names the sample weight
    column. Passing precomputed ``class_counts`` saves a pass over the data.
    """
    if max_iterations < 0 or not all(trial.l2_penalty >= 0 for trial in trials):
        raise ValueError(
            "the number of iterations and every penalty must be at least 0"
        )
    class_counts = (
        class_sizes(counts, "rating") if class_counts is None else class_counts
    )
    classes = np.array(list(class_counts), np.int32)
    n_rows = sum(class_counts.values())
    n_cores = target_parallelism(counts.sparkSession)
    n_waves = 1 + n_rows // (n_cores * MAX_ROWS_PER_TASK)
    n_partitions = min(1 + n_rows // MIN_ROWS_PER_TASK, n_waves * n_cores)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n_buckets, fold, batch, (rows, features, values) in _iter_fold_batches(
            batches, vector_cols
        ):
            labels = np.searchsorted(classes, batch["rating"].to_numpy()).astype(
                np.int16
            )
            matrices = build_tiles(rows, features, values), build_tiles(
                features, rows, values
            )
            block = n_buckets, fold, labels, batch["share"].to_numpy(), *matrices
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def compute_block_stats(blocks: Iterator[tuple]) -> Sums:
        for n_buckets, fold, labels, sample_weights, _, by_feature in blocks:
            moments = [
                np.bincount(labels, sample_weights**power, len(classes))
                for power in range(3)
            ]
            yield ("sizes", n_buckets, fold), np.array(moments)
            yield ("uses", n_buckets, fold), weighted_row_stats(
                by_feature, sample_weights, n_features[n_buckets]
            )

    def sum_train_stats(kind: str, trial: Trial, *shape: int) -> np.ndarray:
        train_keys = (
            key
            for key in stats
            if key[:2] == (kind, trial.n_buckets) and key[2] != trial.held
        )
        return sum((stats[key] for key in train_keys), np.zeros(shape))

    n_features = {
        n_buckets: n_buckets * len(names) for n_buckets, names in vector_cols.items()
    }
    sample_weight = (
        (col(weight_col) if weight_col else lit(1)).cast("double").alias("share")
    )
    # Sort by fold so that most batches contain a single fold and produce one large block.
    sorted_df = _unwrap_vectors(
        counts, vector_cols, sample_weight
    ).sortWithinPartitions("fold")
    serialized_df = sorted_df.mapInArrow(serialize_blocks, "block binary").repartition(
        n_partitions
    )
    blocks = serialized_df.rdd.map(lambda row: pickle.loads(row.block))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = _sum_over_blocks(blocks, compute_block_stats)
        optimizers = [
            _fit(
                sum_train_stats("sizes", trial, 3, len(classes)),
                sum_train_stats("uses", trial, 3, n_features[trial.n_buckets]),
                trial.l2_penalty,
                max_iterations,
            )
            for trial in trials
        ]
        return FoldModels(trials, classes, _run_optimizers(optimizers, trials, blocks))
    finally:
        blocks.unpersist()


def predict_held_out(
    counts: DataFrame, vector_cols: Mapping[int, Sequence[str]], models: FoldModels
) -> DataFrame:
    """Return the ``trial`` index, ``rating`` and ``ml_prediction`` of each trial's held-out rows."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n_buckets, fold, batch, matrix in _iter_fold_batches(batches, vector_cols):
            ratings = batch["rating"].to_numpy()
            by_row = build_tiles(*matrix)
            for trial_idx, trial in enumerate(models.trials):
                if (trial.n_buckets, trial.held) == (n_buckets, fold):
                    weights = models.weights[trial_idx]
                    logits = sparse_matmul(by_row, weights, len(ratings)) + weights[-1]
                    predictions = models.classes[logits.argmax(axis=1)]
                    columns = {
                        "trial": np.full(len(ratings), trial_idx, np.int32),
                        "rating": ratings,
                        "ml_prediction": pa.array(
                            predictions, mask=np.isinf(logits).all(axis=1)
                        ),
                    }
                    yield pa.record_batch(columns)

    schema = "trial int, rating int, ml_prediction int"
    return _unwrap_vectors(counts, vector_cols).mapInArrow(predict, schema)


def _fit(
    class_stats: np.ndarray,
    feature_stats: np.ndarray,
    l2_penalty: float,
    max_iterations: int,
) -> Search[np.ndarray]:
    """Fit one model as a coroutine that yields weights and receives their total loss and gradient.

    The L2 penalty applies to the coefficients of the standardized TF-IDF features. IDF and scaling
    are applied to the weights rather than the rows, so all models can share the same cached data.
    """
    (class_counts, weight_sums, weight_sq_sums), (doc_freq, tf_sums, tf_sq_sums) = (
        class_stats,
        feature_stats,
    )
    n_rows = class_counts.sum()
    total_weight = weight_sums.sum()
    is_present = class_counts > 0
    base_weights = np.zeros((len(tf_sums) + 1, len(is_present)))
    base_weights[-1, ~is_present] = -np.inf
    if is_present.sum() < 2:
        return base_weights
    idf = np.log((n_rows + 1) / (doc_freq + 1))
    mean = tf_sums / total_weight
    variance = np.maximum(tf_sq_sums - tf_sums * mean, 0) / (
        total_weight - weight_sq_sums.sum() / total_weight
    )
    std = idf * np.sqrt(variance)
    scale = np.divide(idf, std, out=np.zeros_like(idf), where=std > 0)[:, None]
    initial_params = np.zeros((len(base_weights), is_present.sum()))
    log_prior = np.log1p(weight_sums[is_present])
    initial_params[-1] = log_prior - log_prior.mean()

    def to_raw_weights(point: np.ndarray) -> np.ndarray:
        params = point.reshape(initial_params.shape)
        weights = base_weights.copy()
        weights[:-1, is_present] = raw_coefficients = scale * params[:-1]
        weights[-1, is_present] = params[-1] - mean @ raw_coefficients
        return weights

    optimizer = minimize(initial_params.ravel(), max_iterations)
    evaluation = None
    while True:
        try:
            point = optimizer.send(evaluation)
        except StopIteration as stop:
            return to_raw_weights(stop.value)
        loss, gradient = yield to_raw_weights(point)
        coefficients = point.reshape(initial_params.shape)[:-1]
        gradient = gradient[:, is_present] / total_weight
        centered_gradient = gradient[:-1] - np.outer(mean, gradient[-1])
        gradient[:-1] = scale * centered_gradient + l2_penalty * coefficients
        evaluation = (
            loss / total_weight + l2_penalty * np.sum(coefficients**2) / 2,
            gradient.ravel(),
        )


def _run_optimizers(
    optimizers: Sequence[Search[np.ndarray]], trials: Sequence[Trial], blocks: RDD
) -> dict[int, np.ndarray]:
    """Return each optimizer's final weights. Active optimizers share each pass over ``blocks``."""
    evaluations = dict.fromkeys(range(len(optimizers)))
    final_weights = {}
    while True:
        pending = {}
        for trial_idx, evaluation in evaluations.items():
            try:
                pending[trial_idx] = optimizers[trial_idx].send(evaluation)
            except StopIteration as stop:
                final_weights[trial_idx] = stop.value
        if not pending:
            return final_weights
        weights = blocks.context.broadcast(pending)
        sums = _sum_over_blocks(
            blocks,
            partial(_compute_losses_and_gradients, trials=trials, weights=weights),
        )
        weights.destroy()
        evaluations = {
            idx: (sums["loss", idx], sums["gradient", idx]) for idx in pending
        }


def _compute_losses_and_gradients(
    blocks: Iterator[tuple], trials: Sequence[Trial], weights: Broadcast
) -> Sums:
    """Yield each block's log loss and gradient for every model that trains on it."""
    for n_buckets, fold, labels, sample_weights, by_row, by_feature in blocks:
        models = {
            trial_idx: model
            for trial_idx, model in weights.value.items()
            if trials[trial_idx].n_buckets == n_buckets
            and trials[trial_idx].held != fold
        }
        if not models:
            continue
        stacked = np.stack(list(models.values()), axis=1)
        n_rows = len(labels)
        n_weight_rows, n_models, n_classes = stacked.shape
        # Softmax depends only on logit differences, and each row's residuals sum to 0, so both
        # matrix products can skip the first class.
        relative_weights = (stacked[:-1, :, 1:] - stacked[:-1, :, :1]).reshape(
            n_weight_rows - 1, -1
        )
        logits = np.repeat(stacked[-1, :, :, None], n_rows, axis=2)
        logits[:, 1:] += sparse_matmul(by_row, relative_weights, n_rows).T.reshape(
            n_models, -1, n_rows
        )
        logits -= logits.max(axis=1, keepdims=True)
        residuals = np.exp(logits)
        true_class = np.s_[:, labels, np.arange(n_rows)]
        sum_exp = residuals.sum(axis=1)
        # Use log-sum-exp, because the probability underflows to 0 for a long misclassified text.
        losses = np.sum(sample_weights * (np.log(sum_exp) - logits[true_class]), axis=1)
        residuals *= sample_weights / sum_exp[:, None]
        residuals[true_class] -= sample_weights
        row_residuals = np.ascontiguousarray(residuals[:, 1:].reshape(-1, n_rows).T)
        other_gradients = sparse_matmul(
            by_feature, row_residuals, n_weight_rows
        ).T.reshape(n_models, n_classes - 1, n_weight_rows)
        gradients = np.concatenate(
            [-other_gradients.sum(axis=1, keepdims=True), other_gradients], axis=1
        )
        gradients[:, :, -1] = residuals.sum(axis=2)
        for trial_idx, loss, gradient in zip(models, losses, gradients):
            yield ("loss", trial_idx), loss
            yield ("gradient", trial_idx), gradient.T


def _sum_over_blocks(blocks: RDD, map_func: Callable[[Iterator[tuple]], Sums]) -> dict:
    """Apply ``map_func`` to each partition of ``blocks`` and sum the results by key."""

    def sum_by_key(pairs: Sums) -> dict:
        sums = {}
        for key, value in pairs:
            sums[key] = sums.get(key, 0) + value
        return sums

    def merge(left: dict, right: dict) -> dict:
        return sum_by_key(chain(left.items(), right.items()))

    depth = math.ceil(math.log(max(2, blocks.getNumPartitions()), _FAN_IN))
    partition_sums = blocks.mapPartitions(
        lambda partition: [sum_by_key(map_func(partition))]
    )
    return partition_sums.treeAggregate({}, merge, merge, depth)


def _unwrap_vectors(
    counts: DataFrame, vector_cols: Mapping[int, Sequence[str]], *extra_cols: Column
) -> DataFrame:
    unwrapped = [
        unwrap_udt(name).alias(name)
        for name in chain.from_iterable(vector_cols.values())
    ]
    rating = col("rating").cast("int")
    return counts.where(rating.isNotNull()).select(
        rating, "fold", *unwrapped, *extra_cols
    )


def _iter_fold_batches(
    batches: Iterator[pa.RecordBatch], vector_cols: Mapping[int, Sequence[str]]
) -> Iterator[tuple[int, int, pa.RecordBatch, list[np.ndarray]]]:
    """Yield the rows and their COO term count matrix for each batch, fold and number of buckets."""
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            fold_batch = batch.filter(folds == fold)
            for n_buckets, names in vector_cols.items():
                matrix = to_coo_arrays([fold_batch[name] for name in names], n_buckets)
                yield n_buckets, fold, fold_batch, matrix
