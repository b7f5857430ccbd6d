"""Evaluation metrics. A null prediction is an abstention: incorrect and assigned to no class.

Rows without a true label are excluded. Every function reads its input once and accepts grouping
columns in ``by``, so several models can be evaluated in a single pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from reviewflow.operators.running_totals import with_exclusive_running_totals


def stack_predictions(
    df: DataFrame, predictions: Mapping[str, Column], name_column: str
) -> DataFrame:
    """Unpivot to one row per input row and model, with the model's name and ``prediction``."""
    entries = [
        struct(lit(name).alias(name_column), prediction.alias("prediction"))
        for name, prediction in predictions.items()
    ]
    return df.select("*", inline(array(*entries)))


def confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for each observed pair of true and predicted labels."""
    labelled = df.where(col(label).isNotNull())
    return labelled.groupBy(*by, label, prediction).agg(count("*").alias("n_rows"))


def normalized_confusion_matrix(
    df: DataFrame, label: str, prediction: str
) -> DataFrame:
    """Return confusion counts with ``<label>_share``, each count normalised by its label total."""
    label_total = F.sum("n_rows").over(Window.partitionBy(label))
    counts = confusion_counts(df, label, prediction)
    return counts.withColumn(f"{label}_share", col("n_rows") / label_total)


def class_accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total``, ``correct`` and ``accuracy`` per true label."""
    return (
        df.where(col(label).isNotNull())
        .groupBy(*by, label)
        .agg(
            count("*").alias("total"),
            count_if(col(label) == col(prediction)).alias("correct"),
        )
        .withColumn("accuracy", col("correct") / col("total"))
    )


def classification_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall.

    The results match MLlib's evaluator, which needs one pass per metric and fails on null
    predictions. Without ``by``, the output always has one row, whose metrics are null if no input
    row has a label.
    """
    class_counts = _per_class_counts(
        confusion_counts(df, label, prediction, by), label, prediction, by
    )
    actual = col("actual")
    predicted = col("predicted")
    true_positives = col("right")

    def weighted_average(numerator: Column, denominator: Column) -> Column:
        per_class = coalesce(try_divide(numerator, denominator), lit(0.0))
        return F.sum(per_class * actual) / F.sum(actual)

    accuracy = F.sum(true_positives) / F.sum(actual)
    abstained = F.sum(when(col("class").isNull(), predicted))
    return class_counts.groupBy(*by).agg(
        coalesce(F.sum(actual), lit(0)).alias("n_rows"),
        coalesce(abstained, lit(0)).alias("abstained"),
        accuracy.alias("accuracy"),
        weighted_average(2 * true_positives, actual + predicted).alias("weighted_f1"),
        weighted_average(true_positives, predicted).alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
    )


def ordinal_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics for ordinal labels, excluding abstentions.

    ``kappa`` is quadratic weighted Cohen's kappa: 1 for perfect agreement, 0 for chance agreement.
    """
    y_true = col(label).cast("double")
    y_pred = col(prediction).cast("double")
    error = y_pred - y_true
    chance_mse = var_pop(y_true) + var_pop(y_pred) + avg(error) ** 2
    return (
        df.where(error.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_distance"),
            avg((F.abs(error) <= 1).cast("int")).alias("within_one"),
            (1 - try_divide(avg(error**2), chance_mse)).alias("kappa"),
        )
    )


def ranking_metrics(
    df: DataFrame, score_column: str, is_positive: Column, by: str
) -> DataFrame:
    """Compute the exact ROC AUC and average precision of ``score_column`` for each ``by`` group.

    Ties count half for ``roc_auc`` and share a threshold for ``average_precision``. Equal scores
    are aggregated before the shuffle, and no single task sorts all the scores of a group.
    """
    score_counts = df.groupBy(by, score_column).agg(
        count_if(is_positive).alias("hits"), count_if(~is_positive).alias("misses")
    )
    n_pos, n_neg = col("hits"), col("misses")
    ranked = with_exclusive_running_totals(
        score_counts, [desc(score_column)], [by], hits_above=n_pos, misses_above=n_neg
    )
    true_positives = col("hits_above") + n_pos
    precision = true_positives / (true_positives + col("misses_above") + n_neg)
    concordant_pairs = F.sum(n_neg * (true_positives - n_pos / 2))
    return ranked.groupBy(by).agg(
        F.sum(n_pos).alias("positives"),
        F.sum(n_neg).alias("negatives"),
        try_divide(concordant_pairs, F.sum(n_pos).cast("double") * F.sum(n_neg)).alias(
            "roc_auc"
        ),
        try_divide(F.sum(n_pos * precision), F.sum(n_pos)).alias("average_precision"),
    )


def _per_class_counts(
    counts: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    """Return the actual, predicted and true positive counts for each class."""
    n_rows = col("n_rows")
    zero = lit(0).cast("bigint")
    n_correct = when(col(label) == col(prediction), n_rows).otherwise(zero)
    count_columns = ("actual", "predicted", "right")

    def to_struct(class_column: str, *values: Column) -> Column:
        fields = [value.alias(name) for value, name in zip(values, count_columns)]
        return struct(col(class_column).alias("class"), *fields)

    entries = array(
        to_struct(label, n_rows, zero, n_correct),
        to_struct(prediction, zero, n_rows, zero),
    )
    return (
        counts.select(*by, inline(entries))
        .groupBy(*by, "class")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
