"""Jobs that evaluate the second stage's cost/accuracy trade-off on labelled reviews."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from reviewflow.functions.confidence import (
    CONFIDENCE_THRESHOLD,
    confidence_bin,
    is_confident,
)
from reviewflow.functions.draws import SEED
from reviewflow.functions.numbers import is_rating
from reviewflow.functions.text import MIN_TOKENS, MODEL_INPUT_LIMIT, token_count
from reviewflow.operators.cascade import cascade_prediction, split_by_confidence
from reviewflow.operators.metrics import (
    class_accuracy,
    ordinal_metrics,
    classification_metrics,
    stack_predictions,
)
from reviewflow.operators.reply_log import MODELS, with_latest_answers
from reviewflow.plans.inputs import read_predictions
from reviewflow.reporting import create_summary_df
from reviewflow.sources.tables import read_table

SYSTEMS = ("ml", *MODELS)
LENGTH_BIN_EDGES = (MIN_TOKENS, 50, 100, 200, MODEL_INPUT_LIMIT)


def compare_cascades(
    spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compare classification metrics for the first stage and both cascades on the same reviews."""
    predictions_df = _predictions_by_system(spark, data_dir, threshold)
    metrics_df = classification_metrics(
        predictions_df, "score", "prediction", by=["system_name"]
    )
    systems_df = create_summary_df(
        spark, [[name] for name in SYSTEMS], "system_name string"
    )
    return (
        systems_df.join(metrics_df, "system_name", "left")
        .fillna({"abstained": 0})
        .drop("n_rows")
    )


def compare_cascades_by_class(
    spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compare per-class accuracy for the first stage and both cascades."""
    predictions_df = _predictions_by_system(spark, data_dir, threshold)
    return class_accuracy(predictions_df, "score", "prediction", by=["system_name"])


def compare_cascades_by_length(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[int] = LENGTH_BIN_EDGES,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Compare accuracy by review length to show where the first stage and each cascade do best."""
    lower_edges = F.filter(lit([0, *steps]), lambda edge: edge <= col("length"))
    reviews_df = _read_labelled_predictions(spark, data_dir).withColumn(
        "length", token_count(col("text"))
    )
    return (
        with_latest_answers(reviews_df, read_table(spark, data_dir, "model_replies"))
        .groupBy(array_max(lower_edges).alias("min_tokens"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_confident(col("confidence"), threshold)).alias("low_rows"),
            *[
                avg(_correct_indicator(prediction)).alias(f"{name}_accuracy")
                for name, prediction in _system_ratings(threshold).items()
            ],
        )
    )


def compare_rating_distances(
    spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compare the first stage and both cascades on error size in stars, which accuracy ignores."""
    predictions_df = _predictions_by_system(spark, data_dir, threshold)
    valid_df = predictions_df.where(
        is_rating(col("score")) & is_rating(col("prediction"))
    )
    return ordinal_metrics(valid_df, "score", "prediction", by=["system_name"])


def cascade_gain_and_loss(
    spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Count the fixes and regressions from relabelling, per model and true rating."""
    _, low_confidence_df = split_by_confidence(
        _read_predictions_with_answers(spark, data_dir, MODELS), threshold
    )
    model_predictions = {model: col(f"{model}_answer") for model in MODELS}
    correctness_delta = _correct_indicator(col("prediction")) - _correct_indicator(
        col("ml_prediction")
    )
    return (
        stack_predictions(low_confidence_df, model_predictions, "model_name")
        .groupBy("model_name", "score")
        .agg(
            count("*").alias("low_rows"),
            count_if(correctness_delta > 0).alias("repaired"),
            count_if(correctness_delta < 0).alias("spoiled"),
            count_if(col("prediction").isNull()).alias("abstained"),
        )
    )


def confidence_threshold_sweep(
    spark: SparkSession, data_dir: str, model: str = "sentiment", step_pct: int = 5
) -> DataFrame:
    """Compute second-stage workload and final accuracy at each confidence threshold.

    Reviews are aggregated once into 1% confidence bins. Each threshold is evaluated from the bin
    counts, so additional thresholds need no extra scans.
    """
    confidence_pct = coalesce(confidence_bin(col("confidence"), 100), lit(-1))
    bin_counts_df = (
        _read_predictions_with_answers(spark, data_dir, [model])
        .groupBy(confidence_pct.alias("percent"))
        .agg(
            count("*").alias("n_rows"),
            F.sum(_correct_indicator(col("ml_prediction"))).alias("first_right"),
            F.sum(_correct_indicator(col(f"{model}_answer"))).alias("second_right"),
        )
        .agg(collect_list(struct("*")).alias("tallies"))
    )

    def sum_bins(low_field: str, high_field: str | None) -> Column:
        def add_bin(acc: Column, bin_counts: Column) -> Column:
            increment = when(
                bin_counts["percent"] < col("threshold_pct"), bin_counts[low_field]
            )
            return acc + increment.otherwise(
                bin_counts[high_field] if high_field else 0
            )

        return aggregate("tallies", lit(0).cast("bigint"), add_bin)

    thresholds = explode(sequence(lit(0), lit(100), lit(step_pct)))
    correct_count = sum_bins("second_right", "first_right")
    return bin_counts_df.withColumn("threshold_pct", thresholds).select(
        "threshold_pct",
        sum_bins("n_rows", None).alias("low_rows"),
        correct_count.alias("correct"),
        try_divide(correct_count, sum_bins("n_rows", "n_rows")).alias("accuracy"),
    )


def bootstrap_cascade_gain(
    spark: SparkSession,
    data_dir: str,
    model: str = "sentiment",
    threshold: float = CONFIDENCE_THRESHOLD,
    resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the accuracy change from relabelling.

    Each review is a regression, unchanged or a fix, so resampling reviews is equivalent to one
    multinomial draw over those three counts. The data is read once for any number of resamples.
    """
    deltas = np.array([-1, 0, 1])
    final_prediction = cascade_prediction(col(f"{model}_answer"), threshold)
    correctness_delta = _correct_indicator(final_prediction) - _correct_indicator(
        col("ml_prediction")
    )
    count_exprs = [count_if(correctness_delta == value) for value in deltas.tolist()]
    counts = np.array(
        _read_predictions_with_answers(spark, data_dir, [model])
        .agg(*count_exprs)
        .first()
    )

    n_rows, gain_stats = int(counts.sum()), [None] * 3
    if n_rows:
        samples = np.random.default_rng(seed).multinomial(
            n_rows, counts / n_rows, resamples
        )
        gain_stats = [
            counts @ deltas / n_rows,
            *np.percentile(samples @ deltas / n_rows, [2.5, 97.5]),
        ]
    schema = "n_rows bigint, gain double, gain_low double, gain_high double"
    return create_summary_df(spark, [(n_rows, *gain_stats)], schema)


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, data_dir).where(col("score").isNotNull())


def _read_predictions_with_answers(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> DataFrame:
    replies_df = read_table(spark, data_dir, "model_replies")
    return with_latest_answers(
        _read_labelled_predictions(spark, data_dir), replies_df, models
    )


def _system_ratings(threshold: float) -> dict[str, Column]:
    cascade_predictions = [
        cascade_prediction(col(f"{model}_answer"), threshold) for model in MODELS
    ]
    return dict(zip(SYSTEMS, [col("ml_prediction"), *cascade_predictions]))


def _predictions_by_system(
    spark: SparkSession, data_dir: str, threshold: float
) -> DataFrame:
    predictions_df = _read_predictions_with_answers(spark, data_dir, MODELS)
    return stack_predictions(predictions_df, _system_ratings(threshold), "system_name")


def _correct_indicator(prediction: Column) -> Column:
    """Return 1 if the prediction matches the true rating, otherwise 0."""
    return prediction.eqNullSafe(col("score")).cast("int")
