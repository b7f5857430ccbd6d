"""Two-stage cascade: keep high-confidence predictions and route the rest to a second model."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reviewflow.functions.confidence import (
    CONFIDENCE_THRESHOLD,
    is_confident,
    is_valid_probability_vector,
    argmax_position,
)
from reviewflow.functions.text import build_model_input

# A second-stage scorer takes rows with ``text_col`` and returns every row with ``llm_prediction``,
# which is null where the scorer abstains.
Scorer = Callable[[DataFrame], DataFrame]


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``ml_prediction`` and ``confidence`` from ``probability``, or nulls if it is invalid."""
    probability = col("probability")
    is_valid = is_valid_probability_vector(probability)
    return df.withColumns(
        {
            "ml_prediction": when(is_valid, argmax_position(probability)),
            "confidence": when(is_valid, array_max(probability)),
        }
    )


def with_model_text(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Add ``text_col``: a single text column as is, or several concatenated with their names."""
    return df.withColumn(
        "text_col", build_model_input({name: col(name) for name in text_columns})
    )


def split_by_confidence(
    predictions_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Split predictions into high- and low-confidence rows. Null confidence counts as low."""
    confident = is_confident(col("confidence"), threshold)
    return predictions_df.where(confident), predictions_df.where(~confident)


def summarize_routes(
    predictions_df: DataFrame,
    label_column: str,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Compute row counts and first-stage accuracy per route in one pass, including empty routes."""
    confident = is_confident(col("confidence"), threshold)
    is_correct = col(label_column) == col("ml_prediction")

    def agg_route(name: str, in_route: Column) -> Column:
        return struct(
            lit(name).alias("route"),
            count_if(in_route).alias("n_rows"),
            count_if(in_route & col(label_column).isNotNull()).alias("labelled"),
            count_if(in_route & col("right")).alias("correct"),
        )

    routes = array(
        agg_route("high", col("confident")), agg_route("low", ~col("confident"))
    )
    return (
        predictions_df.select(
            label_column, confident.alias("confident"), is_correct.alias("right")
        )
        .agg(routes.alias("routes"))
        .select(inline("routes"))
        .withColumn("accuracy", try_divide("correct", "labelled"))
    )


def relabel(
    predictions_df: DataFrame, scorer: Scorer, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add ``llm_prediction``: ``ml_prediction`` for high-confidence rows, else the scorer's output.

    High-confidence rows bypass the scorer and its shuffles, and get nulls in any extra columns it
    adds. The input is scanned once per route, so materialize it first if it is costly to compute.
    """
    high_confidence_df, low_confidence_df = split_by_confidence(
        predictions_df, threshold
    )
    accepted_df = high_confidence_df.withColumn("llm_prediction", col("ml_prediction"))
    return accepted_df.unionByName(scorer(low_confidence_df), allowMissingColumns=True)


def cascade_prediction(
    llm_prediction: Column, threshold: float = CONFIDENCE_THRESHOLD
) -> Column:
    """Return the cascade's final prediction, given a precomputed second-stage prediction."""
    confident = is_confident(col("confidence"), threshold)
    return when(confident, col("ml_prediction")).otherwise(llm_prediction)
