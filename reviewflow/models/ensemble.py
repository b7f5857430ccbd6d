"""Ensembles that predict a rating from first-stage probabilities and both language models."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    lit,
    log,
    when,
)

from reviewflow.functions.confidence import (
    is_valid_probability_vector,
    rating_probabilities,
    argmax_position,
)
from reviewflow.functions.numbers import RATINGS
from reviewflow.models.softmax import SoftmaxClassifier
from reviewflow.operators.reply_log import MODELS
from reviewflow.sources.scratch import materialize

STACKING_ITERATIONS = 20
STACKING_PENALTY = 0.01

_MIDDLE_RATING = RATINGS[len(RATINGS) // 2]
# Keeps the log of a zero probability finite and on a similar scale to the other features.
_LOG_OFFSET = 1e-3


def predict_by_voting(df: DataFrame) -> DataFrame:
    """Add ``ensemble_prediction`` and ``top_support``, giving each of the three models one vote.

    The first stage casts a soft vote using its probabilities. The prediction is null if there are
    no votes.
    """
    votes = [
        prob + sum(_rating_indicator(model, rating) for model in MODELS)
        for rating, prob in zip(RATINGS, rating_probabilities(col("chances")))
    ]
    max_votes = array_max("support")
    return (
        _with_probabilities(df)
        .withColumn("support", array(*votes))
        .select(
            *df.columns,
            when(max_votes > 0, argmax_position(col("support"))).alias(
                "ensemble_prediction"
            ),
            max_votes.alias("top_support"),
        )
    )


def predict_by_stacking(df: DataFrame, label_col: str) -> DataFrame:
    """Fit a stacking classifier on the train rows and predict the test rows.

    ``df`` must have a ``split`` column. Every test row gets an ``ensemble_prediction``; missing or
    invalid inputs produce all-zero features.
    """
    probs = rating_probabilities(col("chances"))
    log_probs = [log(prob + _LOG_OFFSET) for prob in probs]
    mean_log_prob = sum(log_probs) / len(log_probs)
    features = array(
        *probs,
        *[log_prob - mean_log_prob for log_prob in log_probs],
        *[_rating_indicator(model, rating) for model in MODELS for rating in RATINGS],
    )
    features_df = _with_probabilities(materialize(df)).withColumn(
        "features", array_to_vector(features)
    )
    is_train = col("split") == "train"
    classifier = SoftmaxClassifier.fit(
        features_df.where(is_train), label_col, STACKING_ITERATIONS, STACKING_PENALTY
    )
    prediction = when(~is_train, coalesce("ml_prediction", lit(_MIDDLE_RATING)))
    return classifier.predict(features_df).select(
        *df.columns, prediction.alias("ensemble_prediction")
    )


def _with_probabilities(df: DataFrame) -> DataFrame:
    probability = col("probability")
    zeros = array_repeat(lit(0.0), len(RATINGS))
    return df.withColumn(
        "chances",
        when(is_valid_probability_vector(probability), probability).otherwise(zeros),
    )


def _rating_indicator(model: str, rating: int) -> Column:
    """Return 1 if the model's answer equals ``rating``, otherwise 0."""
    return col(f"{model}_answer").eqNullSafe(rating).cast("double")
