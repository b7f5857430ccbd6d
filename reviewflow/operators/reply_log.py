"""Rating extraction from the call log of the two language models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, when

from reviewflow.functions.replies import generated_rating, label_rating

REPLY_PARSERS = {"sentiment": label_rating, "prompt": generated_rating}
MODELS = tuple(REPLY_PARSERS)


def call_rating(model: str) -> Column:
    """Parse a call's rating, returning null for errors, unparseable replies and other models."""
    succeeded = (col("model_name") == model) & col("error_message").isNull()
    return when(succeeded, REPLY_PARSERS[model](col("reply")))


def parse_reply_ratings(replies: DataFrame, model: str) -> DataFrame:
    """Return deduplicated ``(reply_id, review_id, rating)`` rows for the calls to ``model``."""
    calls = replies.where(col("model_name") == model)
    return calls.select(
        "reply_id", "review_id", call_rating(model).alias("rating")
    ).distinct()


def get_latest_answers(replies: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Return each model's latest rating per review as ``<model>_answer``, even if it is null.

    Replies are parsed and aggregated map-side, so only a few integers per review are shuffled,
    no matter how many times a review was retried.
    """
    latest_ratings = [
        max_by(
            call_rating(model), when(col("model_name") == model, col("reply_id"))
        ).alias(f"{model}_answer")
        for model in models
    ]
    return (
        replies.where(col("model_name").isin(*models))
        .groupBy("review_id")
        .agg(*latest_ratings)
    )


def with_latest_answers(
    df: DataFrame, replies: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Left join each model's latest rating onto ``df`` without dropping or duplicating rows."""
    joined = df.join(get_latest_answers(replies, models), "review_id", "left")
    return joined.select(*df.columns, *[f"{model}_answer" for model in models])
