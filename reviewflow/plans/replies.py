"""Jobs that parse and summarize the language model call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    when,
)

from reviewflow.operators.reply_log import MODELS, call_rating, parse_reply_ratings
from reviewflow.sources.tables import read_table


def parse_star_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sentiment model's raw labels into ratings."""
    return parse_reply_ratings(
        read_table(spark, data_dir, "model_replies"), "sentiment"
    )


def parse_generated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ratings from the prompted model's free-text replies."""
    return parse_reply_ratings(read_table(spark, data_dir, "model_replies"), "prompt")


def second_stage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each language model's calls by outcome: rated, unparsed or the error message.

    Retries make ``calls`` exceed ``n_reviews``. ``call_share`` is relative to the model's calls.
    """
    rating = coalesce(*map(call_rating, MODELS))
    outcome = coalesce(
        concat(lit("error: "), "error_message"),
        when(rating.isNotNull(), "rated").otherwise("unparsed"),
    )
    calls = (
        read_table(spark, data_dir, "model_replies")
        .where(col("model_name").isin(*MODELS))
        .select("model_name", outcome.alias("outcome"), "review_id", "reply_id")
        .distinct()
    )
    outcome_counts = calls.groupBy("model_name", "outcome").agg(
        count("*").alias("calls"), count_distinct("review_id").alias("n_reviews")
    )
    model_totals = calls.groupBy("model_name").agg(count("*").alias("model_calls"))
    return outcome_counts.join(broadcast(model_totals), "model_name").select(
        *outcome_counts.columns, (col("calls") / col("model_calls")).alias("call_share")
    )
