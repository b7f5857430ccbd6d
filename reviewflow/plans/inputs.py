"""Input readers shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewflow.operators.cascade import Scorer, with_prediction
from reviewflow.operators.preprocessing import clean_examples, with_rating
from reviewflow.operators.scaling import ensure_parallelism
from reviewflow.operators.scorers import word_list_scorer
from reviewflow.sources.tables import read_table


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored reviews, partitioned for parallel text processing."""
    return ensure_parallelism(read_table(spark, data_dir, "reviews"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files, partitioned for parallel parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "review_files"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored reviews with non-null text, including duplicates."""
    return read_reviews(spark, data_dir).where(col("text").isNotNull())


def read_examples(
    spark: SparkSession,
    data_dir: str,
    text_columns: Sequence[str] = ("text",),
    long_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Read complete, rated reviews that meet the minimum length.

    Duplicates are removed, keeping the lowest ``review_id``.
    """
    reviews = with_rating(read_table(spark, data_dir, "reviews"))
    projected = reviews.select("review_id", "rating", *text_columns)
    return clean_examples(projected, long_columns, "review_id")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``message_id`` and ``text`` from the feed, deduplicating redelivered messages."""
    return (
        read_table(spark, data_dir, "review_feed")
        .select("message_id", "text")
        .distinct()
    )


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored reviews with the first-stage model's predicted rating and confidence."""
    return with_prediction(read_table(spark, data_dir, "scored_reviews"))


def default_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Build the default second-stage scorer from the sentiment lexicon in ``data_dir``."""
    return word_list_scorer(read_table(spark, data_dir, "sentiment_words"))
