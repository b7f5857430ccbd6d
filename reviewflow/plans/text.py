"""Jobs that run individual text preprocessing steps on all stored reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from reviewflow.functions.text import (
    MIN_TOKENS,
    MODEL_INPUT_LIMIT,
    whitespace_token_count,
    cut_after_pieces,
    concat_labelled_texts,
    token_count,
    tokens,
    without_stop_words,
)
from reviewflow.operators.preprocessing import (
    drop_short_texts,
    normalize_columns,
    filter_rated_reviews,
)
from reviewflow.operators.quantiles import approx_percentiles
from reviewflow.plans.inputs import read_reviews
from reviewflow.sources.tables import read_stop_words, read_table

TEXT_COLUMNS = ("summary", "text")
LENGTH_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def normalize_text(
    spark: SparkSession, data_dir: str, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Trim and lowercase the text columns."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", *text_columns)
    return normalize_columns(reviews, text_columns)


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every review into lowercase tokens."""
    reviews = read_reviews(spark, data_dir)
    tokenized = reviews.select("review_id", tokens(col("text")).alias("tokens"))
    return tokenized.withColumn("token_count", size("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each review's tokens and count how many were removed."""
    clean_tokens = without_stop_words(col("tokens"), read_stop_words(spark, data_dir))
    removed_count = col("token_count") - size("tokens_clean")
    return (
        tokenize_reviews(spark, data_dir)
        .withColumn("tokens_clean", clean_tokens)
        .select("review_id", "tokens_clean", removed_count.alias("removed"))
    )


def filter_short_reviews(
    spark: SparkSession, data_dir: str, min_tokens: int = MIN_TOKENS
) -> DataFrame:
    """Keep reviews whose text meets ``min_tokens`` and flag whether the summary does too."""
    reviews = read_reviews(spark, data_dir)
    counts = [
        token_count(col(name)).alias(f"{name}_token_count")
        for name in ("text", "summary")
    ]
    return (
        drop_short_texts(reviews, ["text"], min_tokens)
        .select("review_id", *counts)
        .withColumn("passes_both", col("summary_token_count") >= min_tokens)
    )


def combine_text_columns(
    spark: SparkSession, data_dir: str, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Concatenate the text columns, each prefixed with its name, into one language model input."""
    combined = concat_labelled_texts({name: col(name) for name in text_columns})
    return read_table(spark, data_dir, "reviews").select(
        "review_id", combined.alias("text_col")
    )


def truncate_model_input(
    spark: SparkSession, data_dir: str, limit: int = MODEL_INPUT_LIMIT
) -> DataFrame:
    """Truncate each review to a language model's input limit, approximating tokens with words.

    Words are delimited by spaces, tabs and line breaks. ``word_count`` is measured before
    truncation.
    """
    reviews = read_reviews(spark, data_dir)
    text = col("text")
    exceeds_limit = col("word_count") > limit
    return reviews.withColumn("word_count", whitespace_token_count(text)).select(
        "review_id",
        when(exceeds_limit, cut_after_pieces(text, limit))
        .otherwise(text)
        .alias("model_input"),
        "word_count",
        exceeds_limit.alias("truncated"),
    )


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = LENGTH_PERCENTS
) -> DataFrame:
    """Estimate token count percentiles per rating to assess the minimum and maximum lengths."""
    reviews = filter_rated_reviews(read_reviews(spark, data_dir))
    lengths = reviews.where(col("text").isNotNull()).select(
        "rating", token_count(col("text")).alias("token_count")
    )
    return approx_percentiles(lengths, "token_count", percents, by=["rating"])
