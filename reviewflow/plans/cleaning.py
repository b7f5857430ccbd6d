"""Jobs that clean the stored reviews and report the data lost at each cleaning step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sha2, size, unhex, when
from pyspark.sql.types import StructType

from reviewflow.functions.text import MIN_TOKENS, tokens, without_stop_words
from reviewflow.operators.cleaning import (
    cast_column,
    drop_columns,
    deduplicate_rows,
    profile_nulls,
    prune_nulls,
    log_null_ratios,
)
from reviewflow.operators.preprocessing import preprocess, preprocess_table, with_rating
from reviewflow.plans.inputs import read_reviews
from reviewflow.sources.scratch import resolve_output_folder, store
from reviewflow.sources.tables import REVIEW_COLUMNS, read_stop_words, read_table

_PREPROCESSED_FEED_SCHEMA = "message_id bigint, kept_columns array<string>, text string, text_tokens_stemmed array<string>"


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw score to an integer and back to a string, flagging unparseable values.

    Decimals are truncated. Out-of-range ratings are retained for inspection.
    """
    reviews_df = read_table(spark, data_dir, "reviews")
    parsed_df = cast_column(reviews_df, "score", "int", into="score_int")
    is_unparseable = col("score").isNotNull() & col("score_int").isNull()
    return cast_column(parsed_df, "score_int", "string", into="score_str").select(
        "review_id", "score_int", "score_str", is_unparseable.alias("unreadable")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the reviews and feed tables and recommend an action.

    Columns over 70% null should be dropped; for other columns, rows with nulls should be dropped.
    """

    def profile_table(table: str) -> DataFrame:
        profile_df = profile_nulls(read_table(spark, data_dir, table))
        return profile_df.select(lit(table).alias("table_name"), "*")

    return profile_table("reviews").unionByName(profile_table("review_feed"))


def prune_null_columns_and_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed without mostly null columns or incomplete rows; list retained IDs and columns."""
    pruned_df = prune_nulls(read_table(spark, data_dir, "review_feed"))
    output_df = store(
        pruned_df, resolve_output_folder(spark, output_dir, "pruned-feed")
    )
    return output_df.select(
        "message_id", "review_id", lit(output_df.columns).alias("kept_columns")
    )


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by rating and exact text, counting the occurrences of each.

    Duplicates would otherwise be overweighted in training and leak across the train/test split.
    """
    reviews_df = with_rating(read_table(spark, data_dir, "reviews"))
    return deduplicate_rows(
        reviews_df.select("review_id", "rating", "text"), "review_id"
    )


def preprocess_reviews(
    spark: SparkSession, data_dir: str, text_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Return deduplicated, labelled reviews with tokens, stop-word-filtered tokens and stems.

    Mostly null columns are flagged in the logged null profile but not dropped, because training
    requires both the rating and the text.
    """
    unused_columns = [
        name for name in REVIEW_COLUMNS if name not in ("review_id", *text_columns)
    ]
    reviews_df = drop_columns(
        with_rating(read_table(spark, data_dir, "reviews")), unused_columns
    )
    log_null_ratios(reviews_df.drop("review_id"))
    input_df = reviews_df.select("review_id", "rating", *text_columns)
    return preprocess(
        input_df, text_columns, read_stop_words(spark, data_dir), "review_id"
    )


def preprocess_any_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    data_columns: Sequence[str] = ("profile_name", "score", "summary", "text"),
) -> DataFrame:
    """Preprocess the feed's ``data_columns``, dropping mostly null columns instead of their rows.

    The cleaned table is written to ``output_dir`` with all retained columns.
    """
    feed_df = read_table(spark, data_dir, "review_feed")
    unused_columns = [
        name for name in feed_df.columns if name not in ("message_id", *data_columns)
    ]
    stop_words = read_stop_words(spark, data_dir)
    cleaned_df = preprocess_table(
        feed_df, unused_columns, ["text"], stop_words, "message_id"
    )
    output_df = store(
        cleaned_df, resolve_output_folder(spark, output_dir, "preprocessed-feed")
    )
    kept_columns = lit(
        [name for name in data_columns if name in output_df.columns]
    ).cast("array<string>")
    result_df = output_df.withColumn("kept_columns", kept_columns)
    return result_df.to(StructType.fromDDL(_PREPROCESSED_FEED_SCHEMA))


def preprocessing_funnel(
    spark: SparkSession, data_dir: str, min_tokens: int = MIN_TOKENS
) -> DataFrame:
    """Count the reviews remaining after each cleaning step, per rating.

    ``featureless_rows`` pass every step but contain only stop words, so they yield no features.
    Token counts are computed map-side and texts are deduplicated by hash to avoid shuffling them.
    """
    reviews_df = with_rating(read_reviews(spark, data_dir))
    text = when(col("rating").isNotNull(), col("text"))
    filtered_tokens = without_stop_words(
        col("tokens"), read_stop_words(spark, data_dir)
    )
    text_stats_df = deduplicate_rows(
        reviews_df.withColumn("tokens", tokens(text)).select(
            "rating",
            unhex(sha2(text, 256)).alias("digest"),
            (size("tokens") >= min_tokens).alias("is_long"),
            (size(filtered_tokens) == 0).alias("is_featureless"),
        )
    )
    is_complete = col("digest").isNotNull()
    has_min_tokens = is_complete & col("is_long")
    return text_stats_df.groupBy("rating").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(when(is_complete, col("copies")).otherwise(0)).alias("complete_rows"),
        count_if(is_complete).alias("distinct_rows"),
        count_if(has_min_tokens).alias("long_rows"),
        count_if(has_min_tokens & col("is_featureless")).alias("featureless_rows"),
    )
