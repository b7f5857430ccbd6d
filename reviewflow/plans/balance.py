"""Class balance profiling, train/test splitting and undersampling for reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    col,
    count,
    count_if,
    lit,
)

from reviewflow.functions.confidence import argmax_position
from reviewflow.functions.draws import SEED
from reviewflow.functions.numbers import RATINGS
from reviewflow.operators.preprocessing import filter_rated_reviews
from reviewflow.operators.sampling import (
    IMBALANCE_THRESHOLD,
    TRAIN_FRACTION,
    profile_class_balance,
    mark_exact_undersampled,
    mark_undersampled,
    with_split,
)
from reviewflow.sources.tables import read_table


def class_balance_profile(
    spark: SparkSession, data_dir: str, threshold: float = IMBALANCE_THRESHOLD
) -> DataFrame:
    """Count reviews per rating, with the imbalance ratio and undersampling fractions."""
    return profile_class_balance(
        filter_rated_reviews(read_table(spark, data_dir, "reviews")),
        "rating",
        threshold,
    )


def product_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rating histogram per product to identify sources of class imbalance.

    ``rating_counts`` is ordered from 1 to 5 stars. Ratings with a zero count are excluded from
    ``imbalance_ratio``.
    """
    reviews_df = filter_rated_reviews(read_table(spark, data_dir, "reviews")).where(
        col("product_id").isNotNull()
    )
    histogram = array(*[count_if(col("rating") == rating) for rating in RATINGS])
    counts = col("rating_counts")
    return (
        reviews_df.groupBy("product_id")
        .agg(count("*").alias("n_rows"), histogram.alias("rating_counts"))
        .withColumn("top_rating", argmax_position(counts))
        .withColumn(
            "imbalance_ratio", array_max(counts) / array_min(array_remove(counts, 0))
        )
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each review to train or test using a reproducible random split."""
    reviews_df = read_table(spark, data_dir, "reviews").select("review_id", "score")
    return with_split(reviews_df, ["review_id"], train_share, seed)


def undersample_if_imbalanced(
    spark: SparkSession,
    data_dir: str,
    threshold: float = IMBALANCE_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Undersample the reviews and feed tables independently, each only if it is imbalanced.

    Returns all rated rows. ``kept`` flags a sample of each class about the size of the smallest.
    """

    def read_ratings(table: str, id_column: str) -> DataFrame:
        return filter_rated_reviews(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), col(id_column).alias("row_id"), "rating"
        )

    def mark_sampled_rows(df: DataFrame) -> DataFrame:
        return mark_undersampled(df, "rating", ["row_id"], threshold, seed)

    reviews_df = read_ratings("reviews", "review_id")
    feed_df = read_ratings("review_feed", "message_id").distinct()
    return mark_sampled_rows(reviews_df).unionByName(mark_sampled_rows(feed_df))


def undersample_equal_classes(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample exactly the same number of reviews for every rating."""
    reviews_df = filter_rated_reviews(read_table(spark, data_dir, "reviews")).select(
        "review_id", "rating"
    )
    return mark_exact_undersampled(reviews_df, "rating", "review_id", seed)
