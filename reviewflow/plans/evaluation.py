"""Evaluation metrics and confidence calibration for the first-stage model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    when,
)

from reviewflow.functions.confidence import (
    CONFIDENCE_THRESHOLD,
    confidence_bin,
    is_confident,
)
from reviewflow.functions.numbers import RATINGS, is_rating
from reviewflow.operators.cascade import split_by_confidence
from reviewflow.operators.metrics import (
    class_accuracy,
    normalized_confusion_matrix,
    classification_metrics,
    ranking_metrics,
)
from reviewflow.operators.quantiles import approx_percentiles
from reviewflow.operators.scaling import top_n_per_group
from reviewflow.plans.inputs import read_predictions


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and weighted F1, precision and recall of the first stage."""
    return classification_metrics(
        read_predictions(spark, data_dir), "score", "ml_prediction"
    )


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy for each true rating."""
    return class_accuracy(read_predictions(spark, data_dir), "score", "ml_prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews for every pair of true and predicted rating.

    Abstentions appear as separate rows with a null prediction.
    """
    return normalized_confusion_matrix(
        read_predictions(spark, data_dir), "score", "ml_prediction"
    )


def rating_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent, one-vs-rest ranking metrics for each rating.

    Accuracy can mask poor class separation when five-star reviews dominate. Always returns one
    row per rating; a metric is null if the examples needed to compute it are missing.
    """
    predictions_df = read_predictions(spark, data_dir)
    valid_df = predictions_df.where(
        is_rating(col("score")) & col("confidence").isNotNull()
    )
    probabilities_df = valid_df.select(
        "score", posexplode("probability").alias("place", "chance")
    )
    probabilities_df = probabilities_df.withColumn("rating", col("place") + RATINGS[0])
    metrics_df = ranking_metrics(
        probabilities_df, "chance", col("score") == col("rating"), by="rating"
    )
    ratings_df = spark.range(0, 1, 1, 1).select(
        explode(lit(list(RATINGS))).alias("rating")
    )
    return ratings_df.join(metrics_df, "rating", "left").fillna(
        0, ["positives", "negatives"]
    )


def confidence_calibration(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Compare mean confidence with observed accuracy in each confidence bin.

    Bin k starts at a confidence of k / ``bands``; the last bin includes 1.
    """
    confidence = col("confidence")
    bin_index = least(confidence_bin(confidence, bands), lit(bands - 1))
    return (
        read_predictions(spark, data_dir)
        .where(col("score").isNotNull() & confidence.isNotNull())
        .groupBy(bin_index.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            avg(confidence).alias("mean_confidence"),
            avg(_is_correct().cast("int")).alias("accuracy"),
        )
    )


def most_confident_errors(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return the highest-confidence errors per true rating. These bypass the second stage."""
    high_confidence_df, _ = split_by_confidence(
        read_predictions(spark, data_dir), threshold
    )
    sort_order = [desc("confidence"), asc("review_id")]
    top_errors_df = top_n_per_group(
        high_confidence_df.where(~_is_correct()),
        "score",
        sort_order,
        count,
        "error_rank",
    )
    return top_errors_df.select(
        "score", "error_rank", "review_id", "ml_prediction", "confidence", "text"
    )


def product_prediction_report(
    spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compare predicted and true ratings and report second-stage workload per product.

    The means and the accuracy cover the ``compared`` reviews, which have both ratings.
    """
    is_comparable = _is_correct().isNotNull()
    return (
        read_predictions(spark, data_dir)
        .where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(~is_confident(col("confidence"), threshold)).alias("low_rows"),
            count_if(is_comparable).alias("compared"),
            avg(when(is_comparable, col("score"))).alias("mean_score"),
            avg(when(is_comparable, col("ml_prediction"))).alias("mean_prediction"),
            avg(_is_correct().cast("int")).alias("accuracy"),
        )
    )


def approx_confidence_cutoffs(
    spark: SparkSession, data_dir: str, step_pct: int = 5
) -> DataFrame:
    """Estimate the confidence cutoffs that route given percentages of reviews to the second stage."""
    budget_pcts = range(step_pct, 100, step_pct)
    cutoffs_df = approx_percentiles(
        read_predictions(spark, data_dir), "confidence", budget_pcts
    )
    return cutoffs_df.withColumnsRenamed({"pct": "budget_pct", "confidence": "cutoff"})


def _is_correct() -> Column:
    """Return whether the prediction matches the true rating, or null if either is null."""
    return col("ml_prediction") == col("score")
