"""Streaming metrics for incoming reviews and predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, try_divide

from reviewflow.functions.confidence import CONFIDENCE_THRESHOLD, is_confident
from reviewflow.functions.numbers import utc_day
from reviewflow.operators.cascade import with_prediction
from reviewflow.operators.preprocessing import with_rating
from reviewflow.sources.scratch import resolve_output_folder
from reviewflow.sources.tables import BATCH_BYTES, stream_table
from reviewflow.streaming.runtime import deduplicate_stream, publish_aggregates


def stream_daily_class_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the rating distribution per review date, including late-arriving messages."""
    feed = with_rating(stream_table(spark, data_dir, "review_feed", batch_bytes))
    day = utc_day(col("review_time")).alias("review_day")
    counts = (
        deduplicate_stream(feed.select("message_id", day, "rating"), ["message_id"])
        .groupBy("review_day", "rating")
        .agg(count("*").alias("messages"))
    )
    latest_counts = publish_aggregates(
        counts, resolve_output_folder(spark, output_dir, "daily-class-counts")
    )
    day_total = F.sum("messages").over(Window.partitionBy("review_day"))
    return latest_counts.withColumn("day_share", col("messages") / day_total)


def stream_accuracy_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track first-stage accuracy and second-stage workload per day as predictions arrive."""
    predictions = with_prediction(
        stream_table(spark, data_dir, "scored_reviews", batch_bytes)
    )
    correct_count = count_if(col("ml_prediction") == col("score"))
    metrics = predictions.groupBy(to_date("scored_at").alias("scored_day")).agg(
        count("*").alias("n_rows"),
        count_if(~is_confident(col("confidence"), threshold)).alias("low_rows"),
        count("score").alias("labelled"),
        try_divide(correct_count, count("score")).alias("accuracy"),
    )
    return publish_aggregates(
        metrics, resolve_output_folder(spark, output_dir, "daily-accuracy")
    )
