"""Streaming cascade that joins first-stage predictions with the sentiment model's replies.

Matching uses event time only, and either side may arrive arbitrarily late. A stream-stream join
would have to drop late rows at a watermark or keep unbounded state. Instead, each micro-batch is
stored as compact events without text, partitioned by the day on which they can match and a hash
bucket of the review ID. Only partitions with new events are recomputed.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    min_by,
    pmod,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from reviewflow.functions.confidence import CONFIDENCE_THRESHOLD, is_confident
from reviewflow.operators.cascade import (
    cascade_prediction,
    split_by_confidence,
    with_prediction,
)
from reviewflow.operators.reply_log import call_rating
from reviewflow.operators.scaling import join_lookup
from reviewflow.sources.partitioned import PartitionedTable
from reviewflow.sources.scratch import resolve_output_folder
from reviewflow.sources.tables import BATCH_BYTES, stream_table
from reviewflow.streaming.runtime import run_available_now

REPLY_WINDOW = timedelta(hours=1)
BUCKETS_PER_DAY = 4
# Compact an event partition into one directory once it spans more than this many.
MAX_FOLDERS = 8

_PREDICTION_COLUMNS = ("review_id", "ml_prediction", "confidence")
_REPLY_COLUMNS = ("review_id", "reply_id", "replied_at", "answer")
_EVENT_SCHEMA = (
    "review_id bigint, ml_prediction int, confidence double, scored_at timestamp_ntz, "
    "reply_id bigint, replied_at timestamp_ntz, answer int, part bigint"
)
_RATING_SCHEMA = (
    "review_id bigint, ml_prediction int, confidence double, llm_prediction int, outcome string, "
    "part bigint"
)


def stream_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
    batch_bytes: int = BATCH_BYTES,
    buckets_per_day: int = BUCKETS_PER_DAY,
) -> DataFrame:
    """Match each low-confidence prediction to the first valid reply in the following hour.

    A late row triggers a rewrite of one bucket. ``buckets_per_day`` is fixed by the first run.
    """
    job_dir = resolve_output_folder(spark, output_dir, "cascaded-reviews")
    events = PartitionedTable(spark, f"{job_dir}/events", _EVENT_SCHEMA)
    ratings = PartitionedTable(spark, f"{job_dir}/ratings", _RATING_SCHEMA)
    matcher = _IncrementalReplyMatcher(
        events, ratings, threshold, events.notes.get("buckets", buckets_per_day)
    )
    event_stream = _build_events(
        with_prediction(stream_table(spark, data_dir, "scored_reviews", batch_bytes)),
        stream_table(spark, data_dir, "model_replies", batch_bytes),
        matcher.buckets,
    )
    run_available_now(
        spark, event_stream.writeStream.foreachBatch(matcher.add_batch), job_dir
    )
    matcher.match_changes()
    return ratings.read().drop("part")


@dataclass(frozen=True)
class _IncrementalReplyMatcher:
    """Syncs ``ratings`` with ``events``, tracking processed appends in the ratings metadata."""

    events: PartitionedTable
    ratings: PartitionedTable
    threshold: float
    buckets: int

    def add_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently and update the ratings if enough data is new.

        Matching runs only when at least half of the appends in the changed partitions are new.
        This keeps the cost of a long backlog linear, even if every batch spans every day.
        """
        if batch_id > self.events.notes.get("batch", -1):
            self.events.append(rows.distinct(), batch=batch_id, buckets=self.buckets)
        self.match_changes(min_new_share=0.5)
        self.events.compact(MAX_FOLDERS)

    def match_changes(self, min_new_share: float = 0.0) -> None:
        """Recompute and overwrite the ratings for partitions with unprocessed events."""
        appended = self.events.appends
        processed = Counter(dict(self.ratings.notes.get("appends", ())))
        pending = appended - processed
        if pending and pending.total() >= min_new_share * sum(
            appended[part] for part in pending
        ):
            ratings_df = _match_replies(self.events.read(pending), self.threshold)
            self.ratings.replace(ratings_df, appends=list(appended.items()))


def _build_events(
    predictions: DataFrame, replies: DataFrame, buckets: int
) -> DataFrame:
    """Union predictions and valid replies, adding a partition ID to each event.

    A reply just after midnight is also assigned to the previous day's partition.
    """

    def partition_id(event_time: Column) -> Column:
        day = unix_date(to_date(event_time)).cast("bigint")
        return day * buckets + pmod(xxhash64("review_id"), lit(buckets))

    replied_at = col("replied_at")
    reply_partitions = explode(
        array_distinct(
            array(partition_id(replied_at - REPLY_WINDOW), partition_id(replied_at))
        )
    )
    valid_replies = replies.withColumn("answer", call_rating("sentiment")).where(
        "answer IS NOT NULL"
    )
    return predictions.select(
        *_PREDICTION_COLUMNS, "scored_at", partition_id(col("scored_at")).alias("part")
    ).unionByName(
        valid_replies.select(*_REPLY_COLUMNS, reply_partitions.alias("part")),
        allowMissingColumns=True,
    )


def _match_replies(events: DataFrame, threshold: float) -> DataFrame:
    """Join prediction events to their replies and return one result row per prediction."""
    scored_at = col("scored_at")
    answer = col("answer")
    predictions = events.where(scored_at.isNotNull()).select(
        *_PREDICTION_COLUMNS, scored_at, "part"
    )
    replies = events.where(scored_at.isNull()).select(*_REPLY_COLUMNS)
    _, low_confidence_df = split_by_confidence(predictions, threshold)
    first_answers = (
        join_lookup(
            replies, low_confidence_df.select("review_id", scored_at), "review_id"
        )
        .where(col("replied_at").between(scored_at, scored_at + REPLY_WINDOW))
        .groupBy("review_id")
        .agg(min_by(answer, "reply_id").alias("answer"))
    )
    outcome = (
        when(is_confident(col("confidence"), threshold), "kept")
        .when(answer.isNotNull(), "relabelled")
        .otherwise("abstained")
    )
    return predictions.join(first_answers, "review_id", "left").select(
        *_PREDICTION_COLUMNS,
        cascade_prediction(answer, threshold).alias("llm_prediction"),
        outcome.alias("outcome"),
        "part",
    )
