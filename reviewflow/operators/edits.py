"""Upserts of new and edited reviews from a change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, struct, when, xxhash64

from reviewflow.operators.scaling import top_n_per_group, anti_join_ids
from reviewflow.sources.partitioned import PartitionedTable
from reviewflow.sources.scratch import materialize
from reviewflow.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA

ROWS_PER_BUCKET = 500_000

# In addition to the review columns, each row tracks its original score and last applied message.
_SCHEMA = (
    f"{REVIEW_SCHEMA}, outcome string, stored_score string, sent_at timestamp_ntz, "
    "message_id bigint, part bigint"
)


def upsert_reviews(reviews_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert a change feed, setting ``outcome`` to ``'kept'``, ``'updated'`` or ``'inserted'``.

    Returns one current row per review. The most recently sent message overwrites all values, except
    that a null score falls back to the stored score. Reapplying a feed leaves the values unchanged.
    """
    base_df = _to_storage_schema(reviews_df)
    return _merge_changes(base_df, _compute_changes(base_df, feed_df)).select(
        *REVIEW_COLUMNS, "outcome"
    )


class CurrentReviewsTable:
    """An incrementally updated table at ``path`` that holds the result of :func:`upsert_reviews`.

    The final rows do not depend on how messages are batched or ordered. The table is bucketed by
    ``review_id``, and each upsert rewrites only the buckets that changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SCHEMA)

    @property
    def exists(self) -> bool:
        return bool(self._table.notes)

    def create(
        self,
        reviews_df: DataFrame,
        feed_df: DataFrame,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        """Create the table from existing reviews and an initial change feed."""
        n_buckets = 1 + (reviews_df.count() + feed_df.count()) // rows_per_bucket
        base_df = _to_storage_schema(reviews_df)
        merged_df = _merge_changes(base_df, _compute_changes(base_df, feed_df))
        self._table.replace(
            merged_df.withColumn("part", _bucket_id(n_buckets)), buckets=n_buckets
        )

    def apply(self, feed_df: DataFrame) -> None:
        """Upsert a change feed, skipping the write if all messages are stale or already applied."""
        bucket = _bucket_id(self._table.notes["buckets"])
        changes_df = _compute_changes(
            self._table.read(_collect_bucket_ids(feed_df, bucket)), feed_df
        )
        if changed_buckets := _collect_bucket_ids(changes_df, bucket):
            merged_df = _merge_changes(
                self._table.read(changed_buckets).drop("part"), changes_df
            )
            self._table.replace(merged_df.withColumn("part", bucket))

    def read(self) -> DataFrame:
        """Return the current reviews with their ``outcome``."""
        return self._table.read().select(*REVIEW_COLUMNS, "outcome")


def _to_storage_schema(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.select(
        *REVIEW_COLUMNS,
        lit("kept").alias("outcome"),
        col("score").alias("stored_score"),
        lit(None).cast("timestamp_ntz").alias("sent_at"),
        lit(None).cast("bigint").alias("message_id"),
    )


def _compute_changes(current_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Materialize the rows to upsert: each review's latest message, if newer than any applied."""
    latest_df = top_n_per_group(
        feed_df, "review_id", [desc("sent_at"), desc("message_id")], 1, "age"
    )
    version = struct("sent_at", "message_id")
    state_df = current_df.select(
        "review_id", "outcome", "stored_score", version.alias("applied")
    )
    is_preexisting = col("outcome").isin("kept", "updated")
    return materialize(
        latest_df.join(state_df, "review_id", "left")
        .where(col("applied.message_id").isNull() | (version > col("applied")))
        .withColumn("score", coalesce("score", "stored_score"))
        .withColumn("outcome", when(is_preexisting, "updated").otherwise("inserted"))
        .select(*REVIEW_COLUMNS, "outcome", "stored_score", "sent_at", "message_id")
    )


def _merge_changes(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return anti_join_ids(current_df, changes_df.select("review_id")).unionByName(
        changes_df
    )


def _bucket_id(n_buckets: int) -> Column:
    return pmod(xxhash64("review_id"), lit(n_buckets))


def _collect_bucket_ids(df: DataFrame, bucket: Column) -> list[int]:
    return [bucket_id for (bucket_id,) in df.select(bucket).distinct().collect()]
