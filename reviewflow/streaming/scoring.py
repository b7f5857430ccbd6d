"""Streaming review scoring and incremental IDF updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewflow.functions.confidence import CONFIDENCE_THRESHOLD, route
from reviewflow.operators.features import (
    FREQUENCY_SCHEMA,
    merge_document_frequencies,
    add_term_counts,
    document_frequencies,
    build_idf_table,
)
from reviewflow.plans.inputs import read_documents
from reviewflow.plans.training import saved_rating_model
from reviewflow.sources.scratch import resolve_output_folder
from reviewflow.sources.tables import BATCH_BYTES, read_stop_words, stream_table
from reviewflow.sources.versioned import VersionedTable
from reviewflow.streaming.runtime import (
    append_rows,
    run_available_now,
    deduplicate_stream,
)


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score messages with a saved model and write them to the ``route=high`` or ``low`` partition.

    The model is trained on the stored reviews during the first run only. Redelivered messages are
    deduplicated after scoring to avoid shuffling the text.
    """
    job_dir = resolve_output_folder(spark, output_dir, "routed-feed")
    model = saved_rating_model(spark, data_dir, f"{job_dir}/model")
    scored_df = model.predict(_stream_messages(spark, data_dir, batch_bytes)).drop(
        "text"
    )
    routed_df = scored_df.withColumn("route", route(col("confidence"), threshold))
    return append_rows(
        deduplicate_stream(routed_df, ["message_id"]), job_dir, partition_by=["route"]
    )


def stream_idf_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update the IDF weights by merging each batch's document frequencies into the stored counts.

    Version 0 holds the counts for the stored reviews, which only the first run reads. Batch n reads
    version n and writes version n + 1, so a batch replayed after a crash is not double-counted.
    """
    stop_words = read_stop_words(spark, data_dir)
    job_dir = resolve_output_folder(spark, output_dir, "document-frequencies")
    table = VersionedTable(spark, f"{job_dir}/counts", FREQUENCY_SCHEMA)

    def compute_frequencies(documents: DataFrame) -> DataFrame:
        return document_frequencies(
            add_term_counts(documents, ["text"], stop_words), "text_tf"
        )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        table.write(
            merge_document_frequencies(
                compute_frequencies(messages), table.read(batch_id)
            ),
            batch_id + 1,
        )

    if not table.versions():
        table.write(compute_frequencies(read_documents(spark, data_dir)))
    non_null_df = _stream_messages(spark, data_dir, batch_bytes).where(
        col("text").isNotNull()
    )
    documents = deduplicate_stream(non_null_df, ["message_id"])
    run_available_now(spark, documents.writeStream.foreachBatch(process_batch), job_dir)
    return build_idf_table(table.latest())


def _stream_messages(spark: SparkSession, data_dir: str, batch_bytes: int) -> DataFrame:
    return stream_table(spark, data_dir, "review_feed", batch_bytes).select(
        "message_id", "text"
    )
