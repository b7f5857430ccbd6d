"""Shared streaming utilities: deduplication, exactly-once sinks and query execution."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reviewflow.session import target_parallelism
from reviewflow.sources.versioned import VersionedTable

# RocksDB lets state exceed the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark launches one task per file in a batch just to look up its size.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, no matter how late duplicates arrive. Only keys are stored in state.

    Spark's streaming deduplication shuffles all rows with the same key to one task, so each Arrow
    batch is deduplicated first to reduce skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "row", pa.arange(0, batch.num_rows)
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str
) -> None:
    """Resume from the checkpoint in ``job_dir``, process all available input, then stop."""
    writer = writer.option("checkpointLocation", f"{job_dir}/checkpoint").trigger(
        availableNow=True
    )
    with _temporary_conf_defaults(
        spark, {**_STATE_SETTINGS, _LISTING_TASKS: str(target_parallelism(spark))}
    ):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_rows(
    stream: DataFrame, job_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append each streamed row exactly once to ``<job_dir>/rows`` and return the full table."""
    spark = stream.sparkSession
    path = f"{job_dir}/rows"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    run_available_now(spark, writer, job_dir)
    return spark.read.schema(stream.schema).parquet(path)


def publish_aggregates(agg_df: DataFrame, job_dir: str) -> DataFrame:
    """Publish a small streaming aggregate after every batch and return the latest snapshot."""
    spark = agg_df.sparkSession
    table = VersionedTable(spark, f"{job_dir}/totals", agg_df.schema)
    run_available_now(
        spark,
        agg_df.writeStream.outputMode("complete").foreachBatch(table.write),
        job_dir,
    )
    return table.latest()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session without overriding user-set values."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
