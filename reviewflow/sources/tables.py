"""Readers for the Parquet tables in a data directory, each stored at ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reviewflow.sources.filesystem import glob_paths

# Review columns, in CSV export order.
REVIEW_COLUMNS = {
    "review_id": "bigint",
    "product_id": "string",
    "user_id": "string",
    "profile_name": "string",
    "helpfulness_numerator": "int",
    "helpfulness_denominator": "int",
    "score": "string",
    "review_time": "bigint",
    "summary": "string",
    "text": "string",
}
REVIEW_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REVIEW_COLUMNS.items()
)

SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "review_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "review_feed": f"message_id bigint, sent_at timestamp_ntz, {REVIEW_SCHEMA}",
    "scored_reviews": (
        "review_id bigint, product_id string, score int, summary string, text string, "
        "probability array<double>, scored_at timestamp_ntz"
    ),
    "model_replies": (
        "reply_id bigint, review_id bigint, model_name string, reply string, "
        "error_message string, replied_at timestamp_ntz"
    ),
    "stop_words": "word string",
    "sentiment_words": "word string, stars int",
}

MAX_STOP_WORDS = 20_000
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream, limiting each micro-batch to roughly ``batch_bytes``."""
    if not glob_paths(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # The braces make the path a glob, so the stream can read either a single file or a directory.
    reader = arriving_files(spark, batch_bytes).schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def arriving_files(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time.

    By default Spark ignores files that are a week older than the newest it has seen, which often
    excludes moved, restored and backfilled files.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="365000d"
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the stop words, with a size limit since they are embedded in plans and saved models."""
    rows = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
    return tuple(sorted(row.word for row in rows))
