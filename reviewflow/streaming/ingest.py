"""Streaming ingestion of CSV files and feed messages into the training tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex

from reviewflow.functions.text import normalize, extract_terms
from reviewflow.operators.preprocessing import (
    drop_short_texts,
    filter_rated_reviews,
    with_rating,
)
from reviewflow.sources.csv_files import read_cells
from reviewflow.sources.filesystem import escape_glob
from reviewflow.sources.scratch import resolve_output_folder
from reviewflow.sources.tables import (
    BATCH_BYTES,
    REVIEW_COLUMNS,
    arriving_files,
    read_stop_words,
    stream_table,
)
from reviewflow.sources.versioned import VersionedTable
from reviewflow.streaming.runtime import (
    append_rows,
    run_available_now,
    deduplicate_stream,
)

_FILE_SCHEMA = (
    "path string not null, modificationTime timestamp not null, length bigint not null, "
    "content binary"
)


def stream_review_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the rating and text of every record to a table as CSV files arrive in ``csv_dir``.

    The stream yields only the paths of new files. The batch reader parses them, so a large file
    can be split across tasks.
    """
    job_dir = resolve_output_folder(spark, output_dir, "labelled-texts")
    table = VersionedTable(
        spark, f"{job_dir}/rows", "file_path string, rating int, text string"
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        if paths := [escape_glob(file.path) for file in files.collect()]:
            records = with_rating(read_cells(spark, paths, REVIEW_COLUMNS))
            table.write(records.select("file_path", "rating", "text"), batch_id)

    reader = arriving_files(spark, batch_bytes).format("binaryFile")
    path_stream = reader.load(
        csv_dir, schema=_FILE_SCHEMA, recursiveFileLookup=True
    ).select("path")
    run_available_now(
        spark, path_stream.writeStream.foreachBatch(process_batch), job_dir
    )
    return table.read_all()


def stream_preprocess_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean and deduplicate incoming rated reviews, and append them to the training table.

    Deduplication uses a hash of the text, so state grows by a few dozen bytes per distinct review.
    """
    feed = stream_table(spark, data_dir, "review_feed", batch_bytes)
    text = col("text")
    candidates = drop_short_texts(filter_rated_reviews(feed), ["text"]).select(
        "rating", text, unhex(sha2(text, 256)).alias("digest")
    )
    examples = deduplicate_stream(candidates, ["rating", "digest"]).select(
        "rating",
        text.alias("raw_text"),
        normalize(text).alias("text"),
        extract_terms(text, read_stop_words(spark, data_dir)).alias("terms"),
    )
    return append_rows(
        examples, resolve_output_folder(spark, output_dir, "training-examples")
    )
