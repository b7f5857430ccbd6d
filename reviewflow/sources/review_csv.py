"""Readers for CSV review exports, from a folder of files or a table with one file per row.

Both return the ten review columns as strings. Casting is a separate step, so that a malformed
number neither drops the record nor fails the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, posexplode

from reviewflow.functions.csv_text import split_records
from reviewflow.functions.numbers import whole_number
from reviewflow.session import target_parallelism
from reviewflow.sources.csv_files import parse_records, read_cells
from reviewflow.sources.tables import REVIEW_COLUMNS

NUMERIC_COLUMNS = {
    name: dtype for name, dtype in REVIEW_COLUMNS.items() if dtype != "string"
}

# A smaller file is parsed in about a second. Strings are limited to 2 GiB, or 16 full input splits.
_SMALL_FILE_BYTES = 8 * 2**20
_SPLITS_PER_LARGEST_FILE = 16


def read_folder_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read the cells and ``file_path`` of every record in a folder of review exports."""
    return read_cells(spark, path, REVIEW_COLUMNS)


def parse_delivery_records(deliveries: DataFrame) -> DataFrame:
    """Parse ``(file_id, csv_text)`` rows into one ``(file_id, is_header, cells)`` per record."""
    records = deliveries.select(
        "file_id",
        posexplode(split_records(col("csv_text"))).alias("position", "record"),
    )
    parsed = parse_records(repartition_if_skewed(records, deliveries), REVIEW_COLUMNS)
    return parsed.select("file_id", (col("position") == 0).alias("is_header"), "cells")


def repartition_if_skewed(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Repartition by ``file_id`` and ``position`` if a delivery exceeds the average bytes per core.

    Skips both the size check and the shuffle if the table is too large for one file to cause skew.
    """
    cores = target_parallelism(deliveries.sparkSession)
    if deliveries.rdd.getNumPartitions() > _SPLITS_PER_LARGEST_FILE * cores:
        return records
    size = octet_length("csv_text")
    total_bytes, max_bytes = deliveries.agg(F.sum(size), F.max(size)).first()
    if not total_bytes or max_bytes <= max(_SMALL_FILE_BYTES, total_bytes / cores):
        return records
    return records.repartition(cores, "file_id", "position")


def parse_delivery_cells(deliveries: DataFrame) -> DataFrame:
    """Return the ``file_id`` and cells of every non-header record in the deliveries."""
    records = parse_delivery_records(deliveries).where(~col("is_header"))
    return records.select("file_id", *[f"cells.{name}" for name in REVIEW_COLUMNS])


def cast_review_columns(cells: DataFrame) -> DataFrame:
    """Cast the numeric columns to their types. Non-integer or out-of-range values become null."""
    return cells.withColumns(
        {
            name: whole_number(col(name), dtype)
            for name, dtype in NUMERIC_COLUMNS.items()
        }
    )
