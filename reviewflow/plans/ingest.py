"""Ingestion jobs for CSV exports and the review edit feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewflow.operators.csv_profile import profile_cells, profile_columns
from reviewflow.operators.edits import ROWS_PER_BUCKET, CurrentReviewsTable
from reviewflow.operators.landing import LandingZone
from reviewflow.plans.inputs import read_deliveries
from reviewflow.reporting import log_report, log_rows
from reviewflow.sources.filesystem import escape_glob, glob_paths
from reviewflow.sources.review_csv import (
    parse_delivery_cells,
    read_folder_cells,
    cast_review_columns,
)
from reviewflow.sources.scratch import resolve_output_folder, store
from reviewflow.sources.tables import read_table
from reviewflow.sources.typed_csv import read_csv

PREVIEW_ROWS = 5


def read_review_folder(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a folder of CSV exports into typed reviews, logging the schema and a preview."""
    return _log_preview(cast_review_columns(read_folder_cells(spark, csv_dir)))


def profile_csv_exports(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and profile each CSV file or subfolder in ``exports_dir``, inferring its schema.

    The tables are written to ``output_dir`` under the same names. The result has one row per
    column, with its inferred type, null count and distinct count.
    """
    folder = resolve_output_folder(spark, output_dir, "typed-exports")
    profiles = []
    for path in glob_paths(spark, f"{exports_dir}/[^_.]*"):
        name = path.rpartition("/")[2]
        table = _log_preview(
            store(read_csv(spark, escape_glob(path)), f"{folder}/{name}")
        )
        profiles.append(
            profile_columns(table).select(lit(name).alias("table_name"), "*")
        )
    if not profiles:
        raise FileNotFoundError(f"{exports_dir} holds no export")
    return reduce(DataFrame.union, profiles)


def parse_review_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV content directly from the deliveries table into typed reviews."""
    return cast_review_columns(parse_delivery_cells(read_deliveries(spark, data_dir)))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all records and count its non-numeric values.

    The type is the narrowest of int, bigint, double and string that fits every non-null value.
    ``text_cells`` counts non-numeric values; a single one makes the column a string.
    """
    return profile_cells(read_deliveries(spark, data_dir))


def land_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV deliveries idempotently, quarantine bad records and return per-file counts.

    A file with the same content as an earlier one is counted but not loaded. Records in other
    files are classified as ``bad_shape`` (not ten fields), ``bad_number`` or ``landed``. Use
    :class:`LandingZone` to read the stored records.
    """
    landing_zone = LandingZone(
        spark, resolve_output_folder(spark, output_dir, "landed-reviews")
    )
    landing_zone.land(read_deliveries(spark, data_dir))
    return landing_zone.accounts()


def upsert_review_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Upsert the feed into the current reviews table, initialized from the stored reviews.

    Each review takes its most recently sent message, but a null score preserves the stored score.
    Later runs with the same ``output_dir`` need only new messages and rewrite the affected buckets.
    """
    target = CurrentReviewsTable(
        spark, resolve_output_folder(spark, output_dir, "current-reviews")
    )
    feed = read_table(spark, data_dir, "review_feed")
    if target.exists:
        target.apply(feed)
    else:
        target.create(read_table(spark, data_dir, "reviews"), feed, rows_per_bucket)
    return target.read()


def _log_preview(df: DataFrame) -> DataFrame:
    log_rows("Schema", ["column", "type"], df.dtypes)
    log_report("First rows", df, PREVIEW_ROWS)
    return df
