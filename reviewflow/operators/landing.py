"""Idempotent CSV ingestion with a quarantine for invalid records and per-file audit counts."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, sha2, when

from reviewflow.functions.csv_text import split_records
from reviewflow.functions.numbers import whole_number
from reviewflow.operators.scaling import semi_join_ids, anti_join_ids
from reviewflow.sources.csv_files import parse_records
from reviewflow.sources.review_csv import NUMERIC_COLUMNS, repartition_if_skewed
from reviewflow.sources.scratch import materialize
from reviewflow.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewflow.sources.versioned import VersionedTable

_SCHEMA = (
    f"file_id bigint, digest string, is_repeat boolean, {REVIEW_SCHEMA}, "
    "record string, outcome string"
)
_REJECTION_REASONS = ("bad_shape", "bad_number")


class LandingZone:
    """Typed reviews, rejected records and a manifest of processed files, stored under ``path``.

    All three are partitions of one table, so each run commits them atomically and the manifest
    always matches the loaded data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA)

    def land(self, incoming_files: DataFrame) -> None:
        """Ingest the ``(file_id, csv_text)`` rows whose ID has not been processed yet.

        A file with the same content as one from an earlier run or with a lower ID is a duplicate:
        it is recorded in the manifest but not loaded. Processed files are not rehashed, and only
        IDs are joined to the file contents.
        """
        processed = self._rows("file")
        new_files = _filter_unprocessed_files(
            incoming_files, processed.select("file_id")
        )
        digests = materialize(
            new_files.select("file_id", sha2("csv_text", 256).alias("digest"))
        )
        if not digests.isEmpty():
            flagged = materialize(_flag_duplicate_files(digests, processed))
            unique_files = anti_join_ids(
                new_files, flagged.where("is_repeat").select("file_id")
            )
            records = _classify_records(
                repartition_if_skewed(_records_to_load(unique_files), new_files)
            )
            manifest = flagged.withColumn("outcome", lit("file"))
            output = records.unionByName(manifest, allowMissingColumns=True)
            self._table.write(output, partition_by=["outcome"])

    def reviews(self) -> DataFrame:
        """Return the valid, typed records with their source file ID."""
        return self._rows("landed").select("file_id", *REVIEW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the raw rejected records with their source file ID and rejection reason."""
        return self._rows(*_REJECTION_REASONS).select(
            "file_id", col("outcome").alias("reason"), "record"
        )

    def accounts(self) -> DataFrame:
        """Return each file's total record count and its stored record counts by outcome."""
        outcomes = (*_REJECTION_REASONS, "landed")
        count_exprs = [
            count_if(col("outcome") == name).alias(name) for name in outcomes
        ]
        by_file = self._rows(*outcomes).groupBy("file_id")
        file_counts = by_file.agg(count("*").alias("records"), *count_exprs)
        manifest = self._rows("file").select("file_id", "digest", "is_repeat")
        # A duplicate file takes its record count from the original with the same digest.
        digest_counts = manifest.join(file_counts, "file_id").select(
            "digest", "records"
        )
        return (
            manifest.join(digest_counts, "digest", "left")
            .join(file_counts.drop("records"), "file_id", "left")
            .select("file_id", "is_repeat", "records", *outcomes)
            .fillna(0)
        )

    def _rows(self, *outcomes: str) -> DataFrame:
        return self._table.read_all().where(col("outcome").isin(*outcomes))


def _filter_unprocessed_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the unprocessed files, including late arrivals.

    IDs mostly increase, so a high-water mark filters out old files at scan time.
    """
    file_id = col("file_id")
    high_water_mark = processed.agg(F.max(file_id)).first()[0]
    if high_water_mark is None:
        return files
    older = files.where(file_id < high_water_mark)
    newer = files.where(file_id > high_water_mark)
    late_ids = materialize(
        older.select(file_id).join(processed, "file_id", "left_anti")
    )
    return (
        newer
        if late_ids.isEmpty()
        else newer.unionByName(semi_join_ids(older, late_ids))
    )


def _flag_duplicate_files(new_files: DataFrame, processed: DataFrame) -> DataFrame:
    """Add ``is_repeat`` to the new files, comparing by ``digest`` instead of full content."""
    originals = (
        new_files.groupBy("digest")
        .agg(F.min("file_id").alias("file_id"))
        .join(processed.where(~col("is_repeat")), "digest", "left_anti")
        .select("file_id", lit(True).alias("is_original"))
    )
    return new_files.join(originals, "file_id", "left").select(
        "file_id", "digest", col("is_original").isNull().alias("is_repeat")
    )


def _records_to_load(files: DataFrame) -> DataFrame:
    """Explode each file into one row per record, skipping the header."""
    records = posexplode(split_records(col("csv_text"))).alias("position", "record")
    return files.select("file_id", records).where(col("position") > 0)


def _classify_records(records: DataFrame) -> DataFrame:
    """Parse and validate each record, storing the validation result in ``outcome``."""
    raw = {name: col("cells")[name] for name in REVIEW_COLUMNS}
    parsed = {
        name: whole_number(raw[name], dtype) for name, dtype in NUMERIC_COLUMNS.items()
    }
    has_bad_number = reduce(
        or_, [raw[name].isNotNull() & parsed[name].isNull() for name in parsed]
    )
    classified = parse_records(records, REVIEW_COLUMNS).withColumn(
        "outcome",
        when(col("is_misshapen"), "bad_shape")
        .when(has_bad_number, "bad_number")
        .otherwise("landed"),
    )

    outcome = col("outcome")
    return classified.select(
        "file_id",
        *[
            when(outcome == "landed", value).alias(name)
            for name, value in (raw | parsed).items()
        ],
        when(outcome.isin(*_REJECTION_REASONS), col("record")).alias("record"),
        "outcome",
    )
