"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewflow.reporting import log
from reviewflow.session import is_local
from reviewflow.sources.filesystem import escape_glob, make_temporary_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reviewflow-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the shared folder that is deleted when the application exits."""
    return make_temporary_folder(spark, f"{get_shared_folder(spark)}/reviewflow")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if set, or else a new persistent path in the shared folder."""
    folder = (
        output_dir
        or f"{get_shared_folder(spark)}/reviewflow/{purpose}-{uuid.uuid4().hex}"
    )
    log.info("Writing %s to %s", purpose, folder)
    return folder.rstrip("/")


def store(df: DataFrame, path: str, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if the path already exists."""
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Compute ``df`` once and store the result for reuse.

    The result is a Parquet table in the shared folder, so it survives executor loss and supports
    column pruning.
    """
    return store(df, f"{create_scratch_folder(df.sparkSession)}/rows", rows_per_file)


def stage(df: DataFrame) -> DataFrame:
    """Run :func:`materialize` and have Spark clean up the resulting shuffle files immediately.

    A multi-step job then only needs disk space for its largest step. Joining materialized tables
    also lets adaptive query execution split a hot key across tasks, which it cannot do when one
    side of the join comes directly from an aggregation.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
