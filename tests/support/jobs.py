"""Helper for counting the Spark jobs triggered by a callable."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def run_and_count_jobs[Result](
    spark: SparkSession, func: Callable[[], Result]
) -> tuple[Result, int]:
    """Call ``func`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
