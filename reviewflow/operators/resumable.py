"""Resumable second-stage scoring that checkpoints results to avoid rescoring reviews."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from reviewflow.operators.cascade import Scorer
from reviewflow.session import target_parallelism
from reviewflow.sources.scratch import materialize, create_scratch_folder
from reviewflow.sources.versioned import VersionedTable

ROWS_PER_TASK = 10_000
# Run several tasks per core in each commit so that stragglers leave few cores idle.
TASKS_PER_CORE = 4

_ANSWER_TYPES = {
    "model_label": "string",
    "error_message": "string",
    "llm_prediction": "int",
}


def score_resumably(
    df: DataFrame,
    scorer: Scorer,
    results_dir: str,
    key: str = "review_id",
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Score rows with no successful result in ``results_dir`` and return one result per key.

    Each result has ``key``, which must be unique in ``df``, and the scorer's ``model_label``,
    ``error_message`` and ``llm_prediction``. Successful results take precedence over errors. Failed
    rows are retried on the next run, but abstentions are not. Results are committed about every
    ``rows_per_commit`` rows, which bounds the work lost to an interruption. No task processes
    much more than ``ROWS_PER_TASK`` rows.
    """
    spark = df.sparkSession
    fields = {key: dict(df.dtypes)[key], **_ANSWER_TYPES}
    results = VersionedTable(
        spark, results_dir, ", ".join(map(" ".join, fields.items()))
    )
    completed = results.read_all().where(col("error_message").isNull())
    pending = materialize(df.join(completed, key, "left_anti"))

    n_cores = target_parallelism(spark)
    n_pending = pending.count()
    n_batches = math.ceil(
        n_pending / (rows_per_commit or ROWS_PER_TASK * TASKS_PER_CORE * n_cores)
    )
    for batch in _split_into_batches(pending, n_batches):
        scored = scorer(
            batch.repartition(max(n_cores, n_pending // n_batches // ROWS_PER_TASK))
        )
        exprs = {
            name: col(name) if name in scored.columns else lit(None) for name in fields
        }
        results.write(
            scored.select(
                [exprs[c].cast(dtype).alias(c) for c, dtype in fields.items()]
            )
        )

    if len(results.versions()) == n_batches:
        return results.read_all()
    errors_last = struct(col("error_message").isNotNull(), *_ANSWER_TYPES)
    deduplicated = results.read_all().groupBy(key).agg(F.min(errors_last).alias("best"))
    return deduplicated.select(key, *(f"best.{name}" for name in _ANSWER_TYPES))


def make_resumable_scorer(
    scorer: Scorer, results_dir: str, key: str = "review_id"
) -> Scorer:
    """Wrap ``scorer`` so that it runs eagerly through :func:`score_resumably`.

    Actions on the resulting DataFrame do not invoke the scorer again.
    """

    def score(df: DataFrame) -> DataFrame:
        scored = df.join(score_resumably(df, scorer, results_dir, key), key, "left")
        return scored.select(*df.columns, *_ANSWER_TYPES)

    return score


def _split_into_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` batches that can be read independently."""
    if n_batches <= 1:
        return [df] * n_batches
    path = f"{create_scratch_folder(df.sparkSession)}/portions"
    # Round-robin partitioning is balanced, and Spark keeps it deterministic across task retries.
    n_partitions = n_batches * target_parallelism(df.sparkSession)
    batched = df.repartition(n_partitions).withColumn(
        "portion", spark_partition_id() % n_batches
    )
    batched.write.partitionBy("portion").parquet(path)
    staged = df.sparkSession.read.schema(batched.schema).parquet(path)
    return [staged.where(col("portion") == i).drop("portion") for i in range(n_batches)]
