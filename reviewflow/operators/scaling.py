"""Partitioning and join helpers that maintain parallelism with skewed inputs and hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    octet_length,
    row_number,
    struct,
)

from reviewflow.session import target_parallelism
from reviewflow.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
MAX_BROADCAST_IDS = 500_000
MAX_SKETCHES = 10_000

_ENTRY_OVERHEAD_BYTES = 48
_FIELD_BYTES = 8


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores, leaving large scans unchanged.

    Text compresses well, so a file too small to be split can still be expensive to process.
    """
    n_cores = target_parallelism(df.sparkSession)
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, before a sketch-based aggregation.

    Every task sends its sketch to a single merge task, so the number of sketches must stay
    bounded as the data grows.
    """
    return df.coalesce(MAX_SKETCHES)


def with_totals(summary: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to every row of ``summary``, evaluating it only once.

    Use only for summaries of bounded size, such as one row per class or bucket.
    """
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    aggregated = summary.agg(collect_list(struct("*")).alias("rows"), *agg_exprs)
    return aggregated.select(inline("rows"), *totals)


def partition_and_split_hot_keys(
    df: DataFrame, key: str, key_counts: DataFrame, rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular rows, partitioned by ``key``, and rows with hot keys.

    ``key_counts`` is a materialized table with the row ``count`` per key and no null keys. The
    shuffle partition count is raised as needed to average at most ``rows_per_task`` rows. A key is
    hot if its count exceeds the average partition size, so there are fewer hot keys than
    partitions. Rows with hot keys are not shuffled.
    """
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, math.ceil(n_rows / rows_per_task))
    hot_keys = broadcast(
        key_counts.where(col("count") > n_rows / n_partitions).select(key)
    )
    regular_rows = df.join(hot_keys, key, "left_anti").repartition(n_partitions, key)
    return regular_rows, df.join(hot_keys, key, "left_semi")


def top_n_per_group(
    df: DataFrame, group_column: str, order: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order``, ranked from 1.

    Spark rewrites a filter on ``row_number`` as a group limit before the shuffle, so each task
    emits at most ``n`` rows per group and a hot group is never shuffled in full to one partition.
    """
    max_n = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > max_n:
        raise ValueError(
            f"raise spark.sql.optimizer.windowGroupLimitThreshold to at least {n}"
        )
    rank = row_number().over(Window.partitionBy(group_column).orderBy(*order))
    return df.withColumn(rank_column, rank).where(col(rank_column) <= n)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Inner join a possibly skewed ``df`` to a lookup table with one row of numbers per key.

    The lookup is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise only
    the entries for hot keys are broadcast. A key is hot if its share of the rows is at least its
    entry's share of ``broadcast_bytes``, so the hot entries together always fit within the limit.
    The remaining keys are too infrequent to skew a shuffle join.

    Both inputs are read more than once, so they should be materialized.
    """
    fixed_bytes = _ENTRY_OVERHEAD_BYTES + _FIELD_BYTES * len(lookup.columns)
    entry_bytes = 2 * octet_length(col(key).cast("string")).cast("bigint") + fixed_bytes
    if (lookup.agg(F.sum(entry_bytes)).first()[0] or 0) <= broadcast_bytes:
        return df.join(broadcast(lookup), key)

    counts = materialize(df.groupBy(key).count())
    rows_per_byte = counts.agg(F.sum("count")).scalar() / broadcast_bytes
    hot_keys = broadcast(
        counts.where(col("count") >= entry_bytes * rows_per_byte).select(key)
    )
    hot_lookup = broadcast(lookup.join(hot_keys, key, "left_semi"))
    regular_rows = df.join(hot_keys, key, "left_anti")
    return df.join(hot_lookup, key).unionByName(regular_rows.join(lookup, key))


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose ID is in ``ids``, a materialized single-column table.

    Uses a broadcast join for up to ``MAX_BROADCAST_IDS`` IDs and a shuffle join above that.
    """
    return df.join(_broadcast_if_small(ids), ids.columns, "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose ID is not in ``ids``, the complement of :func:`semi_join_ids`."""
    return df.join(_broadcast_if_small(ids), ids.columns, "left_anti")


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
