"""Distributed running totals that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from reviewflow.sources.scratch import stage


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def with_exclusive_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add the sum of each of ``values`` over all preceding rows in the same ``within`` group.

    Rows are range-partitioned and summed in parallel. Only one subtotal per range and group is
    combined and broadcast, so ``within`` must have low cardinality. ``order`` must have no ties,
    and the values must be integers. ``df`` is read twice.
    """
    keys = [*within, "_range"]

    def build_exclusive_sums(window: WindowSpec) -> dict[str, Column]:
        cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            name: F.sum(f"_{name}").over(cumulative) - col(f"_{name}")
            for name in values
        }

    value_columns = {f"_{name}": value.cast("bigint") for name, value in values.items()}
    ranged = df.repartitionByRange(*within, *order).withColumn(
        "_range", spark_partition_id()
    )
    range_window = Window.partitionBy(*keys).orderBy(*order)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = ranged.withColumns(value_columns).repartitionById(
        n_partitions, "_range"
    )
    local_sums = stage(partitioned.withColumns(build_exclusive_sums(range_window)))

    subtotals = local_sums.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    offsets = subtotals.withColumns(
        build_exclusive_sums(Window.partitionBy(*within).orderBy("_range"))
    )
    joined = local_sums.join(
        broadcast(offsets.select(*keys, struct(*values).alias("_base"))), keys
    )
    totals = [(col(name) + col("_base")[name]).alias(name) for name in values]
    return joined.select(*df.columns, *totals)
