"""Schema-agnostic null handling, casting and deduplication."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reviewflow.functions.names import quoted
from reviewflow.functions.numbers import integer_part
from reviewflow.reporting import log_report, log_rows

MAX_NULL_RATIO = 0.7


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*columns)


def cast_column(
    df: DataFrame, name: str, target_type: str, into: str | None = None
) -> DataFrame:
    """Cast a column to ``"int"`` or ``"string"``, in place or ``into`` a new column.

    Integer casts truncate fractions and return null for values that are malformed or overflow.
    """
    if target_type not in ("int", "string"):
        raise ValueError(f"can cast to 'int' or 'string', not to {target_type!r}")
    [(_, current_type)] = df.select(name).dtypes
    needs_parsing = target_type == "int" and current_type == "string"
    value = (
        integer_part(col(name)) if needs_parsing else col(name).try_cast(target_type)
    )
    return df.withColumn(into or name, value)


def profile_nulls(df: DataFrame, max_null_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """Return one row per column with its null count and cleanup action, computed in a single pass.

    ``decision`` is ``drop_column`` above ``max_null_ratio``, ``keep`` if there are no nulls, and
    ``drop_rows`` otherwise.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(df[quoted(name)].isNull()).alias("null_count"),
        )
        for name in df.columns
    ]
    null_ratio = coalesce(try_divide("null_count", "total_rows"), lit(0.0))
    decision = (
        when(null_ratio > max_null_ratio, "drop_column")
        .when(col("null_count") == 0, "keep")
        .otherwise("drop_rows")
    )
    counts_df = df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    return counts_df.withColumns({"null_ratio": null_ratio, "decision": decision})


def log_null_ratios(df: DataFrame, max_null_ratio: float = MAX_NULL_RATIO) -> None:
    """Log the null ratios of a job's required columns, flagging those above ``max_null_ratio``."""
    is_mostly_null = (col("null_ratio") > max_null_ratio).alias("mostly_empty")
    log_report(
        "Nulls per column",
        profile_nulls(df).drop("decision").select("*", is_mostly_null),
    )


def prune_nulls(
    df: DataFrame, max_null_ratio: float = MAX_NULL_RATIO, exempt: Sequence[str] = ()
) -> DataFrame:
    """Drop mostly null columns, then rows with nulls in the rest, ignoring ``exempt`` columns."""
    profile_df = profile_nulls(df.drop(*exempt), max_null_ratio)
    column_stats = profile_df.collect()
    log_rows("Nulls per column", profile_df.columns, column_stats)
    columns_to_drop = [
        row.column_name for row in column_stats if row.decision == "drop_column"
    ]
    columns_to_check = [
        row.column_name for row in column_stats if row.decision == "drop_rows"
    ]
    return drop_incomplete_rows(df.drop(*columns_to_drop), columns_to_check)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN values."""
    not_null_checks = [df[quoted(name)].isNotNull() for name in columns]
    return df.where(reduce(and_, not_null_checks, lit(True)))


def deduplicate_rows(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the smallest id and adding a ``copies`` count.

    Uses an aggregation instead of a window so that duplicates are combined map-side before the
    shuffle and a heavily duplicated text does not become a hot key.
    """
    key_columns = [quoted(name) for name in df.columns if name != id_column]
    id_aggs = [F.min(id_column).alias(id_column)] if id_column else []
    deduplicated_df = df.groupBy(*key_columns).agg(*id_aggs, count("*").alias("copies"))
    return deduplicated_df.select(*map(quoted, df.columns), "copies")
