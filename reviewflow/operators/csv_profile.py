"""Full-scan schema inference for CSV deliveries, with supporting statistics for each column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    posexplode,
    struct,
    unix_micros,
    when,
)

from reviewflow.functions.names import quoted
from reviewflow.functions.numbers import is_decimal_number, whole_number
from reviewflow.reporting import create_summary_df
from reviewflow.sources.review_csv import parse_delivery_records
from reviewflow.sources.tables import REVIEW_COLUMNS

# Ordered from narrowest to widest: each type can be widened to any type after it.
_TYPES = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_TYPES))


def profile_cells(deliveries_df: DataFrame) -> DataFrame:
    """Return each CSV column's most common header, narrowest type, and null and text counts."""
    cells_df = _explode_cells(deliveries_df)
    is_header = col("is_header")
    cell = col("cell")
    counts_df = cells_df.groupBy(
        "cell_position",
        is_header,
        when(is_header, cell).alias("name"),
        when(~is_header, _infer_cell_type(cell)).alias("width"),
    ).count()

    def count_cells(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    header_sort_key = when(col("name").isNotNull(), struct(-col("count"), "name"))
    widest_type_index = coalesce(F.max("width"), lit(_STRING))
    positions_df = deliveries_df.sparkSession.range(1, len(REVIEW_COLUMNS) + 1, 1, 1)
    return (
        positions_df.select(col("id").cast("int").alias("cell_position"))
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy("cell_position")
        .agg(
            min_by("name", header_sort_key).alias("column_name"),
            lit(list(_TYPES))[widest_type_index].alias("inferred_type"),
            count_cells(~is_header & col("width").isNull()).alias("null_cells"),
            count_cells(col("width") == _STRING).alias("text_cells"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the position, name, type, null count and distinct count of each typed column."""
    column_info = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    schema = "cell_position int, column_name string, inferred_type string"
    values = array(
        *(_canonical_string(col(quoted(name)), dtype) for name, dtype in df.dtypes)
    )
    counts_df = (
        df.select(posexplode(values).alias("offset", "value"))
        .groupBy((col("offset") + 1).alias("cell_position"))
        .agg(
            count_if(col("value").isNull()).alias("null_cells"),
            count_distinct("value").alias("distinct_values"),
        )
    )
    columns_df = create_summary_df(df.sparkSession, column_info, schema)
    return columns_df.join(counts_df, "cell_position", "left").fillna(0)


def _canonical_string(value: Column, dtype: str) -> Column:
    """Convert to a string, preserving equality even for -0.0 and DST-ambiguous timestamps."""
    if dtype == "timestamp":
        return unix_micros(value).cast("string")
    return (value + 0.0 if dtype == "double" else value).cast("string")


def _explode_cells(deliveries_df: DataFrame) -> DataFrame:
    ordered_cells = array(*[col("cells")[name] for name in REVIEW_COLUMNS])
    return (
        parse_delivery_records(deliveries_df)
        .select("is_header", posexplode(ordered_cells).alias("offset", "cell"))
        .withColumn("cell_position", col("offset") + 1)
    )


def _infer_cell_type(cell: Column) -> Column:
    integer_value = whole_number(cell, "bigint")
    return (
        when(~is_decimal_number(cell), _STRING)
        .when(integer_value.between(-(2**31), 2**31 - 1), _INT)
        .when(integer_value.isNotNull(), _BIGINT)
        .when(cell.isNotNull(), _DOUBLE)
    )
