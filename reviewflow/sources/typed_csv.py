"""CSV schema inference, with column names from the header and types inferred from all records."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    every,
    lit,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from reviewflow.functions.names import quoted
from reviewflow.functions.numbers import whole_number
from reviewflow.sources.csv_files import Paths, read_all_cells

_FLOAT_PATTERN = r"\A *(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN) *\z"
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
)
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def _parse_double(cell: Column) -> Column:
    return when(cell.rlike(_FLOAT_PATTERN), cell.try_cast("double"))


def _parse_timestamp(cell: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    in_utc = when(
        cell.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN} *\z"), concat(trim(cell), lit("Z"))
    )
    with_timezone = in_utc.when(
        cell.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN} *\z"), trim(cell)
    )
    # Add missing seconds, since Spark only accepts a time zone after the seconds field.
    return regexp_replace(with_timezone, r"\A(.{16})(?!:)", "$1:00").try_cast(
        "timestamp"
    )


# In order of preference. Each parser returns null for a value that is invalid for its type.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": partial(whole_number, data_type="int"),
    "bigint": partial(whole_number, data_type="bigint"),
    "double": _parse_double,
    "timestamp": _parse_timestamp,
}


def read_csv(spark: SparkSession, path: Paths) -> DataFrame:
    """Read a CSV file or a directory of files with the same header, inferring column types.

    See :func:`with_inferred_types` for the inference rules.
    """
    return with_inferred_types(read_all_cells(spark, path))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first type that can represent all of its values.

    Tries int, bigint, double and timestamp in order, ignoring nulls and surrounding spaces.
    Columns that are empty or match none of these types are left unchanged.
    """
    columns = {name: col(quoted(name)) for name in df.columns}
    cell = col("cell")
    type_checks = [
        every(parse(cell).isNotNull()).alias(dtype) for dtype, parse in _PARSERS.items()
    ]
    cells_df = df.select(posexplode(array(*columns.values())).alias("place", "cell"))
    for result in (
        cells_df.where(cell.isNotNull()).groupBy("place").agg(*type_checks).collect()
    ):
        if dtype := next((dtype for dtype in _PARSERS if result[dtype]), None):
            name = df.columns[result.place]
            columns[name] = _PARSERS[dtype](columns[name])
    return df.select([column.alias(name) for name, column in columns.items()])
