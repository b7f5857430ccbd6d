"""Schema-agnostic readers for CSV files with a header and quoted multi-line cells.

*Cells* are a record's values as strings. Empty and missing cells are null, and extra cells are
ignored. Small files are read whole. Large or compressed files are read line by line, in parallel
if the format is splittable. Both paths follow the parsing rules in ``functions.csv_text``.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    explode,
    get,
    posexplode_outer,
    struct,
    transform,
)

from reviewflow.functions.csv_text import (
    cell_value,
    parse_cell_values,
    split_cells,
    split_records,
)
from reviewflow.functions.names import plain_name_of, deduplicate_column_names
from reviewflow.sources.csv_blocks import COMPRESSION_EXTENSIONS, read_block_records
from reviewflow.sources.scratch import materialize

WHOLE_FILE_BYTES = 16 * 2**20

# A file, a folder or a glob, or a list of them.
Paths = str | list[str]

_COMPRESSED_PATH_PATTERN = rf"\.({'|'.join(COMPRESSION_EXTENSIONS)})\z"


def read_cells(
    spark: SparkSession,
    path: Paths,
    columns: Collection[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read each record's ``file_path`` and cells, mapping the cells to ``columns`` by position."""
    records = _read_records(spark, path, whole_file_bytes).where(~col("is_header"))
    return parse_records(records, columns).select("file_path", "cells.*")


def read_named_cells(
    spark: SparkSession,
    path: Paths,
    names: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read columns by normalized name, using each file's own header. Missing columns are null.

    Raises ``ValueError`` if there are headers but none contains all of ``names``.
    """

    def find_positions(header: Column) -> Column:
        return array(
            *(
                array_position(_normalize_header_names(header), name) - 1
                for name in names
            )
        )

    records = _read_records(spark, path, whole_file_bytes, find_positions)
    layouts = records.where("is_header").select("layout")
    if layouts.where(array_min("layout") >= 0).isEmpty() and (
        header := layouts.first()
    ):
        raise ValueError(f"{path} has no column {names[header.layout.index(-1)]}")
    cells = [
        get("cells", col("layout")[index].cast("int")) for index in range(len(names))
    ]
    body = _with_cells(records.where(~col("is_header")))
    return body.select(*map(cell_value, cells)).toDF(*names)


def read_all_cells(
    spark: SparkSession, path: Paths, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read all columns from files that share one header, using it for the column names.

    Empty or duplicate names are suffixed with their position to make them unique.
    """
    records = _read_records(spark, path, whole_file_bytes)
    headers = (
        records.where("is_header")
        .select(parse_cell_values(col("record")))
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"{path} must have one header, but has {[row[0] for row in headers]}"
        )
    names = deduplicate_column_names(headers[0][0])
    return parse_records(records.where(~col("is_header")), names).select("cells.*")


def parse_records(records: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse ``record`` into a ``cells`` struct and flag wrong cell counts in ``is_misshapen``."""
    values = [
        cell_value(get("cells", index)).alias(name)
        for index, name in enumerate(columns)
    ]
    return _with_cells(records).withColumns(
        {"cells": struct(*values), "is_misshapen": F.size("cells") != len(columns)}
    )


def _with_cells(records: DataFrame) -> DataFrame:
    """Add the ``cells`` array, using a generator so Spark does not inline it into every filter."""
    return records.withColumn("cells", explode(array(split_cells(col("record")))))


def _normalize_header_names(header: Column) -> Column:
    return transform(parse_cell_values(header), plain_name_of)


def _read_records(
    spark: SparkSession,
    path: Paths,
    whole_file_bytes: int,
    get_layout: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read CSV files as rows of ``file_path``, ``is_header`` and ``record``.

    If given, ``get_layout`` is applied to each file's header to add a ``layout`` column.
    """
    size = col("_metadata.file_size")
    name = col("_metadata.file_name")
    is_large = (size > whole_file_bytes) | name.rlike(_COMPRESSED_PATH_PATTERN)
    texts = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    small_files = texts.where(~is_large).select(
        "_metadata.file_path", split_records(col("value")).alias("records")
    )
    if get_layout:
        small_files = small_files.withColumn("layout", get_layout(get("records", 0)))
    records = (
        small_files.select("*", posexplode_outer("records").alias("position", "record"))
        .withColumn("is_header", col("position") == 0)
        .drop("records", "position")
    )
    lines = spark.read.text(path, recursiveFileLookup=True).where(is_large)
    if (first_line := lines.first()) is None:
        return records

    large_df = read_block_records(lines, first_line.value)
    if get_layout:
        layouts = large_df.where("is_header").withColumn(
            "layout", get_layout(col("record"))
        )
        large_df = large_df.join(
            materialize(layouts.select("file_path", "layout")), "file_path"
        )
    return records.unionByName(large_df)
