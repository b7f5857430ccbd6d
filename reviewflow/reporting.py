"""Helpers to log small summaries to the ``reviewflow`` logger or return them as DataFrames."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger("reviewflow")

MAX_LOGGED_ROWS = 100
MAX_CELL_WIDTH = 40


def enable_reports() -> None:
    """Enable job reports. They are logged to stderr unless logging is already configured."""
    log.setLevel(logging.INFO)
    if not log.hasHandlers():
        log.addHandler(logging.StreamHandler())


def log_report(title: str, summary: DataFrame, max_rows: int = MAX_LOGGED_ROWS) -> None:
    """Log up to ``max_rows`` of ``summary`` as a table, computed only if reports are enabled."""
    if log.isEnabledFor(logging.INFO):
        log_rows(title, summary.columns, summary.take(max_rows))


def log_rows(
    title: str, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> None:
    """Log already collected rows as a table."""
    log.info("%s\n%s", title, format_table(columns, rows))


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def format_table(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    """Format a header and rows as a text table with aligned columns."""
    lines = [list(columns), *([_format_cell(value) for value in row] for row in rows)]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    return "\n".join(
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in lines
    )


def _format_cell(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, float):
        return f"{value:.4f}"
    text = " ".join(str(value).split())
    return text if len(text) <= MAX_CELL_WIDTH else text[: MAX_CELL_WIDTH - 3] + "..."
