"""Expressions that parse CSV text into records and cells, shared by all the library's readers.

Quoted cells may contain commas, line breaks and doubled quotes; backslashes are literal. Any mix of
LF, CRLF and CR line endings is accepted, and all are normalized to LF inside quoted cells.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED = r'(?:"[^"]*+")*+'
_CELL = rf"{_QUOTED}[^,\n]*+"
_CLOSED_CELL = rf'{_QUOTED}(?!")[^,]*+'
_RECORD = rf"(?:\A\uFEFF)?+(?=[^\n])({_CELL}(?:,{_CELL})*+)"


def split_records(csv_text: Column) -> Column:
    """Split CSV text into raw records, header first, skipping empty lines and the BOM."""
    for line_end in ("\r\n", "\r"):
        csv_text = replace(csv_text, lit(line_end), lit("\n"))
    return regexp_extract_all(csv_text, lit(_RECORD), 1)


def split_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a raw cell. Empty cells, quoted or not, become null."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (octet_length(cell) > 1)
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)


def parse_cell_values(record: Column) -> Column:
    """Parse a record into an array of unquoted cell values."""
    return transform(split_cells(record), cell_value)


def has_closed_quotes(record: Column) -> Column:
    """Check that the record has no unterminated quoted cell."""
    return record.rlike(rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z")
