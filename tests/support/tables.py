"""Helpers to write test tables and check results against DuckDB, both without Spark."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reviewflow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Append a Parquet file to each given table, creating missing tables. Omitted values are null."""
    for table_name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table_dir = folder / f"{table_name}.parquet"
        is_new = not table_dir.exists()
        if is_new or table_name in rows_by_table:
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(rows_by_table.get(table_name, []), schema)
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as sorted tuples."""
    return sorted_rows(run_sql(data_dir, sql))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns so rounding cannot affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in key_indices])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding errors."""
    names = [
        t.columns if isinstance(t, DataFrame) else t.column_names
        for t in (actual, expected)
    ]
    assert names[0] == names[1], f"{names[0]} != {names[1]}"
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
