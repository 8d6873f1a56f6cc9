"""Helpers for running the jobs' reference SQL in DuckDB and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tallyhouse import crosscheck
from tallyhouse.sources.landing import SCHEMAS

DEFINITIONS = crosscheck.load_sql_definitions()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
        )
    return connection


def query_expected_rows(
    connection: duckdb.DuckDBPyConnection,
    name: str,
    definitions: dict[str, str] = DEFINITIONS,
) -> list[dict]:
    result = connection.execute(crosscheck.statement(name, definitions))
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(result: pa.Table, expected: list[dict]) -> None:
    """Assert that rows match in any order, allowing for floating-point rounding error in double columns."""
    double_cols = [
        column.name for column in result.schema if column.type == pa.float64()
    ]
    exact_cols = [name for name in result.column_names if name not in double_cols]

    def sort_key(row: dict) -> list:
        values = [
            *(row[name] for name in exact_cols),
            *(row[name] and round(row[name], 4) for name in double_cols),
        ]
        return [(value is not None, value) for value in values]

    def is_close(a: float | None, b: float | None) -> bool:
        return a == b or (
            None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
        )

    actual = result.to_pylist()
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(row) == list(expected_row)
        assert row == expected_row | {
            name: row[name]
            for name in double_cols
            if is_close(row[name], expected_row[name])
        }
