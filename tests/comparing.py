"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.schemas import INPUT_TABLES

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "integer[]": "array<int>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{pattern}')"
            )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    table: pa.Table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: DataFrame | list[tuple]) -> list[tuple]:
    """Sort rows deterministically, ignoring floating-point rounding noise."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    relation = connect(data_dir).sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in relation.types]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, duckdb_types)
    ]
    actual, expected = collect_rows(df), relation.fetchall()
    if not ordered:
        actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)
