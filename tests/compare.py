"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet files."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from yearbook.sources.inputs import INPUT_TABLES, get_input_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(get_input_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str) -> list[dict]:
    return run_sql(statement, data_dir).to_pylist()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return str(data_type).replace("large_", "").replace("_view", "")


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [value for value in row if not isinstance(value, float)]
    non_float_keys = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in non_float_keys
    ]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return repr(non_float_keys), [value is None for value in row], float_keys


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
