"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that columns, types and rows match, in any row order. ``ignored_columns`` are those SQL cannot compute."""
    actual = _normalize_table(result.toArrow().drop_columns(list(ignored_columns)))
    expected = _normalize_table(run_sql(data_dir, sql))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> list:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row.values()
        ]

    return sorted(table.to_pylist(), key=sort_key)
