"""Helpers for comparing Spark and DuckDB results by schema and values, ignoring row order."""

import math
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.plain_sql import plain_sql
from shoptrail.sources.inputs import input_path
from shoptrail.sources.schemas import INPUT_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = input_path(data_dir, name)
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    for left, right in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(actual: DataFrame, query: Callable, data_dir: str) -> None:
    assert_results_equal(actual, run_sql(plain_sql(query), data_dir))


def data_files(directory) -> set[Path]:
    """Return the Parquet files visible to readers of `directory`. Writes never reuse file names."""
    root = Path(str(directory))
    files = {
        path
        for path in root.rglob("*.parquet")
        if "/_" not in f"/{path.relative_to(root)}"
    }
    assert files, f"{root} holds no data"
    return files
