"""Helpers for comparing Spark results with the output of a reference SQL query."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from jobtide.sources.archive import TABLE_SCHEMAS


def run_sql(archive_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with the archive's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(archive_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _column_types(actual) == _column_types(expected)
    actual_counts = Counter(_to_tuples(actual))
    expected_counts = Counter(_to_tuples(expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
