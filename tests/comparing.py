"""Helpers for comparing a job's result with independently computed expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lodgemart import specs

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def run_spec(data_dir: str, name: str) -> list[dict]:
    """Run the SQL specification of a job or view and return its rows as dicts."""
    columns, rows = run_sql(data_dir, specs.build_query(name))
    return [dict(zip((name for name, _ in columns), row)) for row in rows]


def assert_matches_spec(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result's schema and rows match the SQL specification."""
    expected_dtypes, expected_rows = run_sql(data_dir, specs.build_query(name))
    assert (
        result.dtypes == expected_dtypes
    ), f"columns {result.dtypes} instead of {expected_dtypes}"
    assert_same_rows(result.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance, since summation order affects rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is not None, 0.0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return found == wanted
