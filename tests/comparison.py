"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerlake.sql_statements import SqlStatements

STATEMENTS = SqlStatements()

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection.sql(statement)


def collect_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect sorted rows, optionally projecting SQL expressions, with timestamps as naive UTC datetimes."""
    table = (df.selectExpr(*expressions) if expressions else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_values(df: DataFrame, expression: str) -> list:
    return [value for (value,) in collect_rows(df, expression)]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(
        (tuple(map(_normalize_value, row)) for row in rows),
        key=lambda row: list(map(_sort_key, row)),
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    rows_per_partition = Counter(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected, strict=False)
        if a != e and not all(map(_is_close, a, e))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, allowing for floating-point error in division."""
    expected = run_sql(statement, data_dir)
    assert df.columns == list(expected.columns)
    assert [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    assert_same_rows(collect_rows(df), sort_rows(expected.fetchall()))


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value) -> str:
    return f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-12)
        if both_floats
        else left == right
    )
