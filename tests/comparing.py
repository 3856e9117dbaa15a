"""Helpers for comparing results with expected rows and reference SQL queries."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coursemetrics.cli import QUERIES
from coursemetrics.config import Site
from coursemetrics.queries import sql

# Site configuration for the synthetic test data.
SITE = Site("fixture-salt", "Europe/Berlin")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(statement))


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, sql.build_statement(name, SITE))


def get_query_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without capturing stdout, which is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        (
            tuple(map(_normalise_value, row))
            for row in zip(*(column.to_pylist() for column in table))
        ),
        key=_row_sort_key,
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing doubles within ``tolerance``."""
    actual, expected = collect_sorted_rows(result), sorted(expected, key=_row_sort_key)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not _rows_are_close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first (found, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))


def assert_query_equals_its_sql(spark: SparkSession, data_dir: str, name: str) -> None:
    assert_same_table(
        QUERIES[name](spark, data_dir), run_reference_query(data_dir, name)
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def _normalise_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    )


def _rows_are_close(actual: tuple, expected: tuple, tolerance: float) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected)
    )
