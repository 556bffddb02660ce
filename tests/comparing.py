"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from airshed import cross_check
from airshed.schemas import INPUT_TABLE_SCHEMAS

SPARK_TYPES = {
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def parse_payloads(messages: DataFrame) -> list[dict]:
    """Return the parsed JSON payloads, ordered by message id and part."""
    sorted_rows = rows(messages, "msg_id", "msg_part", "payload")
    return [json.loads(payload) for *_, payload in sorted_rows]


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted query plan. Capturing the output of ``explain`` is not thread-safe."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def sort_rows(unsorted_rows) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding error cannot change the order."""

    def sort_key(row):
        exact_keys = [
            (0,) if v is None or isinstance(v, float) else (1, _to_sort_key(v))
            for v in row
        ]
        return exact_keys, [
            f"{v + 0.0:.5e}" if isinstance(v, float) else "" for v in row
        ]

    return sorted(unsorted_rows, key=sort_key)


def _to_sort_key(value):
    return repr(value) if isinstance(value, dict | list) else value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-7)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected) -> None:
    actual, expected = rows(df), sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def query_reference_result(
    data_dir: str, query_name: str, select_sql: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run ``select_sql`` with the named reference query available as the ``result`` CTE."""
    sql = f"WITH result AS ({cross_check.build_statement(query_name)}) {select_sql}"
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_reference(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match those of the named reference query."""
    assert_matches_sql(df, cross_check.build_statement(query_name), data_dir)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = connect_duckdb(data_dir)
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_rows_equal(df, connection.execute(sql).fetchall())
