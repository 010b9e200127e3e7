"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import io
import math
from collections.abc import Callable
from concurrent.futures import Executor, Future
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from runclock.plans import sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "BIGINT[]": "array<bigint>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named reference query against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(sql.build_statement(query_name)).df()


def as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that ``key_col`` is unique."""
    rows = df.select(key_col, value_col).collect()
    assert len(dict(rows)) == len(rows), f"{key_col} is not unique in {rows}"
    return dict(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def submit_selected_jobs(
    request, pool: Executor, job: Callable[[str], object]
) -> dict[str, Future]:
    """Submit ``job`` for the ``name`` parameter of each selected test using the calling fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in tests]
    return {name: pool.submit(job, name) for name in names}


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float | None)])

    return sorted((tuple(row) for row in rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that ``df`` matches the SQL result's schema and rows, and return the row count."""
    with connect(data_dir) as connection:
        result = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types, strict=True))
        expected_rows = result.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
    return len(expected_rows)
